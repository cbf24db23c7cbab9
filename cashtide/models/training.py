"""Train boosted forests to predict conditional quantiles of the flow totals.

Spark ML trains trees at scale but does not support quantile loss. As in gradient boosting
(Friedman, 2001), the loss is applied through the leaf values instead: each stage fits a small
Spark ML forest to the residuals, then a single aggregation sets every leaf to a quantile of its
residuals. The median and both bounds share the tree structure, so one fit yields three models.
These use the deployed model format and the same storage, scoring and explanation code.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, product

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cashtide.execution import checkpoint, map_concurrently, new_scratch_folder
from cashtide.functions.sql_text import int_array
from cashtide.models.scoring import FlowModel, ensemble_estimates, feature_array
from cashtide.models.trees import Ensemble, Tree
from cashtide.operators.histograms import binned_quantiles
from cashtide.operators.inputs import input_column_names, select_inputs
from cashtide.operators.small_tables import collect_bounded
from cashtide.schema import ESTIMATE_TYPES, USER_MONTH_KEYS, Flow

logger = logging.getLogger(__name__)

# Target quantile for each estimate: the median and the bounds of a 90% prediction interval.
QUANTILE_LEVELS = {"point": 0.5, "lo": 0.05, "hi": 0.95}

# Each running fit caches its own copy of the training data. Concurrency is limited to about this
# many tasks per core, so fits on a large table run sequentially.
TASKS_PER_CORE = 8

# Spark ML rejects missing values. This sentinel is below every real value, so it always goes left.
_MISSING_SENTINEL = -1e30

# The subset of columns to read from a saved Spark ML forest.
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a boosted forest.

    The minimum leaf size is small because a very large account has only one row per month and
    needs its own leaf.
    """

    stages: int = 1
    trees_per_stage: int = 6
    max_depth: int = 8
    min_leaf_rows: int = 5
    feature_share: float = 0.8
    seed: int = 42


Variant = tuple[Flow, ForestSettings]


def training_partitions(rows: int) -> int:
    """Return the partition count for a row count: 6 for 100,000 rows, 2,500 for a billion.

    Every task sends statistics for every active node, so both partition size and count scale up.
    """
    return int(rows ** (2 / 3) / 400) + 1


def repartition_deterministically(
    rows: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by customer, sort each partition by customer and month, and checkpoint.

    Spark ML draws bootstrap samples by row position. A deterministic layout makes the fit
    independent of input order, session parallelism and task retries.
    Pass ``num_partitions`` to avoid counting the rows first.
    """
    num_partitions = num_partitions or training_partitions(rows.count())
    return checkpoint(
        rows.repartition(num_partitions, "user_id").sortWithinPartitions(
            *USER_MONTH_KEYS
        )
    )


def fit_models(
    train_df: DataFrame,
    features: Mapping[Flow, Sequence[str]],
    estimates: Sequence[str] = ESTIMATE_TYPES,
    settings: ForestSettings = ForestSettings(),
) -> dict[Flow, FlowModel]:
    """Fit a model of each given flow's total. Expects deterministically partitioned input."""
    models = fit_variants(
        train_df, features, [(flow, settings) for flow in features], estimates
    )
    return {flow: models[flow, settings] for flow in features}


def fit_variants(
    train_df: DataFrame,
    features: Mapping[Flow, Sequence[str]],
    variants: Collection[Variant],
    estimates: Sequence[str] = ESTIMATE_TYPES,
) -> dict[Variant, FlowModel]:
    """Fit a model for each (flow, settings) pair. Expects deterministically partitioned input.

    Trees grow level by level, so a shallow forest is a truncation of a deeper one. Single-stage
    settings that differ only in depth therefore share one fit.
    """
    depths_by_group: dict[Variant, set[int]] = {}
    for flow, settings in variants:
        shared_settings = (
            replace(settings, max_depth=0) if settings.stages == 1 else settings
        )
        depths_by_group.setdefault((flow, shared_settings), set()).add(
            settings.max_depth
        )

    def fit_group(group: Variant) -> dict[int, dict[str, Ensemble]]:
        (flow, settings), depths = group, sorted(depths_by_group[group])
        return _boost(
            _build_examples(train_df, flow, features[flow]), estimates, settings, depths
        )

    fits = map_concurrently(
        train_df.sparkSession,
        fit_group,
        depths_by_group,
        _max_concurrent_fits(train_df),
    )
    return {
        (flow, replace(settings, max_depth=depth)): FlowModel(
            list(features[flow]), {name: ensembles[name] for name in estimates}
        )
        for (flow, settings), ensembles_by_depth in fits.items()
        for depth, ensembles in ensembles_by_depth.items()
    }


def select_top_features(
    train_df: DataFrame,
    candidates: Mapping[Flow, Sequence[str]],
    max_features: int,
    settings: ForestSettings = ForestSettings(),
) -> dict[Flow, list[str]]:
    """Select up to ``max_features`` candidates per flow by feature importance, sorted by name.

    Ties are broken by candidate order. If all importances are zero, only the first is selected.
    """

    def select_for_flow(flow: Flow) -> list[str]:
        names = candidates[flow]
        labeled_df = _forest_input(
            _build_examples(train_df, flow, names).withColumnRenamed("target", "point")
        )
        importances = dict.fromkeys(names, 0.0)
        if not labeled_df.isEmpty():
            importances |= zip(
                names, _grow_forest(labeled_df, settings).featureImportances.toArray()
            )
        best, *others = sorted(names, key=importances.get, reverse=True)[:max_features]
        return sorted([best, *(name for name in others if importances[name] > 0)])

    return map_concurrently(
        train_df.sparkSession,
        select_for_flow,
        candidates,
        _max_concurrent_fits(train_df),
    )


def _max_concurrent_fits(df: DataFrame) -> int:
    max_tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max_tasks / max(1, df.rdd.getNumPartitions()))


def _build_examples(df: DataFrame, flow: Flow, features: Sequence[str]) -> DataFrame:
    """Select the flow's ``target`` and its features as array ``inputs`` and vector ``features``."""
    input_cols = input_column_names(len(features))
    imputed_features = feature_array(
        [f"coalesce({name}, {_MISSING_SENTINEL})" for name in input_cols]
    )
    return select_inputs(df, features, [flow.total]).select(
        F.col(flow.total).cast("double").alias("target"),
        feature_array(input_cols).alias("inputs"),
        array_to_vector(imputed_features).alias("features"),
    )


def _boost(
    examples_df: DataFrame,
    estimates: Sequence[str],
    settings: ForestSettings,
    depths: Sequence[int],
) -> dict[int, dict[str, Ensemble]]:
    """Fit an ensemble per depth for each estimate and the median, whose residuals drive splits."""
    empty_ensembles = {
        name: Ensemble([], QUANTILE_LEVELS[name]) for name in ("point", *estimates)
    }
    fitted = {depth: dict(empty_ensembles) for depth in depths}
    max_depth = max(depths)
    if examples_df.isEmpty():
        logger.warning(
            "There are no rows to learn from; the models will always answer 0."
        )
        return fitted
    for stage in range(settings.stages):
        stage_settings = replace(
            settings, max_depth=max_depth, seed=settings.seed + stage
        )
        # Fitting the forest scans the data three times and only needs the median residual.
        median_residuals_df = _with_residuals(
            examples_df, {"point": fitted[max_depth]["point"]}
        )
        forest = _grow_forest(_forest_input(median_residuals_df), stage_settings)
        residuals_df = _with_residuals(examples_df, fitted[max_depth])
        # In the first stage, all estimates have the same residuals and share one histogram.
        residual_cols = {name: name if stage else "point" for name in empty_ensembles}
        for (depth, name), trees in _fit_leaves(
            forest, residuals_df, residual_cols, depths
        ).items():
            fitted[depth][name] = Ensemble(
                fitted[depth][name].trees + trees, QUANTILE_LEVELS[name]
            )
    return fitted


def _with_residuals(
    examples_df: DataFrame, ensembles: Mapping[str, Ensemble]
) -> DataFrame:
    """Add a residual column for each estimate's ensemble.

    Every stage starts from the checkpointed training data, so lineage does not grow across stages.
    """
    if not ensembles["point"].trees:
        return examples_df.withColumns({name: F.col("target") for name in ensembles})
    predictions = ensemble_estimates(list(ensembles.values()), F.col("inputs"))
    return examples_df.withColumn("so_far", predictions).withColumns(
        {name: F.col("target") - F.col("so_far")[i] for i, name in enumerate(ensembles)}
    )


def _forest_input(residuals_df: DataFrame) -> DataFrame:
    """Add the ``label`` used to choose splits: the scaled, signed square root of the median residual.

    The square root stops a few very large accounts from dominating the splits. Rounding to whole
    numbers makes sums order-independent, so ties between splits are broken deterministically.
    """
    return residuals_df.withColumn(
        "label", F.expr("signum(point) * rint(sqrt(100 * abs(point)))")
    )


def _grow_forest(
    rows: DataFrame, settings: ForestSettings
) -> RandomForestRegressionModel:
    return RandomForestRegressor(
        numTrees=settings.trees_per_stage,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
        leafCol="leaves",
    ).fit(rows)


def _fit_leaves(
    forest: RandomForestRegressionModel,
    rows: DataFrame,
    residual_cols: Mapping[str, str],
    depths: Sequence[int],
) -> dict[tuple[int, str], list[Tree]]:
    """Build trees per (depth, estimate), setting each leaf to its residual quantile / tree count.

    ``residual_cols`` maps each estimate to its residual column.
    """
    trees = _saved_trees(rows.sparkSession, forest)
    structures: dict[int, list[tuple[Tree, int]]] = {depth: [] for depth in depths}
    # Leaf IDs are sequential across all depths. Each original leaf maps to one leaf per depth.
    leaf_ids_by_depth: dict[int, list[int]] = {depth: [] for depth in depths}
    leaf_count = 0
    for depth, nodes in product(depths, trees):
        structure, leaf_mapping = _tree_shape(nodes, depth)
        structures[depth].append((structure, leaf_count))
        leaf_ids_by_depth[depth] += [leaf_count + leaf for leaf in leaf_mapping]
        leaf_count += len(structure.leaf_value)

    leaf_offsets = [0, *accumulate(_count_leaves(nodes, 0) for nodes in trees)]
    columns = sorted(set(residual_cols.values()))
    leaf_residuals_df = (
        forest.transform(rows)
        .select(
            *columns, F.posexplode(vector_to_array("leaves")).alias("tree", "in_tree")
        )
        .select(
            F.expr(f"{int_array(leaf_offsets)}[tree] + int(in_tree) AS leaf"),
            F.posexplode(F.array(*columns)).alias("column_no", "residual"),
        )
    )
    leaf_id_exprs = (
        F.expr(f"{int_array(leaf_ids_by_depth[depth])}[leaf]") for depth in depths
    )
    rollup = {"leaf": F.array(*leaf_id_exprs)} if len(depths) > 1 else None
    quantiles_df = binned_quantiles(
        leaf_residuals_df, ["leaf", "column_no"], "residual", QUANTILE_LEVELS, rollup
    )
    quantile_rows = collect_bounded(
        quantiles_df, "leaves of a forest", leaf_count * len(columns)
    )
    leaf_stats = {(columns[row.column_no], row.leaf): row for row in quantile_rows}

    def populate_leaves(structure: Tree, offset: int, estimate: str) -> Tree:
        leaves = [
            leaf_stats[residual_cols[estimate], offset + leaf]
            for leaf in range(len(structure.leaf_value))
        ]
        values = [leaf[estimate] / len(trees) for leaf in leaves]
        return replace(
            structure, leaf_value=values, leaf_count=[leaf.n for leaf in leaves]
        )

    return {
        (depth, estimate): [
            populate_leaves(structure, offset, estimate)
            for structure, offset in structures[depth]
        ]
        for depth, estimate in product(depths, residual_cols)
    }


def _saved_trees(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> list[dict[int, Row]]:
    """Save the forest and read back each tree's nodes, keyed by node ID. The root has ID 0."""
    model_path = new_scratch_folder(spark, "forest")
    forest.write().save(model_path)
    nodes_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(f"{model_path}/data")
    trees: list[dict[int, Row]] = [{} for _ in range(forest.getNumTrees)]
    for row in collect_bounded(nodes_df, "nodes of a forest", forest.totalNumNodes):
        trees[row.treeID][row.nodeData.id] = row.nodeData
    return trees


def _count_leaves(nodes: Mapping[int, Row], node_id: int) -> int:
    node = nodes[node_id]
    if node.leftChild < 0:
        return 1
    return _count_leaves(nodes, node.leftChild) + _count_leaves(nodes, node.rightChild)


def _tree_shape(nodes: Mapping[int, Row], max_depth: int) -> tuple[Tree, list[int]]:
    """Return the tree truncated to ``max_depth`` and the new index of each original leaf.

    Leaves hold placeholder values and are numbered left to right, as in the forest's leaf column.
    """
    tree = Tree([], [], [], [], [], [], [])
    leaf_mapping = []

    def add_node(node_id: int, depth: int) -> int:
        node = nodes[node_id]
        if node.leftChild < 0 or depth == max_depth:
            leaf_mapping.extend([len(tree.leaf_value)] * _count_leaves(nodes, node_id))
            tree.leaf_value.append(0.0)
            return ~(len(tree.leaf_value) - 1)
        split_index = len(tree.split_feature)
        tree.split_feature.append(node.split.featureIndex)
        tree.threshold.append(node.split.leftCategoriesOrThreshold[0])
        tree.missing_left.append(True)
        tree.left_child.append(0)
        tree.right_child.append(0)
        tree.left_child[split_index] = add_node(node.leftChild, depth + 1)
        tree.right_child[split_index] = add_node(node.rightChild, depth + 1)
        return split_index

    add_node(0, 0)
    return tree, leaf_mapping
