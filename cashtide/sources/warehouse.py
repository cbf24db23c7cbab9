"""Read the warehouse, a directory with one Parquet file or subdirectory per table."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cashtide import schema
from cashtide.execution import run_concurrently
from cashtide.models.scoring import FlowModel
from cashtide.models.trees import Ensemble, Tree
from cashtide.operators.flows import compute_monthly_targets
from cashtide.operators.small_tables import collect_bounded
from cashtide.schema import ESTIMATE_TYPES, FLOWS, Flow
from cashtide.sources.dictionaries import Dictionaries, load_dictionary
from cashtide.sources.parquet_tables import read_parquet_in_splits

TABLE_SCHEMAS = {
    "transactions": schema.TRANSACTIONS_SCHEMA,
    "inbox_lines": schema.INBOX_LINES_SCHEMA,
    "past_predictions": schema.PAST_PREDICTIONS_SCHEMA,
    "transaction_types": schema.TRANSACTION_TYPES_SCHEMA,
    "mcc_groups": schema.MCC_GROUPS_SCHEMA,
    "model_features": schema.MODEL_FEATURES_SCHEMA,
    "model_trees": schema.MODEL_TREES_SCHEMA,
}

# Cap the tree count because the models are shipped with every scoring task.
MAX_TREES = 50_000


@dataclass
class Warehouse:
    """Exposes a directory's fact tables as DataFrames and its small tables as Python objects."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return posixpath.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid schema inference."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def transactions(self) -> DataFrame:
        """Transaction history, read in splits small enough to group by customer in memory."""
        return read_parquet_in_splits(
            self.spark, self.path("transactions"), schema.TRANSACTIONS_SCHEMA
        )

    @cached_property
    def inbox_lines(self) -> DataFrame:
        """CSV files awaiting scoring, with one row per line."""
        return self.table("inbox_lines")

    @cached_property
    def past_predictions(self) -> DataFrame:
        """Archived scoring runs, with the totals they estimated."""
        return self.table("past_predictions")

    @cached_property
    def monthly_totals(self) -> DataFrame:
        """Historical inflow and outflow totals per customer and active month."""
        return compute_monthly_targets(self.transactions, self.directions)

    @cached_property
    def directions(self) -> dict[str, str | None]:
        """Mapping from transaction type to direction."""
        return load_dictionary(self.table("transaction_types"), "type", "direction")

    @cached_property
    def mcc_groups(self) -> dict[int, str | None]:
        """Mapping from merchant category (MCC group) to its description."""
        return load_dictionary(self.table("mcc_groups"), "mcc_group", "explanation")

    @cached_property
    def dictionaries(self) -> Dictionaries:
        """The direction and MCC group lookups, loaded concurrently."""
        lookups = run_concurrently(
            self.spark, lambda: self.directions, lambda: self.mcc_groups
        )
        return Dictionaries(*lookups)

    @cached_property
    def feature_lists(self) -> dict[str, list[str]]:
        """Feature names of the deployed models, keyed by flow name."""
        rows = collect_bounded(
            self.table("model_features"), "model_features", len(FLOWS)
        )
        return {row.flow: row.feature_names for row in rows}

    @cached_property
    def models(self) -> dict[Flow, FlowModel]:
        """The six deployed models. Raises ``LookupError`` if any lacks trees or a feature list."""
        feature_lists, tree_rows = run_concurrently(
            self.spark,
            lambda: self.feature_lists,
            lambda: collect_bounded(
                self.table("model_trees"), "model_trees", MAX_TREES
            ),
        )
        trees: dict[tuple[str, str], list[Tree]] = {}
        for row in sorted(tree_rows, key=lambda row: row.tree_id):
            tree = Tree(*(row[field.name] for field in fields(Tree)))
            trees.setdefault((row.flow, row.estimate), []).append(tree)
        missing = [
            f"{flow.name}_{estimate}"
            for flow in FLOWS
            for estimate in ESTIMATE_TYPES
            if (flow.name, estimate) not in trees or flow.name not in feature_lists
        ]
        if missing:
            raise LookupError(f"models that are not deployed: {', '.join(missing)}")
        return {
            flow: FlowModel(
                feature_lists[flow.name],
                {
                    estimate: Ensemble(trees[flow.name, estimate])
                    for estimate in ESTIMATE_TYPES
                },
            )
            for flow in FLOWS
        }
