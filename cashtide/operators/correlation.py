"""Pairwise Pearson correlations and correlation-based feature pruning for wide tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.functions.statistics import correlation_from_moments, pearson
from cashtide.operators import moments
from cashtide.operators.inputs import input_column_names, select_inputs
from cashtide.operators.moments import PairwiseMoments
from cashtide.operators.small_tables import collect_bounded, create_local_relation

# Columns whose absolute correlation exceeds this threshold are treated as duplicates.
DUPLICATE_THRESHOLD = 0.90

# Correlations within this tolerance are tied, so floating-point error cannot affect selection.
TIE_TOLERANCE = 1e-12

_PARTIAL_SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# Pickle the moments module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(moments)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the strict lower triangle of the correlation matrix in long format.

    ``col_a`` comes after ``col_b`` in ``columns``. Each pair uses the ``n`` rows where both values
    are present. ``correlation`` is null if ``n < 2`` or either column is constant over those rows.
    """
    return _indexed_matrix(df, columns).drop("a", "b")


def correlated_groups(
    df: DataFrame, columns: Sequence[str], threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return each column that is highly correlated with earlier ones, listing those in order."""
    sorted_matches = F.array_sort(F.collect_list(F.struct("b", "col_b")))
    return (
        _indexed_matrix(df, columns)
        .filter(F.abs("correlation") > threshold)
        .groupBy(F.col("col_a").alias("column_name"))
        .agg(sorted_matches["col_b"].alias("earlier_columns"))
    )


def target_correlation(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return each feature's absolute correlation with the target, flagging the first maximum."""
    feature_cols = [name for name in columns if name != target]
    label_col, *input_cols = input_column_names(len(feature_cols) + 1)
    scores_df = (
        select_inputs(df, [target, *feature_cols])
        .selectExpr(
            label_col,
            f"posexplode(array({', '.join(input_cols)})) AS (position, value)",
        )
        .groupBy("position")
        .agg(F.abs(pearson(F.col("value"), F.col(label_col))).alias("abs_correlation"))
    )
    feature_rows = [
        (position, target, name) for position, name in enumerate(feature_cols)
    ]
    schema = "position int, target string, column_name string"
    scores_df = create_local_relation(df.sparkSession, feature_rows, schema).join(
        scores_df, "position", "left"
    )
    target_window = Window.partitionBy("target")
    is_max = (
        F.col("abs_correlation")
        >= F.max("abs_correlation").over(target_window) - TIE_TOLERANCE
    )
    best_position = F.min(F.when(F.col("leads"), F.col("position"))).over(target_window)
    return scores_df.withColumn("leads", is_max).select(
        "column_name",
        "abs_correlation",
        F.col("position").eqNullSafe(best_position).alias("is_best"),
    )


@dataclass(frozen=True)
class AbsoluteCorrelations:
    """Absolute pairwise correlations, collected to the driver for feature selection."""

    columns: Sequence[str]
    by_pair: Mapping[frozenset[str], float]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> AbsoluteCorrelations:
        """Compute the matrix in Spark and collect it. Its size is independent of the row count."""
        matrix_df = correlation_matrix(df, columns).filter(F.isnotnull("correlation"))
        pairs = collect_bounded(matrix_df, "correlation matrix", len(columns) ** 2)
        return cls(
            columns, {frozenset((p.col_a, p.col_b)): abs(p.correlation) for p in pairs}
        )

    def between(self, col_a: str, col_b: str) -> float:
        """Return the pair's absolute correlation, or -1 if undefined so that it ranks last."""
        return (
            1.0 if col_a == col_b else self.by_pair.get(frozenset((col_a, col_b)), -1.0)
        )


def redundant_columns(
    correlations: AbsoluteCorrelations,
    target: str,
    threshold: float = DUPLICATE_THRESHOLD,
    protect: Collection[str] = (),
) -> dict[str, str]:
    """Map each column to drop to the highly correlated column selected in its place.

    Columns are processed in order. Each is compared with the retained columns it correlates with
    above ``threshold``, and only the one most correlated with the target is kept. Ties favor the
    current column. Columns in ``protect`` are never dropped.
    """
    retained: list[str] = []
    replacements: dict[str, str] = {}
    for candidate in correlations.columns:
        group = [
            candidate,
            *(
                name
                for name in retained
                if correlations.between(candidate, name) > threshold
            ),
        ]
        cutoff = (
            max(correlations.between(name, target) for name in group) - TIE_TOLERANCE
        )
        best_col = next(
            name for name in group if correlations.between(name, target) >= cutoff
        )
        replacements |= {
            name: best_col for name in group if name != best_col and name not in protect
        }
        retained = [name for name in (*retained, candidate) if name not in replacements]
    return replacements


def pruning_decisions(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    threshold: float = DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Report whether pruning keeps each column and, if not, which column replaced it."""
    replacements = redundant_columns(
        AbsoluteCorrelations.of(df, columns), target, threshold
    )
    return create_local_relation(
        df.sparkSession,
        [
            (name, i, name not in replacements, replacements.get(name))
            for i, name in enumerate(columns)
        ],
        "column_name string, position int, kept boolean, dropped_for string",
    )


def _indexed_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation matrix with each pair's column indices, ``a`` and ``b``."""
    pairs_df = create_local_relation(
        df.sparkSession,
        [(a, b, columns[a], columns[b]) for a in range(len(columns)) for b in range(a)],
        "a bigint, b bigint, col_a string, col_b string",
    )
    correlations_df = _merge_partials(_partial_moments(select_inputs(df, columns)))
    return pairs_df.join(correlations_df, ["a", "b"], "left").fillna({"n": 0})


def _partial_moments(numeric_df: DataFrame) -> DataFrame:
    """Compute one row of moments per partition and column pair.

    The work is quadratic in the number of columns, so it uses matrix multiplication. SQL would
    need thousands of aggregates, or as many copies of every row.
    """
    num_columns = len(numeric_df.columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = PairwiseMoments(num_columns)
        for batch in batches:
            stats.add(batch.to_tensor(null_to_nan=True).to_numpy())
        a, b = np.nonzero(np.tril(stats.n, -1))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": stats.n[a, b],
                "mean_a": stats.mean[a, b],
                "mean_b": stats.mean[b, a],
                "squares_a": stats.squares[a, b],
                "squares_b": stats.squares[b, a],
                "products": stats.products[a, b],
            }
        )

    return numeric_df.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)


def _merge_partials(partials_df: DataFrame) -> DataFrame:
    """Compute correlations by combining within-partition and between-partition moments."""
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")

    def center_mean(mean_col: str) -> Column:
        all_equal = F.min(mean_col).over(pair_window) == F.max(mean_col).over(
            pair_window
        )
        global_mean = F.sum(n * F.col(mean_col)).over(pair_window) / F.sum(n).over(
            pair_window
        )
        return F.when(all_equal, 0.0).otherwise(F.col(mean_col) - global_mean)

    correlation = correlation_from_moments(
        F.expr("sum(products + n * step_a * step_b)"),
        F.expr("sum(squares_a + n * step_a * step_a)"),
        F.expr("sum(squares_b + n * step_b * step_b)"),
    )
    return (
        partials_df.withColumns(
            {"step_a": center_mean("mean_a"), "step_b": center_mean("mean_b")}
        )
        .groupBy("a", "b")
        .agg(F.sum(n).alias("n"), correlation.alias("correlation"))
    )
