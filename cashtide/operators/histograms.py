"""Approximate quantiles for many groups, using histograms with bins of equal relative width.

``percentile_approx`` keeps an object per group and falls back to sort-based aggregation when a task
sees more than 128 groups. A bin holds only three numbers, so a plain hash aggregate suffices, and
the result is independent of row order and partitioning. The binning scheme follows Masson,
Rim and Lee, "DDSketch", 2019.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Approximate width of a bin relative to the magnitude of its values.
RELATIVE_BIN_WIDTH = 0.01

# Bins stop narrowing below this magnitude, so amounts of up to 26 digits need under 13,000 bins.
MIN_SCALE = 0.01


def binned_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    roll_up: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the value count ``n`` and a quantile per named probability for each non-empty group.

    A quantile is the smallest value whose cumulative frequency reaches the probability. Its bin
    is found exactly, and the result is interpolated between that bin's min and max. Null values
    are ignored; all others must be finite.

    ``roll_up`` replaces a key by exploding an array computed from the keys. A row then contributes
    to several groups, but is binned only once.
    """
    value = F.col(value_col).cast("double")
    magnitude = F.ceil(F.log1p(F.abs(value) / MIN_SCALE) / RELATIVE_BIN_WIDTH)
    bins = (
        df.filter(value.isNotNull())
        .groupBy(*keys, (F.signum(value) * magnitude).cast("int").alias("_bin"))
        .agg(
            F.count("*").alias("_n"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
    )
    for key, groups in (roll_up or {}).items():
        merge_exprs = (
            F.sum("_n").alias("_n"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
        bins = (
            bins.withColumn(key, F.explode(groups))
            .groupBy(*keys, "_bin")
            .agg(*merge_exprs)
        )
    bin_window = Window.partitionBy(*keys).orderBy("_bin")
    cumulative_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_bins = bins.withColumns(
        {
            "_below": F.sum("_n").over(cumulative_window) - F.col("_n"),
            "_total": F.sum("_n").over(full_window),
        }
    )
    quantiles = (
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative_bins.groupBy(*keys).agg(F.sum("_n").alias("n"), *quantiles)


def _quantile(probability: float) -> Column:
    rank_in_bin = (
        F.greatest(F.ceil(F.col("_total") * probability), F.lit(1))
        - 1
        - F.col("_below")
    )
    fraction = F.zeroifnull(F.try_divide(rank_in_bin, F.col("_n") - 1))
    estimate = F.col("_low") + (F.col("_high") - F.col("_low")) * fraction
    return F.max(F.when(rank_in_bin.between(0, F.col("_n") - 1), estimate))
