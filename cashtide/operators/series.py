"""Monthly flow statistics: trends across customers and per-customer time series metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.functions.money import money_mean
from cashtide.functions.statistics import approx_quartiles, pearson
from cashtide.operators import ranks
from cashtide.operators.history import user_month_window, segment_label
from cashtide.operators.small_tables import create_local_relation
from cashtide.schema import FLOWS, TOTAL_COLUMNS, Flow

LAGS = (1, 2)


def monthly_flow_means(monthly: DataFrame) -> DataFrame:
    """Average the flow totals over each month's active customers."""
    return monthly.groupBy("month_year").agg(
        *(money_mean(total).alias(f"{total}_mean") for total in TOTAL_COLUMNS)
    )


def monthly_flow_trend(monthly: DataFrame) -> DataFrame:
    """Return the monthly means in long format for a line chart, with months as ``yyyy-MM``."""
    return (
        monthly_flow_means(monthly)
        .withColumn("month_year", F.date_format("month_year", "yyyy-MM"))
        .unpivot("month_year", None, "variable", "value")
    )


def customer_segment_trend(monthly: DataFrame) -> DataFrame:
    """Count new and returning customers per month, with their mean and median totals."""
    keys = ["month_year", "segment"]
    segmented_df = monthly.withColumn(
        "segment", segment_label(F.row_number().over(user_month_window()) == 1)
    )
    unpivoted_df = segmented_df.unpivot(keys, TOTAL_COLUMNS, "total", "value")
    flow_stats = (
        ranks.ranked_values(unpivoted_df, [*keys, "total"], "value")
        .groupBy(*keys, "total")
        .agg(
            F.sum("n").alias("users"),
            (F.sum(F.col("value") * F.col("n")).cast("double") / F.sum("n")).alias(
                "mean"
            ),
            ranks.quantile(0.5).alias("median"),
        )
    )

    def pivot_statistic(statistic: str, flow: Flow) -> Column:
        flow_value = F.when(F.col("total") == flow.total, F.col(statistic))
        return F.max(flow_value).alias(f"{flow.column}_{statistic}")

    return flow_stats.groupBy(*keys, "users").agg(
        *(
            pivot_statistic(statistic, flow)
            for statistic in ("mean", "median")
            for flow in FLOWS
        )
    )


def flow_autocorrelation(monthly: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Compute the autocorrelation of totals per customer, flow and lag (in active months).

    The result is null if there are fewer than two pairs or either series is constant.
    """
    return (
        _with_lagged_pairs(monthly, lags)
        .groupBy("user_id")
        .agg(*_autocorrelation_exprs(lags))
    )


def flow_volatility(monthly: DataFrame) -> DataFrame:
    """Compute ``stddev_pop / mean`` of the totals per customer and flow; null if the mean is 0."""
    return monthly.groupBy("user_id").agg(
        F.count("*").alias("active_months"), *_volatility_exprs()
    )


def compute_series_statistics(
    monthly: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute each customer's autocorrelations and volatilities in a single aggregation."""
    lagged_df = _with_lagged_pairs(monthly, lags)
    return lagged_df.groupBy("user_id").agg(
        *_autocorrelation_exprs(lags), *_volatility_exprs()
    )


def series_summary(customer_stats: DataFrame) -> DataFrame:
    """Return one row per column except ``user_id``, with count, mean, stddev and exact quartiles."""
    summary = ranks.describe(_unpivot_series(customer_stats), ["series"], "value")
    return _fill_missing_series(summary, customer_stats)


def approx_series_summary(customer_stats: DataFrame) -> DataFrame:
    """Single-pass variant of ``series_summary``: count, min, max and approximate quartiles."""
    summary = (
        _unpivot_series(customer_stats)
        .groupBy("series")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("min_value"),
            *approx_quartiles("value"),
            F.max("value").alias("max_value"),
        )
    )
    return _fill_missing_series(summary, customer_stats)


def _with_lagged_pairs(monthly: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Add each flow's current and lagged totals, offset and cast to double for correlation.

    The current series always includes the customer's last total, and the lagged series the first.
    Subtracting these offsets as decimals leaves the correlation unchanged, preserves cent precision
    for large totals, and reduces a constant series to exact zeros.
    """
    user_window = user_month_window()
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_columns = {}
    for flow in FLOWS:
        total = F.col(flow.total)
        offset_columns[f"{flow.name}_now"] = total - F.last(total).over(
            unbounded_window
        )
        for lag in lags:
            lagged_total = F.lag(total, lag).over(user_window)
            offset_columns[f"{flow.name}_lag{lag}"] = lagged_total - F.first(
                total
            ).over(unbounded_window)
    return monthly.withColumns(
        {name: column.cast("double") for name, column in offset_columns.items()}
    )


def _autocorrelation_exprs(lags: Sequence[int]) -> list[Column]:
    def correlate_at_lag(flow: Flow, lag: int) -> Column:
        correlation = pearson(F.col(f"{flow.name}_now"), F.col(f"{flow.name}_lag{lag}"))
        return correlation.alias(f"{flow.name}_autocorr_lag{lag}")

    return [correlate_at_lag(flow, lag) for flow in FLOWS for lag in lags]


def _volatility_exprs() -> list[Column]:
    return [
        F.try_divide(F.stddev_pop(flow.total), money_mean(flow.total)).alias(
            f"{flow.name}_rel_std"
        )
        for flow in FLOWS
    ]


def _unpivot_series(customer_stats: DataFrame) -> DataFrame:
    return customer_stats.unpivot("user_id", None, "series", "value")


def _fill_missing_series(summary: DataFrame, customer_stats: DataFrame) -> DataFrame:
    names = [(name,) for name in customer_stats.columns if name != "user_id"]
    series_df = create_local_relation(summary.sparkSession, names, "series string")
    return series_df.join(summary, "series", "left").fillna({"n": 0})
