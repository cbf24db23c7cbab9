"""History feature checks: baseline accuracy, training-serving skew and late-arriving data."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.functions import metrics
from cashtide.functions.money import money_mean
from cashtide.operators.flows import (
    Directions,
    flow_sum_exprs,
    filter_rows_with_user_month,
)
from cashtide.operators.history import (
    TRAILING_MONTHS,
    preceding_months_window,
    user_month_window,
    trailing_flow_average,
)
from cashtide.schema import FLOWS, HISTORY_FEATURES, TOTAL_COLUMNS, USER_MONTH_KEYS

# Number of prior active months averaged by each baseline (None for all).
BASELINE_WINDOWS = {
    "last_month": 1,
    "trailing_five": TRAILING_MONTHS,
    "all_history": None,
}

# Averages that change by no more than this are not restated.
RESTATEMENT_TOLERANCE = 1e-4

_OLD_PREFIX = "old_"


def baseline_accuracy(monthly: DataFrame) -> DataFrame:
    """Compute the error of predicting monthly totals from history alone, per flow and baseline."""
    estimates = [
        F.struct(
            F.lit(flow.name).alias("flow"),
            F.lit(baseline).alias("baseline"),
            F.col(flow.total).cast("double").alias("target"),
            money_mean(flow.total, preceding_months_window(months)).alias("pred"),
        )
        for flow in FLOWS
        for baseline, months in BASELINE_WINDOWS.items()
    ]
    return (
        monthly.select(F.array(*estimates).alias("estimates"))
        .select(F.inline_outer("estimates"))
        .filter(F.isnotnull("pred"))
        .groupBy("flow", "baseline")
        .agg(metrics.case_count(), metrics.rmse(), metrics.mae())
    )


def history_definition_gap(
    monthly: DataFrame, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Measure the monthly gap between the trailing (training) and all-time (scoring) averages.

    Includes only customers with more than ``months`` prior active months; otherwise both are equal.
    """
    prior_month_count = F.row_number().over(user_month_window()) - 1

    def compute_gap(total_col: str) -> Column:
        # Use a common denominator so the subtraction is exact, however close the two means are.
        trailing_numerator = (
            F.sum(total_col).over(preceding_months_window(months)) * prior_month_count
        )
        all_time_numerator = (
            F.sum(total_col).over(preceding_months_window(None)) * months
        )
        return F.try_divide(
            F.abs(trailing_numerator - all_time_numerator).cast("double"),
            prior_month_count * months,
        )

    gaps = {f"{flow.direction.lower()}_gap": compute_gap(flow.total) for flow in FLOWS}
    agg_funcs = {"mean": F.avg, "max": F.max}
    return (
        monthly.withColumns({"earlier": prior_month_count, **gaps})
        .filter(F.col("earlier") > months)
        .groupBy("month_year")
        .agg(
            F.count("*").alias("users"),
            *(
                func(name).alias(f"{name}_{stat}")
                for name in gaps
                for stat, func in agg_funcs.items()
            ),
        )
    )


def restate_late_history(
    transactions: DataFrame, directions: Directions, cutoff: date
) -> DataFrame:
    """Return the ``trailing_flow_average`` rows changed by transactions loaded after the cutoff.

    ``status`` indicates whether the month was ``added``, its ``totals`` changed, or only its
    ``history`` did. The old and new versions are computed in a single scan to avoid a join.
    """
    monthly = (
        filter_rows_with_user_month(transactions)
        .withColumn("was_loaded", F.col("loaded_on") <= F.lit(cutoff))
        .groupBy(*USER_MONTH_KEYS)
        .agg(
            F.bool_or("was_loaded").alias("existed"),
            *flow_sum_exprs(directions),
            *flow_sum_exprs(directions, where="was_loaded", prefix=_OLD_PREFIX),
        )
    )
    old_window = Window.partitionBy("user_id", "existed").orderBy("month_year")
    old_frame = preceding_months_window(TRAILING_MONTHS, old_window)
    versions = trailing_flow_average(monthly).withColumns(
        {
            _OLD_PREFIX + flow.history: money_mean(_OLD_PREFIX + flow.total, old_frame)
            for flow in FLOWS
        }
    )

    totals_changed = (
        F.col(total_col) != F.col(_OLD_PREFIX + total_col)
        for total_col in TOTAL_COLUMNS
    )
    history_changed = (_average_changed(flow.history) for flow in FLOWS)
    status = (
        F.when(~F.col("existed"), "added")
        .when(reduce(operator.or_, totals_changed), "totals")
        .when(reduce(operator.or_, history_changed), "history")
    )
    restated = versions.select(
        *USER_MONTH_KEYS, *TOTAL_COLUMNS, *HISTORY_FEATURES, status.alias("status")
    )
    return restated.filter(F.isnotnull("status"))


def _average_changed(column: str) -> Column:
    new = F.col(column)
    old = F.col(_OLD_PREFIX + column)
    return (new.isNull() != old.isNull()) | (F.abs(new - old) > RESTATEMENT_TOLERANCE)
