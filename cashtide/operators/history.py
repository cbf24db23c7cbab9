"""History features computed from each customer's prior months.

The operators take monthly totals, so a window holds one row per month regardless of an account's
transaction count. Window frames count active months: months without rows are skipped, not filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cashtide.functions.money import money_mean
from cashtide.schema import FLOWS, INFLOW, USER_MONTH_KEYS

# Number of prior active months averaged by the training table's history features.
TRAILING_MONTHS = 5


def user_month_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by month."""
    return Window.partitionBy("user_id").orderBy("month_year")


def preceding_months_window(
    months: int | None, base_window: WindowSpec | None = None
) -> WindowSpec:
    """Return a window over the preceding ``months`` rows, or all preceding rows for ``None``."""
    start = Window.unboundedPreceding if months is None else -months
    return (base_window or user_month_window()).rowsBetween(start, -1)


def segment_label(is_new: Column) -> Column:
    """Return the customer segment label: ``new`` or ``returning``."""
    return F.when(is_new, "new").otherwise("returning")


def flag_new_customers(df: DataFrame) -> DataFrame:
    """Add ``is_new_customer``, true when there is no history. Averages of 0 count as history."""
    return df.withColumn("is_new_customer", F.isnull(INFLOW.history))


def trailing_flow_average(
    monthly: DataFrame, months: int | None = TRAILING_MONTHS
) -> DataFrame:
    """Add each flow's mean over the preceding ``months`` active months, and the new-customer flag."""
    window = preceding_months_window(months)
    averages = {flow.history: money_mean(flow.total, window) for flow in FLOWS}
    return flag_new_customers(monthly.withColumns(averages))


def weighted_trailing_flow_average(
    monthly: DataFrame, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Compute each flow's mean over prior months, with weights from ``months`` (latest) down to 1."""
    window = user_month_window()
    numbered = monthly.withColumn("earlier", F.row_number().over(window) - 1)
    months_used = F.least("earlier", F.lit(months))
    total_weight = months_used * (2 * months + 1 - months_used) / 2

    def weighted_mean(total_col: str) -> Column:
        terms = (
            F.lag(total_col, offset, 0).over(window) * (months + 1 - offset)
            for offset in range(1, months + 1)
        )
        return F.try_divide(sum(terms).cast("double"), total_weight)

    return numbered.select(
        *USER_MONTH_KEYS,
        months_used.alias("months_used"),
        *(
            weighted_mean(flow.total).alias(f"weighted_{flow.column}_avg")
            for flow in FLOWS
        ),
    )


def returning_user_lookup(monthly: DataFrame) -> DataFrame:
    """Build the history lookup for scoring: each customer's mean totals over all active months."""
    return monthly.groupBy("user_id").agg(
        *(money_mean(flow.total).alias(flow.history) for flow in FLOWS)
    )


def join_history_features(features: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join the lookup's averages to per-customer features and flag unmatched customers as new.

    Both sides have one row per customer and grow with the customer count, so the join is neither
    skewed nor suitable for a broadcast hint.
    """
    averages = lookup.select("user_id", *(flow.history for flow in FLOWS))
    return flag_new_customers(features.join(averages, "user_id", "left"))


def compute_customer_history(
    monthly: DataFrame, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Compute each customer's mean totals over all active months and over the latest ``months``."""
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("month_year"))
    ranked = monthly.withColumn(
        "is_recent", F.row_number().over(latest_first) <= months
    )
    recent_totals = {
        flow: F.when(F.col("is_recent"), F.col(flow.total)) for flow in FLOWS
    }
    return ranked.groupBy("user_id").agg(
        F.count("*").alias("active_months"),
        F.max("month_year").alias("last_month"),
        *(money_mean(flow.total).alias(f"all_{flow.column}_avg") for flow in FLOWS),
        *(
            money_mean(recent_totals[flow]).alias(f"recent_{flow.column}_avg")
            for flow in FLOWS
        ),
    )
