"""Data quality checks for transaction issues that silently distort features and totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.money import money_sum
from cashtide.functions.months import DAYS_AFTER_MONTH_END
from cashtide.operators.flows import Directions, flow_condition_sql, has_user_and_date
from cashtide.operators.ranks import running_totals
from cashtide.schema import AMOUNT_COLUMN, BASE_TRANSACTION_COLUMNS, FLOWS

MISSING_FLAGS = {
    "no_user": "user_id",
    "no_date": "transaction_date",
    "no_type": "transaction_type",
    "no_mcc": "mcc_group",
    "no_amount": AMOUNT_COLUMN,
}


def missing_patterns(transactions_df: DataFrame) -> DataFrame:
    """Return the row count, row share and total amount per observed combination of null fields."""
    null_flags = (
        F.isnull(column).alias(flag) for flag, column in MISSING_FLAGS.items()
    )
    return transactions_df.groupBy(*null_flags).agg(
        F.count("*").alias("row_count"),
        (F.count("*") / transactions_df.count()).alias("share"),
        money_sum().alias("amount_sum"),
    )


def repeated_rows(transactions_df: DataFrame) -> DataFrame:
    """Find duplicate transactions, ignoring memos, with their counts and first and last load dates."""
    return (
        transactions_df.groupBy(*BASE_TRANSACTION_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("loaded_on").alias("first_loaded_on"),
            F.max("loaded_on").alias("last_loaded_on"),
        )
        .filter("copies > 1")
    )


def load_delays(transactions_df: DataFrame) -> DataFrame:
    """Summarize transactions that have a customer and date by load delay, in days after month end.

    ``share_on_time`` is the cumulative share of these rows loaded within each grace period.
    """
    delay_days = F.expr(f"greatest({DAYS_AFTER_MONTH_END}, 0) AS value")
    delay_totals_df = (
        transactions_df.filter(has_user_and_date())
        .groupBy(F.lit(0).alias("all_rows"), delay_days)
        .agg(F.count("*").alias("n"), money_sum().alias("amount_sum"))
    )
    return running_totals(delay_totals_df, ["all_rows"], ["n"]).selectExpr(
        "value AS grace_days",
        "n AS row_count",
        "amount_sum",
        "n_through / n_total share_on_time",
    )


def unknown_codes(
    transactions_df: DataFrame, directions: Directions, mcc_groups: Iterable[int]
) -> DataFrame:
    """Report codes that map to no flow or no feature column, with row and customer counts.

    ``problem`` is ``unknown_type``, ``no_direction`` or ``unknown_mcc``. A transaction can have
    both a type problem and an MCC problem.
    """
    type_code = F.col("transaction_type")
    mcc_group = F.col("mcc_group")
    has_direction = F.expr(
        " OR ".join(flow_condition_sql(flow, directions) for flow in FLOWS)
    )
    type_problem = (
        F.when(type_code.isNull(), None)
        .when(~type_code.isin(list(directions)), "unknown_type")
        .when(~has_direction, "no_direction")
    )
    mcc_problem = F.when(
        mcc_group.isNotNull() & ~mcc_group.isin(list(mcc_groups)), "unknown_mcc"
    )
    problems = F.array(
        F.struct(type_problem.alias("problem"), type_code.alias("code")),
        F.struct(mcc_problem.alias("problem"), mcc_group.cast("string").alias("code")),
    )
    return (
        transactions_df.filter(type_problem.isNotNull() | mcc_problem.isNotNull())
        .select("user_id", "transaction_date", AMOUNT_COLUMN, F.inline(problems))
        .filter(F.isnotnull("problem"))
        .groupBy("problem", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            money_sum().alias("amount_sum"),
            F.min("transaction_date").alias("first_date"),
        )
    )
