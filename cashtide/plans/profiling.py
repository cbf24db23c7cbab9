"""Queries that profile and audit the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators import audits, profiling, sketches
from cashtide.schema import AMOUNT_COLUMN, MEASURE_COLUMNS
from cashtide.sources.warehouse import Warehouse

_CATEGORICAL_COLUMNS = (
    "user_id",
    "transaction_date",
    "transaction_type",
    "mcc_group",
    "memo",
)
_HIGH_CARDINALITY_COLUMNS = ("user_id", AMOUNT_COLUMN, "memo")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and distinct counts per column, plus summary statistics for numeric measures."""
    return profiling.profile_columns(
        Warehouse(spark, data_dir).transactions, MEASURE_COLUMNS
    )


def profile_frequent_values(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequent values of each categorical column."""
    return profiling.frequent_values(
        Warehouse(spark, data_dir).transactions, _CATEGORICAL_COLUMNS, top_n
    )


def profile_amount_histogram(
    spark: SparkSession, data_dir: str, num_bins: int = 50
) -> DataFrame:
    """Return a histogram of transaction amounts."""
    return profiling.histogram(
        Warehouse(spark, data_dir).transactions, AMOUNT_COLUMN, num_bins
    )


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions, which may inflate counts and totals."""
    return audits.repeated_rows(Warehouse(spark, data_dir).transactions)


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total amount for each combination of null fields."""
    return audits.missing_patterns(Warehouse(spark, data_dir).transactions)


def profile_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness by days since month end, to help choose a grace period."""
    return audits.load_delays(Warehouse(spark, data_dir).transactions)


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes that the dictionaries do not map, with the total amount affected."""
    warehouse = Warehouse(spark, data_dir)
    return audits.unknown_codes(
        warehouse.transactions, warehouse.directions, warehouse.mcc_groups
    )


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns in a single pass, with approximate distinct counts and quartiles."""
    return sketches.approx_profile_columns(
        Warehouse(spark, data_dir).transactions, MEASURE_COLUMNS
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the most frequent customer IDs, amounts and memos, with approximate counts."""
    transactions = Warehouse(spark, data_dir).transactions
    return sketches.approx_frequent_values(
        transactions, _HIGH_CARDINALITY_COLUMNS, share
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate active and cumulative distinct customer counts per month."""
    return sketches.approx_active_users(Warehouse(spark, data_dir).transactions)
