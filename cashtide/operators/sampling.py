"""Deterministic customer-level sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.months import in_month
from cashtide.operators.flows import (
    Directions,
    attach_direction,
    has_user_and_date,
    compute_monthly_targets,
    filter_rows_with_user,
)
from cashtide.operators.small_tables import join_lookup
from cashtide.schema import BASE_TRANSACTION_COLUMNS, USER_KEYS


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs."""
    return filter_rows_with_user(df).select("user_id").distinct()


def sample_user_ids(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` user IDs, or return all of them if there are fewer.

    IDs are ranked by a seeded hash, so the sample is independent of row order and partitioning.
    """
    sort_key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    return (
        distinct_users(df)
        .withColumn("lot", sort_key)
        .orderBy("lot", *USER_KEYS)
        .limit(size)
        .drop("lot")
    )


def sample_rows_by_user(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return all rows for ``size`` randomly sampled customers."""
    return join_lookup(df, sample_user_ids(df, size, seed), USER_KEYS, "left_semi")


def sample_month_extract(
    transactions: DataFrame, directions: Directions, month: date, size: int, seed: int
) -> DataFrame:
    """Return one month's transactions, with direction, for customers sampled from all months."""
    month_df = transactions.filter(in_month("transaction_date", month))
    sampled_df = join_lookup(
        month_df, sample_user_ids(transactions, size, seed), USER_KEYS, "left_semi"
    )
    return attach_direction(sampled_df.select(*BASE_TRANSACTION_COLUMNS), directions)


def label_trajectories(monthly: DataFrame) -> DataFrame:
    """Format ``month_year`` in the monthly totals as a ``yyyyMM`` axis label."""
    return monthly.withColumn("month_year", F.date_format("month_year", "yyyyMM"))


def user_flow_trajectories(
    transactions: DataFrame, directions: Directions, size: int, seed: int
) -> DataFrame:
    """Compute monthly totals for randomly sampled customers, aggregating only their rows."""
    sampled_df = sample_rows_by_user(
        transactions.filter(has_user_and_date()), size, seed
    )
    return label_trajectories(compute_monthly_targets(sampled_df, directions))
