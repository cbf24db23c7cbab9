"""Inflows and outflows per transaction, customer and month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtide.functions.money import money_sum
from cashtide.functions.months import month_of
from cashtide.functions.sql_text import is_one_of, string_array
from cashtide.schema import AMOUNT_COLUMN, FLOWS, USER_KEYS, USER_MONTH_KEYS, Flow

# Maps each transaction type code to its direction. Its size is validated on load, so it can be
# inlined in expressions and looked up without a join or shuffle.
Directions = Mapping[str, str | None]


def flow_condition_sql(flow: Flow, directions: Directions) -> str:
    """Return a SQL predicate for transaction types whose direction exactly matches the flow's."""
    codes = (
        code for code, direction in directions.items() if direction == flow.direction
    )
    return is_one_of("transaction_type", codes)


def flow_sum_exprs(
    directions: Directions, where: str = "true", prefix: str = ""
) -> list[Column]:
    """Return the ``in_flow_sum`` and ``out_flow_sum`` aggregates over rows matching a SQL predicate.

    Signs are preserved, and outflow is not negated.
    """
    return [
        money_sum(f"{flow_condition_sql(flow, directions)} AND ({where})").alias(
            prefix + flow.total
        )
        for flow in FLOWS
    ]


def attach_direction(transactions: DataFrame, directions: Directions) -> DataFrame:
    """Add ``direction`` by looking up each row's transaction type; null for unknown types."""
    lookup = f"map_from_arrays({string_array(directions)}, {string_array(directions.values())})"
    return transactions.withColumn("direction", F.expr(f"{lookup}[transaction_type]"))


def split_flows(transactions: DataFrame) -> DataFrame:
    """Add ``in_flow`` and ``out_flow``: the amount if the row's ``direction`` matches, else 0."""
    return transactions.withColumns(
        {
            flow.column: F.when(
                F.col("direction") == flow.direction, F.col(AMOUNT_COLUMN)
            ).otherwise(0)
            for flow in FLOWS
        }
    )


def month_bucket(transactions: DataFrame) -> DataFrame:
    """Add ``month_year``, the transaction date truncated to the first day of the month."""
    return transactions.withColumn("month_year", month_of("transaction_date"))


def has_user_and_date() -> Column:
    """Return a predicate for rows with a non-null ``user_id`` and ``transaction_date``."""
    return F.isnotnull("user_id") & F.isnotnull("transaction_date")


def filter_rows_with_user(transactions: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id``."""
    return transactions.filter(F.isnotnull("user_id"))


def filter_rows_with_user_month(transactions: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id`` and ``transaction_date``, and add ``month_year``."""
    return month_bucket(transactions.filter(has_user_and_date()))


def aggregate_flow_totals(
    df: DataFrame, keys: Sequence[str], directions: Directions
) -> DataFrame:
    """Sum inflow and outflow per key. Keys with no contributing rows get zeros."""
    return df.groupBy(*keys).agg(*flow_sum_exprs(directions))


def compute_user_targets(transactions: DataFrame, directions: Directions) -> DataFrame:
    """Sum inflow and outflow per customer over the whole input, regardless of date."""
    return aggregate_flow_totals(
        filter_rows_with_user(transactions), USER_KEYS, directions
    )


def compute_monthly_targets(
    transactions: DataFrame, directions: Directions
) -> DataFrame:
    """Sum inflow and outflow per customer and active month. Also supports streaming DataFrames."""
    return aggregate_flow_totals(
        filter_rows_with_user_month(transactions), USER_MONTH_KEYS, directions
    )
