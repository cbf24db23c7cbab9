"""Incrementally merge warehouse loads into the stored monthly totals."""

from __future__ import annotations

import math
from collections.abc import Collection
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from cashtide.execution import cached
from cashtide.functions.months import month_of
from cashtide.functions.sql_text import is_one_of
from cashtide.operators.flows import (
    Directions,
    flow_sum_exprs,
    filter_rows_with_user_month,
)
from cashtide.operators.small_tables import collect_bounded
from cashtide.schema import (
    MONTHLY_TOTALS_SCHEMA,
    TOTAL_COLUMNS,
    USER_MONTH_KEYS,
    build_schema,
)
from cashtide.sources.keyed_table import KeyedTable, sum_values

_SCHEMA = build_schema(
    *MONTHLY_TOTALS_SCHEMA, row_count=LongType(), last_loaded_on=DateType()
)
_MERGE_TOTALS = sum_values(largest=["last_loaded_on"])

# Source transactions per write task. Each transaction produces at most one aggregated row.
TRANSACTIONS_PER_WRITE = 250_000


def merged_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of totals, row count and latest load date per customer and month."""
    return KeyedTable(spark, folder, _SCHEMA, USER_MONTH_KEYS, _MERGE_TOTALS)


def merge_loads(
    transactions: DataFrame, directions: Directions, folder: str, daily: bool = False
) -> DataFrame:
    """Merge each new load into the stored totals and return the updated totals.

    A load is all rows with the same ``loaded_on`` month, or the same day if ``daily``. Late-arriving
    rows count toward their transaction month. All loads are aggregated in one scan and one shuffle,
    and merging a load never rereads the history.

    The table metadata records the row count and amounts of each merged load date, so a partially
    merged month can be completed and no date is double-counted at either grain. If a load date is
    redelivered with different control totals, ``ValueError`` is raised before anything is merged.
    """
    table = merged_totals_table(transactions.sparkSession, folder)
    merged_totals = table.note() or {}
    aggregated_df = _aggregate_by_load_and_day(
        transactions, directions, merged_totals, daily
    )
    with cached(aggregated_df.sortWithinPartitions("last_loaded_on")) as cached_df:
        incoming_totals = _control_totals(cached_df.filter(F.isnull("user_id")))
        if changed_days := [
            day
            for day, totals in incoming_totals.items()
            if merged_totals.get(day, totals) != totals
        ]:
            raise ValueError(
                f"load days that were merged with other rows: {', '.join(changed_days)}"
            )
        loads = cached_df.filter(F.isnotnull("user_id"))
        new_days = sorted(incoming_totals.keys() - merged_totals.keys())
        for load_period, days in groupby(
            new_days, lambda day: day if daily else day[:-3]
        ):
            batch_totals = {day: incoming_totals[day] for day in days}
            batch_df = loads.filter(
                F.col("last_loaded_on").isin(
                    *(F.to_date(F.lit(d)) for d in batch_totals)
                )
            )
            batch_id = f"from-day-{len(merged_totals)}-{load_period.lstrip('+')}"
            merged_totals = merged_totals | batch_totals
            num_transactions = sum(
                int(row_count) for row_count, *_ in batch_totals.values()
            )
            num_partitions = math.ceil(num_transactions / TRANSACTIONS_PER_WRITE)
            table.upsert(
                batch_id, batch_df.coalesce(num_partitions), note=merged_totals
            )
    return table.read()


def _aggregate_by_load_and_day(
    transactions: DataFrame,
    directions: Directions,
    merged_days: Collection[str],
    daily: bool,
) -> DataFrame:
    """Aggregate each load by customer and month, excluding load dates that are already merged.

    The same scan yields totals for every load date, merged or not, as rows with a null ``user_id``.
    """
    load_period = F.col("loaded_on") if daily else month_of("loaded_on")
    load_keys = ["new_load", *USER_MONTH_KEYS]
    day_keys = ["loaded_on"]
    return (
        filter_rows_with_user_month(transactions)
        .withColumn(
            "new_load",
            F.when(~F.expr(is_one_of("loaded_on", merged_days)), load_period),
        )
        .groupingSets([load_keys, day_keys], *load_keys, *day_keys)
        .agg(
            *flow_sum_exprs(directions),
            F.count("*").alias("row_count"),
            F.max("loaded_on").alias("last_loaded_on"),
        )
        .filter(F.isnotnull("new_load") | F.isnull("user_id"))
        .select(*_SCHEMA.names)
    )


def _control_totals(daily_df: DataFrame) -> dict[str, list[str]]:
    """Collect the row count and both flow totals for each load date, as strings."""
    sum_exprs = (F.sum(name).cast("string") for name in ("row_count", *TOTAL_COLUMNS))
    totals_df = daily_df.groupBy(F.col("last_loaded_on").cast("string")).agg(*sum_exprs)
    return {
        day: totals for day, *totals in sorted(collect_bounded(totals_df, "load days"))
    }
