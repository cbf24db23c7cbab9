"""Streaming jobs that maintain flow totals and historical averages from transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType

from cashtide.execution import cached, run_concurrently
from cashtide.functions.months import DAYS_AFTER_MONTH_END
from cashtide.operators.flows import (
    Directions,
    flow_sum_exprs,
    has_user_and_date,
    compute_monthly_targets,
    filter_rows_with_user_month,
)
from cashtide.operators.history import compute_customer_history
from cashtide.schema import (
    FLOWS,
    MONTHLY_TOTALS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    USER_KEYS,
    USER_MONTH_KEYS,
    build_schema,
)
from cashtide.sources.append_table import AppendTable
from cashtide.sources.keyed_table import KeyedTable, sum_values
from cashtide.streaming.job import AggregationJob, StreamJob

_CLOSED_TOTALS_SCHEMA = build_schema(
    *MONTHLY_TOTALS_SCHEMA, on_time_rows=LongType(), late_rows=LongType()
)
_CUSTOMER_HISTORY_SCHEMA = build_schema(
    user_id=LongType(),
    active_months=LongType(),
    last_month=DateType(),
    **{
        f"{period}_{flow.column}_avg": DoubleType()
        for period in ("all", "recent")
        for flow in FLOWS
    },
)


class MonthlyTargetsJob(AggregationJob):
    """Maintains month-to-date inflow and outflow totals per customer."""

    def __init__(
        self, spark: SparkSession, job_dir: str, directions: Directions
    ) -> None:
        super().__init__(spark, job_dir)
        self.table = KeyedTable(
            spark, self.path("totals"), MONTHLY_TOTALS_SCHEMA, USER_MONTH_KEYS
        )
        self._directions = directions

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_monthly_targets(stream_df, self._directions)


class CustomerHistoryJob(StreamJob):
    """Maintains each customer's average totals over all active months and the most recent ones.

    Late data can change any month, so the monthly totals are also stored and used to recompute
    the averages for the customers in each batch.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, directions: Directions
    ) -> None:
        super().__init__(spark, job_dir)
        self.table = KeyedTable(
            spark, self.path("lookup"), _CUSTOMER_HISTORY_SCHEMA, USER_KEYS
        )
        self.totals = KeyedTable(
            spark,
            self.path("totals"),
            MONTHLY_TOTALS_SCHEMA,
            USER_MONTH_KEYS,
            sum_values(),
        )
        self._directions = directions

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.totals.upsert(label, compute_monthly_targets(batch_df, self._directions))
        self.table.upsert(
            label, compute_customer_history(self.totals.touched_by(label, USER_KEYS))
        )


class MonthCloseJob(StreamJob):
    """Maintains monthly totals that are finalized ``grace_days`` after month end.

    Rows loaded after the cutoff are counted and appended to ``late_rows``, but excluded from the
    totals. Lateness is derived from the row rather than a watermark, so it is independent of
    arrival order. Rows missing a customer or date go to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, directions: Directions, grace_days: int
    ) -> None:
        super().__init__(spark, job_dir)
        self.table = KeyedTable(
            spark,
            self.path("totals"),
            _CLOSED_TOTALS_SCHEMA,
            USER_MONTH_KEYS,
            sum_values(),
        )
        self.late_rows = AppendTable(spark, self.path("late_rows"), TRANSACTIONS_SCHEMA)
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), TRANSACTIONS_SCHEMA
        )
        self._directions = directions
        self._grace_days = grace_days

    def apply(self, batch_df: DataFrame, label: str) -> None:
        is_late = f"{DAYS_AFTER_MONTH_END} > {self._grace_days:d}"
        totals_df = (
            filter_rows_with_user_month(batch_df)
            .groupBy(*USER_MONTH_KEYS)
            .agg(
                *flow_sum_exprs(self._directions, where=f"NOT {is_late}"),
                F.expr(f"count_if(NOT {is_late}) AS on_time_rows"),
                F.expr(f"count_if({is_late}) AS late_rows"),
            )
        )
        # Cache only the few late or invalid rows, which both appends read.
        with cached(
            batch_df.filter(~has_user_and_date() | F.expr(is_late))
        ) as excluded_df:
            run_concurrently(
                self.spark,
                lambda: self.table.upsert(label, totals_df),
                lambda: self.late_rows.append(
                    label, excluded_df.filter(has_user_and_date())
                ),
                lambda: self.quarantine.append(
                    label, excluded_df.filter(~has_user_and_date())
                ),
            )
