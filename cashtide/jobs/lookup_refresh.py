"""Incrementally refresh the history lookup from new files without rereading past transactions."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from cashtide.operators.flows import Directions, compute_monthly_targets
from cashtide.operators.line_parsing import ParsedLines
from cashtide.schema import FLOWS, MONTHLY_TOTALS_SCHEMA, USER_KEYS, build_schema
from cashtide.sources.append_table import AppendTable
from cashtide.sources.keyed_table import KeyedTable

_TOTALS_SCHEMA = build_schema(*MONTHLY_TOTALS_SCHEMA, from_file=BooleanType())
_LOOKUP_SCHEMA = build_schema(
    user_id=LongType(),
    active_months=LongType(),
    **{flow.history: DoubleType() for flow in FLOWS},
    status=StringType(),
)


class RefreshableLookup:
    """The stored ``lookup`` table and the monthly totals used to refresh it.

    Totals are needed to update the means, as a late-arriving row may or may not add an active month.
    ``status`` records whether files ``inserted`` a customer, ``updated`` them or ``kept`` them as is.
    """

    def __init__(
        self, spark: SparkSession, folder: str, directions: Directions
    ) -> None:
        self.lookup = KeyedTable(
            spark, join(folder, "lookup"), _LOOKUP_SCHEMA, USER_KEYS
        )
        self.totals = AppendTable(spark, join(folder, "monthly_totals"), _TOTALS_SCHEMA)
        self._directions = directions

    def start_with(self, transactions: DataFrame) -> None:
        """Bootstrap the lookup from the transaction history, unless already done."""
        self.totals.append("warehouse", self._monthly(transactions, from_file=False))
        self._catch_up()

    def add_files(self, parsed: ParsedLines) -> None:
        """Upsert the customers found in new files, identified by file name."""
        self.totals.append_files(parsed, lambda df: self._monthly(df, from_file=True))
        self._catch_up()

    def _monthly(self, transactions: DataFrame, from_file: bool) -> DataFrame:
        monthly_df = compute_monthly_targets(transactions, self._directions)
        return monthly_df.withColumn("from_file", F.lit(from_file))

    def _catch_up(self) -> None:
        """Upsert customers from all unapplied commits, including any left by an interrupted run."""
        commits = self.totals.commits
        for index, commit in enumerate(commits):
            if self.lookup.holds(commit.number):
                continue
            totals_df = self.totals.read([commit])
            if index:
                previous_df = self.totals.read(commits[:index])
                totals_df = totals_df.union(
                    previous_df.join(totals_df, "user_id", "left_semi")
                )
            self.lookup.upsert(commit.number, _build_lookup(totals_df))


def _build_lookup(totals_df: DataFrame) -> DataFrame:
    """Build the lookup from monthly totals, which may have several rows per customer and month."""
    active_months = F.count_distinct("month_year")
    status = F.when(F.bool_and("from_file"), "inserted").when(
        F.bool_or("from_file"), "updated"
    )
    return (
        totals_df.repartition("user_id")
        .groupBy("user_id")
        .agg(
            active_months.alias("active_months"),
            *(
                (F.sum(flow.total).cast("double") / active_months).alias(flow.history)
                for flow in FLOWS
            ),
            status.otherwise("kept").alias("status"),
        )
    )
