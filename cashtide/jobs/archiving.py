"""Month-partitioned transaction history with exactly-once appends of scored files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cashtide.functions.money import money_sum
from cashtide.functions.months import month_label
from cashtide.operators.line_parsing import ParsedLines
from cashtide.schema import TRANSACTIONS_SCHEMA, build_schema
from cashtide.sources.append_table import AppendTable

_SCHEMA = build_schema(
    *TRANSACTIONS_SCHEMA, file_name=StringType(), month_label=StringType()
)


class TransactionHistory:
    """Append-only transaction table partitioned by transaction month; rows are not deduplicated."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = AppendTable(spark, folder, _SCHEMA, partition_by=["month_label"])

    def start_with(self, transactions: DataFrame) -> bool:
        """Bootstrap the history from warehouse transactions; a no-op if already done."""
        return self.table.append("warehouse", _with_month_label(transactions))

    def add_files(self, parsed: ParsedLines, loaded_on: date) -> bool:
        """Append accepted rows and quarantine rejected lines from new files, identified by name."""
        return self.table.append_files(
            parsed,
            lambda df: _with_month_label(df.withColumn("loaded_on", F.lit(loaded_on))),
        )

    def month_summary(self) -> DataFrame:
        """Return total rows, rows added from files, distinct customers and total amount per month."""
        return (
            self.table.read()
            .groupBy("month_label")
            .agg(
                F.count("*").alias("row_count"),
                F.count("file_name").alias("added_rows"),
                F.count_distinct("user_id").alias("users"),
                money_sum().alias("amount_sum"),
            )
        )


def _with_month_label(df: DataFrame) -> DataFrame:
    return df.withColumn("month_label", month_label("transaction_date"))
