"""CSV extracts of the transaction history in the scoring job's input format."""

from __future__ import annotations

import logging
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cashtide.execution import checkpoint
from cashtide.functions.csv_fields import null_if_missing
from cashtide.functions.money import money_sum
from cashtide.functions.months import month_label
from cashtide.operators.flows import Directions
from cashtide.operators.sampling import sample_month_extract
from cashtide.schema import (
    BASE_TRANSACTION_COLUMNS,
    BASE_TRANSACTION_SCHEMA,
    build_schema,
)
from cashtide.sources.csv_tables import read_csv, write_csv
from cashtide.sources.parquet_tables import write_table

logger = logging.getLogger(__name__)


def sort_transactions(transactions: DataFrame) -> DataFrame:
    """Sort by date, nulls last, breaking ties by input partition so a skewed date can span tasks."""
    return transactions.orderBy(
        F.asc_nulls_last("transaction_date"), F.spark_partition_id()
    )


def write_sample_extract(
    transactions: DataFrame,
    directions: Directions,
    output_folder: str,
    month: date,
    size: int,
    seed: int,
) -> DataFrame:
    """Write one month of a random customer sample to ``sample/`` in date order and return it."""
    sample_df = checkpoint(
        sample_month_extract(transactions, directions, month, size, seed)
    )
    write_csv(sort_transactions(sample_df), join(output_folder, "sample"))
    _report_unscorable(sample_df, output_folder)
    return sample_df


def export_months(transactions: DataFrame, output_folder: str) -> None:
    """Write transactions to ``extracts/``, partitioned by month with each file sorted by date.

    Only partitions present in the input are overwritten. Each task sorts and writes its own input,
    which avoids a shuffle and splits a large month across multiple files.
    """
    label_col = month_label("transaction_date").alias("month_label")
    export_df = transactions.select(*BASE_TRANSACTION_COLUMNS, label_col)
    write_csv(
        export_df.sortWithinPartitions("month_label", "transaction_date"),
        join(output_folder, "extracts"),
        partition_by=["month_label"],
        keep_others=True,
    )
    _report_unscorable(export_df, output_folder)


def _report_unscorable(df: DataFrame, output_folder: str) -> None:
    """Write rows whose transaction type contains a newline to ``unscorable/``.

    They are exported unchanged, but scoring reads one record per line and will quarantine them.
    """
    multiline_df = df.filter(F.col("transaction_type").contains("\n"))
    folder = join(output_folder, "unscorable")
    if not write_table(multiline_df, folder).isEmpty():
        logger.warning(
            "Scoring will reject the exported rows that are listed in %s", folder
        )


def read_months(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the exported rows with their ``month_label``, handling nulls as the scoring job does."""
    schema = build_schema(*BASE_TRANSACTION_SCHEMA, month_label=StringType())
    df = read_csv(spark, join(output_folder, "extracts"), schema, line_breaks=True)
    return df.withColumn(
        "transaction_type", F.expr(null_if_missing("transaction_type"))
    )


def summarise_months(df: DataFrame) -> DataFrame:
    """Compute control totals per ``month_label``: row and distinct counts, amount and date range."""
    distinct_cols = {
        "users": "user_id",
        "type_codes": "transaction_type",
        "mcc_codes": "mcc_group",
    }
    return df.groupBy("month_label").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_cols.items()
        ),
        money_sum().alias("amount_sum"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
