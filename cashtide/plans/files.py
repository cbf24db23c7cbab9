"""Queries that read and write transaction CSV files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import new_scratch_folder
from cashtide.jobs import extracts, ingestion
from cashtide.operators.line_parsing import parse_numbered_lines
from cashtide.plans.settings import EXTRACT_SAMPLE_SIZE, SAMPLE_SEED, SCORING_MONTH
from cashtide.schema import BASE_TRANSACTION_COLUMNS
from cashtide.sources.transaction_files import write_transaction_files
from cashtide.sources.warehouse import Warehouse


def restore_inbox(warehouse: Warehouse) -> str:
    """Write the warehouse's inbox files to a scratch folder and return its path."""
    inbox_dir = new_scratch_folder(warehouse.spark, "inbox")
    write_transaction_files(warehouse.inbox_lines, inbox_dir)
    return inbox_dir


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of the inbox CSV files into a single typed table."""
    inbox_dir = restore_inbox(Warehouse(spark, data_dir))
    return ingestion.ingest_files(
        spark, inbox_dir, new_scratch_folder(spark, "ingestion")
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid inbox lines and return them with their rejection reasons."""
    parsed_df = parse_numbered_lines(Warehouse(spark, data_dir).inbox_lines)
    staged_df = ingestion.write_parsed_lines(
        parsed_df, new_scratch_folder(spark, "lines")
    )
    return ingestion.write_quarantine(staged_df, new_scratch_folder(spark, "ingestion"))


def sort_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions sorted by date, with null dates last."""
    transactions = Warehouse(spark, data_dir).transactions.select(
        *BASE_TRANSACTION_COLUMNS
    )
    return extracts.sort_transactions(transactions)


def sample_month_extract(
    spark: SparkSession,
    data_dir: str,
    month: date = SCORING_MONTH,
    size: int = EXTRACT_SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Export one month for sampled customers as a reproducible test input for the scoring job."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_folder(spark, "extract")
    return extracts.write_sample_extract(
        warehouse.transactions, warehouse.directions, output_dir, month, size, seed
    )


def export_monthly_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all transactions as CSV partitioned by month and return the files' control totals."""
    output_dir = new_scratch_folder(spark, "extract")
    extracts.export_months(Warehouse(spark, data_dir).transactions, output_dir)
    return extracts.summarise_months(extracts.read_months(spark, output_dir))
