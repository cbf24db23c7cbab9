"""Ingest CSV files into a typed table and quarantine malformed lines."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.execution import run_concurrently
from cashtide.operators.line_parsing import ParsedLines
from cashtide.schema import INTEGER_IDS
from cashtide.sources.parquet_tables import write_table
from cashtide.sources.transaction_files import read_transaction_files


def ingest_files(
    spark: SparkSession, input_path: str, output_folder: str, id_type: str = INTEGER_IDS
) -> DataFrame:
    """Ingest CSV files, overwriting ``lines/`` and ``quarantine/``, and return the accepted rows.

    The typed, accepted rows are stored in the ``lines/is_accepted=true`` partition.
    """
    parsed = read_transaction_files(spark, input_path, id_type)
    saved_lines = write_parsed_lines(parsed, join(output_folder, "lines"))
    write_quarantine(saved_lines, output_folder)
    return saved_lines.accepted


def write_parsed_lines(parsed: ParsedLines, folder: str) -> ParsedLines:
    """Write the lines partitioned by ``is_accepted`` and read them back to avoid reparsing."""
    flagged_df = parsed.verdicts.withColumn("is_accepted", F.isnull("reason"))
    return ParsedLines(
        write_table(flagged_df, folder, ["is_accepted"]).drop("is_accepted")
    )


def write_quarantine(parsed: ParsedLines, output_folder: str) -> DataFrame:
    """Write rejected lines and per-file counts to ``quarantine/`` and return the rejected lines."""
    folder = join(output_folder, "quarantine")
    rejected_df, _ = run_concurrently(
        parsed.verdicts.sparkSession,
        lambda: write_table(parsed.rejected, join(folder, "lines")),
        lambda: write_table(parsed.file_counts, join(folder, "file_counts")),
    )
    return rejected_df
