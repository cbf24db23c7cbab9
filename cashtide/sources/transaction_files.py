"""Read and write transaction CSV files, where each file's header defines its column layout."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators.line_parsing import ParsedLines, parse_lines
from cashtide.schema import INTEGER_IDS
from cashtide.sources import deliveries

logger = logging.getLogger(__name__)

LINES_PER_CHUNK = 250_000
HIDDEN_FILE_REASON = "hidden_file_name"

# Maximum input size of a micro-batch, unless a single file is larger.
MAX_BATCH_BYTES = 8 << 30


def read_transaction_files(
    spark: SparkSession, path: str, id_type: str = INTEGER_IDS
) -> ParsedLines:
    """Parse a file, or all files under a folder. Large files are split across tasks.

    Spark cannot read a delivery whose name starts with ``_`` or ``.``, so each one is reported as
    a single rejected line with no text.
    """
    parsed = parse_file_lines(deliveries.read_lines(spark, path), id_type)
    return parsed.with_unread_files(
        deliveries.list_hidden_deliveries(spark, path), HIDDEN_FILE_REASON
    )


def stream_file_lines(
    spark: SparkSession, folder: str, bytes_per_batch: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from files landing in a folder; pass each batch to ``parse_file_lines``."""
    if hidden := deliveries.list_hidden_deliveries(spark, folder):
        logger.warning(
            "These deliveries will be read only once they are renamed: %s", hidden
        )
    return deliveries.stream_lines(spark, folder, bytes_per_batch)


def parse_file_lines(lines: DataFrame, id_type: str = INTEGER_IDS) -> ParsedLines:
    """Parse the lines of complete files, in the order produced by the text source."""
    return parse_lines(lines, deliveries.with_file_names, id_type)


def write_transaction_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``raw_line`` as deliveries in a new folder.

    Large deliveries are split into chunks so they can be written in parallel. Each chunk starts
    with the delivery's header (line 1), or with an empty line if the header is missing.
    """
    chunked_lines = lines.selectExpr(
        "*", f"(line_no - 1) DIV {lines_per_piece:d} AS number"
    )
    # Readers strip one leading byte order mark (BOM), so double an existing BOM to preserve it.
    header_sql = r"regexp_replace(coalesce(raw_line, ''), '^\uFEFF', '$0$0')"
    headers = (
        chunked_lines.select("file_name", "number")
        .distinct()
        .join(lines.filter("line_no = 1"), "file_name", "left")
        .selectExpr("file_name", "number", f"{header_sql} AS raw_line")
    )
    deliveries.write_chunks(headers, chunked_lines.filter("line_no != 1"), folder)
