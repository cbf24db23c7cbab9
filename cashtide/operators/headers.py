"""Extract columns from CSV lines using each file's own header.

The lines are never shuffled. Only a few numbers of header metadata per file are aggregated and
then broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.csv_fields import split_fields, unquote
from cashtide.operators.small_tables import join_lookup

# SQL predicate on ``extract_fields`` output: matches a file's header and duplicates in the same block.
MATCHES_HEADER_SQL = "in_first_block AND xxhash64(raw_line) <=> header_digest"


def infer_file_layouts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``field_count`` and each column's index (``<column>_at``, null if absent) per ``source``.

    ``lines`` has ``raw_line`` and a ``source`` that identifies its file. The header is a source's
    first line flagged ``in_first_block``; a single task must read that block in order. The header is
    split only if it contains one of the column names, and the aggregation state is purely numeric.
    """
    contains_column_sql = " OR ".join(
        f"contains(raw_line, '{name}')" for name in columns
    )
    names_sql = f"transform({split_fields('raw_line')}, field -> {unquote('field')})"
    layout_exprs = {
        "header_digest": "xxhash64(raw_line)",
        "field_count": "array_size(names)",
        **{
            f"{name}_at": f"int(nullif(array_position(names, '{name}'), 0) - 1)"
            for name in columns
        },
    }
    return (
        lines.filter("in_first_block")
        .withColumn("names", F.expr(f"if({contains_column_sql}, {names_sql}, NULL)"))
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("source")
        .agg(
            *(
                F.expr(f"min_by({sql}, position) AS {name}")
                for name, sql in layout_exprs.items()
            )
        )
    )


def extract_fields(
    lines: DataFrame, layouts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join non-empty lines to their file layout and add ``fields`` and each ``<column>_text``."""
    text_exprs = [
        unquote(f"get(fields, {name}_at)") + f" AS {name}_text" for name in columns
    ]
    return (
        join_lookup(lines.filter("raw_line != ''"), layouts, ["source"], "left")
        .selectExpr("*", split_fields("raw_line") + " AS fields")
        .selectExpr("*", *text_exprs)
    )
