"""Parse the raw lines of transaction files into typed rows and rejected lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cashtide.functions.csv_fields import FIELD_FORMATS, FieldFormat, null_if_missing
from cashtide.operators.headers import (
    MATCHES_HEADER_SQL,
    infer_file_layouts,
    extract_fields,
)
from cashtide.operators.small_tables import create_local_relation
from cashtide.schema import (
    BASE_TRANSACTION_COLUMNS,
    INTEGER_IDS,
    TEXT_IDS,
    build_schema,
)

REJECTED_LINES_SCHEMA = build_schema(
    file_name=StringType(), raw_line=StringType(), reason=StringType()
)
FILE_COUNTS_SCHEMA = build_schema(
    file_name=StringType(), accepted=LongType(), rejected=LongType()
)


@dataclass(frozen=True)
class ParsedLines:
    """Parse results for all non-empty lines. Persist ``verdicts`` when using more than one view.

    The text source has no line numbers, so a header is indistinguishable from its duplicates in the
    same file block. All are flagged ``like_header``, and the views exclude one per file.
    """

    verdicts: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """``file_name`` and the five typed columns of each valid line."""
        return self.verdicts.filter("reason IS NULL").select(
            "file_name", *BASE_TRANSACTION_COLUMNS
        )

    @property
    def rejected(self) -> DataFrame:
        """``file_name``, ``raw_line`` and ``reason`` of each invalid line after the header."""
        columns = ("file_name", "raw_line", "reason")
        row_number = F.row_number().over(Window.partitionBy("source").orderBy("reason"))
        headers = self.verdicts.filter("like_header").withColumn("copy", row_number)
        invalid = self.verdicts.filter("reason IS NOT NULL AND NOT like_header")
        return invalid.select(*columns).union(
            headers.filter("copy > 1").select(*columns)
        )

    @property
    def file_counts(self) -> DataFrame:
        """Accepted and rejected line counts per file."""
        per_source = self.verdicts.groupBy("file_name", "source").agg(
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr("count(reason) - int(bool_or(like_header)) AS rejected"),
        )
        return per_source.groupBy("file_name").agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
        )

    def with_unread_files(self, file_names: Sequence[str], reason: str) -> ParsedLines:
        """Add a rejected row with a null ``raw_line`` for each file that could not be opened."""
        if not file_names:
            return self
        schema = "source string, file_name string, reason string, like_header boolean"
        rows = [(name, name, reason, False) for name in file_names]
        unreadable = create_local_relation(self.verdicts.sparkSession, rows, schema)
        return ParsedLines(
            self.verdicts.unionByName(unreadable, allowMissingColumns=True)
        )


def parse_lines(
    lines: DataFrame,
    add_file_names: Callable[[DataFrame], DataFrame],
    id_type: str = INTEGER_IDS,
) -> ParsedLines:
    """Parse each line using its own file's header, without shuffling lines by file.

    See ``infer_file_layouts`` for the requirements on ``lines``. ``add_file_names`` adds the reported
    ``file_name`` to a DataFrame with one row per source.

    A line's ``reason`` is the first match among ``missing_column``, ``bad_shape`` and the
    errors in ``FIELD_FORMATS``. A header always fails to parse as data, so it is never accepted.
    """
    if id_type not in (INTEGER_IDS, TEXT_IDS):
        raise ValueError(
            f"customer ids must be {INTEGER_IDS} or {TEXT_IDS}, not {id_type}"
        )
    formats = {
        name: fmt
        for name, fmt in FIELD_FORMATS.items()
        if (name, id_type) != ("user_id", TEXT_IDS)
    }
    parsers = {
        name: formats[name].read if name in formats else null_if_missing
        for name in BASE_TRANSACTION_COLUMNS
    }
    value_exprs = (
        f"{parse(f'{name}_text')} AS {name}" for name, parse in parsers.items()
    )
    layouts = add_file_names(infer_file_layouts(lines, BASE_TRANSACTION_COLUMNS))
    # The generator blocks predicate pushdown. Without it, a filter on the reason would be
    # rewritten in terms of the raw line and re-split the line for every field it references.
    result_expr = f"inline(array(struct({', '.join(BASE_TRANSACTION_COLUMNS)}, {_rejection_reason_sql(formats)} AS reason)))"
    return ParsedLines(
        extract_fields(lines, layouts, BASE_TRANSACTION_COLUMNS)
        .selectExpr("*", *value_exprs)
        .selectExpr(*lines.columns, "file_name", "header_digest", result_expr)
        .selectExpr(
            "source",
            "coalesce(file_name, source) AS file_name",
            *BASE_TRANSACTION_COLUMNS,
            "reason",
            "if(reason IS NULL, NULL, raw_line) AS raw_line",
            f"reason IS NOT NULL AND {MATCHES_HEADER_SQL} AS like_header",
        )
    )


def parse_numbered_lines(lines: DataFrame) -> ParsedLines:
    """Apply ``parse_lines`` to a DataFrame of ``file_name``, ``line_no`` and ``raw_line``."""
    source_lines = lines.selectExpr(
        "file_name AS source", "raw_line", "line_no = 1 AS in_first_block"
    )
    return parse_lines(
        source_lines, lambda files: files.withColumn("file_name", F.col("source"))
    )


def _rejection_reason_sql(formats: Mapping[str, FieldFormat]) -> str:
    """Return SQL for a parsed line's rejection reason, which is null for valid lines."""
    conditions = {
        "missing_column": " OR ".join(
            f"{name}_at IS NULL" for name in BASE_TRANSACTION_COLUMNS
        ),
        "bad_shape": "array_size(fields) IS DISTINCT FROM field_count",
    }
    for name, fmt in formats.items():
        conditions[fmt.fault] = (
            f"{name} IS NULL AND {null_if_missing(f'{name}_text')} IS NOT NULL"
        )
    branches = (
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return f"CASE {' '.join(branches)} END"
