"""Read saved prediction files, resolving columns by name from each file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.functions.csv_fields import null_if_missing
from cashtide.operators.headers import (
    MATCHES_HEADER_SQL,
    infer_file_layouts,
    extract_fields,
)
from cashtide.schema import INTEGER_IDS, SCORED_CUSTOMERS_SCHEMA
from cashtide.sources import deliveries

_REQUIRED_COLUMNS = [
    name for name in SCORED_CUSTOMERS_SCHEMA.names if name != "user_id"
]


def read_prediction_files(
    spark: SparkSession, path: str, id_type: str = INTEGER_IDS
) -> DataFrame:
    """Read predictions from a file or folder recursively, as typed columns plus ``file_name``.

    Columns may appear in any order, and extra columns are ignored. ``user_id`` is null for files
    that lack it. Any other missing column, or a hidden file name that Spark cannot read, raises
    ``ValueError`` immediately. Malformed lines and values fail lazily, in the job that reads them.
    """
    if hidden := deliveries.list_hidden_deliveries(spark, path):
        raise ValueError(
            f"cannot read files whose names start with '_' or '.': {hidden}"
        )
    lines = deliveries.read_lines(spark, path)
    layouts = checkpoint(
        deliveries.with_file_names(
            infer_file_layouts(lines, SCORED_CUSTOMERS_SCHEMA.names)
        )
    )
    _require_columns(layouts)
    dtypes = {
        field.name: field.dataType.simpleString() for field in SCORED_CUSTOMERS_SCHEMA
    }
    return (
        extract_fields(lines, layouts, SCORED_CUSTOMERS_SCHEMA.names)
        .filter(f"NOT ({MATCHES_HEADER_SQL})")
        .selectExpr(
            "file_name",
            *map(_strict_cast_sql, dtypes, (dtypes | {"user_id": id_type}).values()),
        )
    )


def _require_columns(layouts: DataFrame) -> None:
    missing_cols = F.concat_ws(
        ", ", *(F.when(F.isnull(f"{name}_at"), name) for name in _REQUIRED_COLUMNS)
    )
    invalid_files = layouts.select("file_name", missing_cols.alias("absent")).filter(
        "absent != ''"
    )
    if first_invalid := invalid_files.orderBy("file_name").first():
        raise ValueError(
            f"{first_invalid.file_name} has no column {first_invalid.absent}"
        )


def _strict_cast_sql(name: str, data_type: str) -> str:
    """Build SQL that casts a column and raises an error naming the file on malformed input."""
    text_sql = null_if_missing(f"{name}_text")
    error_sql = (
        f"raise_error(file_name || ': cannot read {name} in the line ' || raw_line)"
    )
    return f"""
        CASE WHEN array_size(fields) IS DISTINCT FROM field_count THEN {error_sql}
             WHEN {text_sql} IS NOT NULL THEN coalesce(try_cast({text_sql} AS {data_type}), {error_sql})
        END AS {name}"""
