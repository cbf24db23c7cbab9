"""Read and write CSV tables with headers, using options that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them (RFC 4180), treat backslashes as literals and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Overwrite a CSV table. With ``keep_others``, overwrite only the partitions in ``df``."""
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = df.write.options(**_CSV_OPTIONS, partitionOverwriteMode=overwrite_mode)
    writer.partitionBy(*partition_by).csv(folder, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = False
) -> DataFrame:
    """Read a CSV table with the given schema, failing on a header mismatch or malformed value.

    Set ``line_breaks`` if values may span multiple lines; this makes files non-splittable.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, enforceSchema=False, mode="FAILFAST", multiLine=line_breaks
    )


def export_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the CSV table in ``folder`` with ``df`` and read it back."""
    write_csv(df, folder, partition_by)
    exported_df = read_csv(df.sparkSession, folder, df.schema)
    return exported_df.select(*df.columns) if partition_by else exported_df


def export_columns(
    spark: SparkSession, table_path: str, aliases: Mapping[str, str], folder: str
) -> DataFrame:
    """Export selected columns of a Parquet table to CSV under their aliases and read them back.

    Like dictionary codes, aliases may differ only by case, so the write uses a separate
    case-sensitive session. Columns are read back by position after the header is validated.
    """
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    df = case_sensitive_spark.read.parquet(table_path).select(*aliases)
    write_csv(df.toDF(*aliases.values()), folder)
    line_breaks = any(char in alias for alias in aliases.values() for char in "\r\n")
    options = {**_CSV_OPTIONS, "multiLine": line_breaks, "mode": "FAILFAST"}
    string_schema = ", ".join(f"{name} string" for name in aliases)
    header = (
        spark.read.options(**options).csv(folder, string_schema, header=False).first()
    )
    if list(header) != list(aliases.values()):
        raise ValueError(f"the header in {folder} does not read back as it was written")
    return spark.read.options(**options).csv(folder, df.schema).toDF(*aliases.values())
