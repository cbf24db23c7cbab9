"""Full-table Parquet reads and overwrites."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Target rows per scan task. A task may buffer one aggregation group per row until its scan ends.
ROWS_PER_SCAN = 1_000_000

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def is_parquet(path: str) -> bool:
    """Return whether a file or folder path has a ``.parquet`` suffix."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet_in_splits(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, limiting each task to about ``ROWS_PER_SCAN`` rows or one row group.

    Spark splits files by size, so one split can contain over ten million narrow rows. A scan uses
    the configuration of the session that created it, so large tables are read in a separate
    session to leave the caller's configuration unchanged.
    """
    df = spark.read.load(path, "parquet", schema)
    target_partitions = math.ceil(df.count() / ROWS_PER_SCAN)
    min_partitions = (
        spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    if target_partitions <= int(min_partitions):
        return df
    scan_spark = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_spark.conf.getAll.items():
        scan_spark.conf.set(key, value)
    scan_spark.conf.set(_MIN_PARTITION_NUM_KEY, target_partitions)
    # A union inherits the session of its left side, so the result stays in the caller's session.
    return df.limit(0).union(scan_spark.read.schema(df.schema).parquet(path))


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``df`` and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
