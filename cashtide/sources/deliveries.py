"""Read delivered text files as lines tagged with source file metadata.

A delivery is either a single file, identified by its name, or several chunks that each have a
header. Large deliveries are written in parallel as chunks, in ``piece=<number>-<file name hash>``
folders. The sibling ``_delivery_names`` table maps hashes to names, so names can be of any length.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.operators.small_tables import collect_bounded
from cashtide.sources import filesystem

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_DELIVERY_NAMES_DIR = "_delivery_names"

# Matches a chunk's path, capturing the delivery's base folder and its file name hash.
_CHUNK_PATH_PATTERN = r"\A(.*)/piece=[0-9]+-([0-9a-f]{64})/[^/]*\z"

# Metadata files and folders that Hadoop, Spark and this module write alongside the data.
_METADATA_NAMES = (
    "_SUCCESS",
    "_temporary",
    "_metadata",
    "_common_metadata",
    "_spark_metadata",
    _DELIVERY_NAMES_DIR,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder recursively as ``source``, ``raw_line`` and ``in_first_block``."""
    return _with_source_metadata(spark.read.text(path, **_TEXT_OPTIONS))


def stream_lines(spark: SparkSession, folder: str, bytes_per_batch: int) -> DataFrame:
    """Stream files that land in a folder, like ``read_lines``, in micro-batches of whole files."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch
    )
    return _with_source_metadata(reader.text(folder, **_TEXT_OPTIONS))


def list_hidden_deliveries(spark: SparkSession, path: str) -> list[str]:
    """List deliveries at or under a path that Spark skips because of a ``_`` or ``.`` prefix."""
    hidden = filesystem.list_hidden_names(spark, path)
    return [
        name
        for name in hidden
        if name not in _METADATA_NAMES and not name.endswith(".crc")
    ]


def with_file_names(files: DataFrame) -> DataFrame:
    """Add the delivery's ``file_name`` to a DataFrame with one row per ``source``."""
    spark = files.sparkSession
    files = checkpoint(files)
    base_folders = files.select(
        F.regexp_extract("source", _CHUNK_PATH_PATTERN, 1).alias("home")
    ).filter("home != ''")
    paths = [
        f"{unquote(folder)}/{_DELIVERY_NAMES_DIR}"
        for (folder,) in collect_bounded(base_folders.distinct(), "folders")
    ]
    name_lookup = (
        spark.read.schema("digest string, name string").parquet(*paths).distinct()
    )
    basename = F.url_decode(
        F.replace(F.substring_index("source", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return (
        files.withColumn("digest", F.regexp_extract("source", _CHUNK_PATH_PATTERN, 2))
        .join(name_lookup, "digest", "left")
        .select(*files.columns, F.coalesce("name", basename).alias("file_name"))
    )


def deduplicate_deliveries(files: DataFrame) -> DataFrame:
    """Keep all part files of the first delivery for each ``file_name``, ordered by ``source`` path.

    Spark reuses part file names across a write's partition folders, so those count as one delivery.
    """
    delivery_path = F.regexp_replace("source", r"(/[^/=]+=[^/]*)*/part-[^/]*\z", "")
    rank = F.dense_rank().over(Window.partitionBy("file_name").orderBy(delivery_path))
    return files.withColumn("rank", rank).filter("rank = 1").drop("rank")


def write_chunks(headers: DataFrame, lines: DataFrame, folder: str) -> None:
    """Write deliveries to a new folder from ``file_name``, chunk ``number`` and ``raw_line`` rows.

    ``headers`` contains each chunk's first line; ``lines`` contains the rest, with ``line_no``.
    """
    headers = checkpoint(headers)
    name_lookup = headers.select(
        _file_name_hash().alias("digest"), F.col("file_name").alias("name")
    )
    name_lookup.write.parquet(posixpath.join(folder, _DELIVERY_NAMES_DIR))
    (
        lines.unionByName(headers, allowMissingColumns=True)
        .withColumn("piece", F.concat_ws("-", "number", _file_name_hash()))
        .repartition("piece")
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "raw_line")
        .write.partitionBy("piece")
        .mode("append")
        .text(folder, lineSep="\r\n")
    )


def _file_name_hash() -> Column:
    return F.sha2("file_name", 256)


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS source",
        "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS raw_line",
        "_metadata.file_block_start = 0 AS in_first_block",
    )
