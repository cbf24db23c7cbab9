"""Replay a stored table as a stream, e.g. to backfill a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashtide.execution import new_scratch_folder
from cashtide.sources import filesystem
from cashtide.sources.transaction_files import MAX_BATCH_BYTES

# Files are the unit of task parallelism within a micro-batch.
FILES_PER_BATCH = 4


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batches: int,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet table's ``schema`` columns in roughly ``batches`` or more micro-batches.

    A directory, partitioned or not, is streamed in place. Spark's file source requires a directory,
    so a single-file table is first split into files in a scratch directory, without a shuffle.
    """
    if filesystem.is_file(spark, path):
        source_df = spark.read.schema(schema).parquet(path)
        path = new_scratch_folder(spark, "replay")
        rows_per_file = max(
            math.ceil(source_df.count() / (batches * FILES_PER_BATCH)), 1
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    byte_limit = compute_batch_byte_limit(spark, path, batches, max_batch_bytes)
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", byte_limit)
        .parquet(path)
    )
    return stream_df.select(*schema.names)


def compute_batch_byte_limit(
    spark: SparkSession,
    source_dir: str,
    batches: int,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> int:
    """Return the byte limit that yields ``batches`` micro-batches, capped at ``max_batch_bytes``."""
    return min(
        int(filesystem.get_size_bytes(spark, source_dir) / (batches - 0.5)) + 1,
        max_batch_bytes,
    )
