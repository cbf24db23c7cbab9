"""Helpers for fault-tolerant checkpointing, caching, partition sizing and concurrent actions."""

from __future__ import annotations

import math
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Collection, Hashable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that all executors can access.

    This is the session's ``spark.checkpoint.dir``. It is required except in local mode, which
    falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cashtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return posixpath.join(
        get_shared_folder(spark), "cashtide", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving its partitioning."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk within a block; lost partitions are recomputed.

    The cache is materialized up front so that concurrent actions do not each compute it.
    """
    if frame.is_cached:
        yield frame
        return
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


class RowCounts(NamedTuple):
    """Row counts for a whole DataFrame and for its largest partition."""

    total: int
    largest: int


def count_by_partition(df: DataFrame) -> RowCounts:
    """Count total and largest-partition rows in one pass, at about the cost of ``count()``."""
    counts_df = (
        df.select().select(F.spark_partition_id().alias("part")).groupBy("part").count()
    )
    total, largest = counts_df.agg(F.sum("count"), F.max("count")).first()
    return RowCounts(total or 0, largest or 0)


def max_partition_rows(df: DataFrame, counts: RowCounts | None = None) -> int:
    """Return the largest partition's row count, scanning ``df`` only if ``counts`` is omitted."""
    return (counts or count_by_partition(df)).largest


def estimate_post_shuffle_tasks(spark: SparkSession) -> int:
    """Estimate the minimum task count after a large shuffle with no explicit partition count.

    Adaptive query execution coalesces shuffle partitions by compressed size, down to one per core.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(spark.conf.get(key).lower() == "true" for key in aqe_keys):
        return min(num_partitions, spark.sparkContext.defaultParallelism)
    return num_partitions


def spread(df: DataFrame, keys: Collection[str], min_partitions: float) -> DataFrame:
    """Repartition by key, rounding ``min_partitions`` up to a multiple of the core count.

    Spark sizes tasks by compressed input and caps their number at ``spark.sql.shuffle.partitions``,
    which is too few for rows that fan out. If one partition is enough, Spark chooses the count.
    """
    if min_partitions <= 1:
        return df.repartition(*keys)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(math.ceil(min_partitions / num_cores) * num_cores, *keys)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Actions inherit the caller's job group and scheduler pool. Results are returned in input order.
    """
    with ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Collection[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> dict[Item, Result]:
    """Apply ``action`` to each item via ``run_concurrently`` and return results keyed by item."""
    results = run_concurrently(
        spark, *(partial(action, item) for item in items), at_once=at_once
    )
    return dict(zip(items, results, strict=True))
