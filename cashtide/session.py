"""SparkSession builders with default configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batches and training stages repeat the same query plans. A larger codegen cache and a single
    # class loader let them reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid a sort when writing tables with few partitions, such as lines partitioned by outcome.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column operation slows query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because streaming state (a row per customer and month) outgrows executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``conf_overrides`` on top of the default configuration.

    The master comes from ``spark-submit`` unless overridden.
    """
    conf = {**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def build_local_session(
    app_name: str, cores: int | str = "*", driver_memory: str = "8g"
) -> SparkSession:
    """Get or create a local session with minimal logging, for tests and trial runs."""
    spark = build_session(
        app_name,
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
