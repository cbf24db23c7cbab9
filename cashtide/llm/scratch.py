"""Temporary tables in shared storage that survive executor loss and are scoped to one operator."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import new_scratch_folder

# Clean up shuffle files once a write finishes, since later reads use the written table.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class ScratchSpace:
    """Context manager that materialises DataFrames as Parquet tables and deletes them on exit.

    Any result needed after the context exits must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_folder(spark, purpose)
        self._tables = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Eagerly write the DataFrame to Parquet and read it back.

        Joins between these tables are plain shuffle joins, so AQE can split skewed partitions.
        """
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with session_settings(self._spark, _SHUFFLE_CLEANUP):
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config for the actions run inside the context."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
