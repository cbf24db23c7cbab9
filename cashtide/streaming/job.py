"""Base classes for streaming jobs with a single job directory and exactly-once writes."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cashtide.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """Incrementally updates ``table`` from a stream.

    On restart, Spark replays the unfinished micro-batch with the same batch ID and rows. Every
    write is labelled with that ID, making it idempotent: committed writes are skipped and the rest
    are applied. The checkpoint and tables share a directory, as neither is valid without the other.
    """

    table: KeyedTable

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark, self.folder = spark, job_dir

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.path("progress"))
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the updated table."""
        self.start(stream_df).awaitTermination()
        return self.table.read()

    def path(self, name: str) -> str:
        """Return the path of a table or checkpoint under the job directory."""
        return posixpath.join(self.folder, name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch, using ``label`` as the idempotency key."""


class AggregationJob(StreamJob):
    """A job whose ``prepare`` is a streaming aggregation, so each batch holds the updated rows.

    No watermark is set, so late data is never dropped. The state store holds one row per key.
    """

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if not self.table.upsert(label, batch_df):
            # The batch is already committed, but Spark must evaluate it to advance the state store.
            batch_df.write.format("noop").mode("append").save()
