"""Streaming jobs that score incoming transaction files and monitor prediction accuracy."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from cashtide.execution import cached, run_concurrently
from cashtide.jobs.scoring import score_cells
from cashtide.operators.evaluation import (
    SEGMENT_KEYS,
    compute_accuracy_metrics,
    to_cases,
)
from cashtide.operators.features import category_cells
from cashtide.operators.flows import filter_rows_with_user
from cashtide.operators.line_parsing import REJECTED_LINES_SCHEMA
from cashtide.operators.small_tables import create_local_relation
from cashtide.schema import SCORED_CUSTOMERS_SCHEMA, USER_KEYS, build_schema
from cashtide.sources.append_table import AppendTable
from cashtide.sources.deliveries import list_hidden_deliveries
from cashtide.sources.keyed_table import KeyedTable
from cashtide.sources.model_folder import ScoringAssets
from cashtide.sources.transaction_files import (
    HIDDEN_FILE_REASON,
    parse_file_lines,
    stream_file_lines,
)
from cashtide.streaming.features import open_category_aggregates_table
from cashtide.streaming.job import AggregationJob, StreamJob

_ESTIMATES_SCHEMA = build_schema(
    *build_schema(user_id=LongType(), row_count=LongType()),
    *SCORED_CUSTOMERS_SCHEMA[1:],
)
_RUN_METRICS_SCHEMA = build_schema(
    scored_at=TimestampType(),
    **dict.fromkeys(SEGMENT_KEYS, StringType()),
    n=LongType(),
    **dict.fromkeys(("rmse", "mae", "bound_coverage"), DoubleType()),
)


class FileScoringJob(StreamJob):
    """Rescores the customers in each batch of files using all their transactions to date.

    Expects input from ``stream_file_lines``. The models estimate a single month, so use a separate
    directory for each month.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, assets: ScoringAssets
    ) -> None:
        super().__init__(spark, job_dir)
        self.table = KeyedTable(
            spark, self.path("estimates"), _ESTIMATES_SCHEMA, USER_KEYS
        )
        self.cells = open_category_aggregates_table(
            spark, self.path("cells"), USER_KEYS
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), REJECTED_LINES_SCHEMA
        )
        self._assets = assets

    def score_folder(self, landing_dir: str) -> DataFrame:
        """Process all new files in the landing directory and return the estimates.

        Spark ignores hidden files, whose names start with ``_`` or ``.``. Each is quarantined
        once, as a row with null text, and is scored after it has been renamed.
        """
        for file_name in list_hidden_deliveries(self.spark, landing_dir):
            row = (file_name, None, HIDDEN_FILE_REASON)
            rejected_df = create_local_relation(
                self.spark, [row], REJECTED_LINES_SCHEMA.toDDL()
            )
            self.quarantine.append(
                f"hidden-{sha256(file_name.encode()).hexdigest()}", rejected_df
            )
        return self.catch_up(stream_file_lines(self.spark, landing_dir))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        parsed = parse_file_lines(batch_df)
        with cached(parsed.verdicts):
            run_concurrently(
                self.spark,
                lambda: self._rescore(filter_rows_with_user(parsed.accepted), label),
                lambda: self.quarantine.append(label, parsed.rejected),
            )

    def _rescore(self, transactions_df: DataFrame, label: str) -> None:
        self.cells.upsert(label, category_cells(transactions_df, USER_KEYS))
        self.table.upsert(
            label, score_cells(self.cells.touched_by(label, USER_KEYS), self._assets)
        )


class AccuracyMonitorJob(AggregationJob):
    """Tracks error metrics and bound coverage per scoring run, flow and segment.

    Redelivered predictions are deduplicated, no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        keys = ["scored_at", *SEGMENT_KEYS]
        self.table = KeyedTable(spark, self.path("metrics"), _RUN_METRICS_SCHEMA, keys)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Streaming dropDuplicates only runs after the shuffle. Stateless map-side deduplication
        # keeps a heavily redelivered prediction from becoming a hot key that overloads one task.
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grouped = pa.table(batch).group_by(
                    batch.schema.names, use_threads=False
                )
                yield from grouped.aggregate([]).to_batches()

        deduped_df = stream_df.mapInArrow(
            deduplicate_batches, stream_df.schema
        ).dropDuplicates(["user_id", "scored_at"])
        return compute_accuracy_metrics(to_cases(deduped_df), by=["scored_at"]).select(
            *_RUN_METRICS_SCHEMA.names
        )
