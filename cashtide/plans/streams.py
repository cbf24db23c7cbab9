"""Queries that run a streaming job over a warehouse table and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashtide.execution import run_concurrently, new_scratch_folder
from cashtide.plans.files import restore_inbox
from cashtide.plans.scoring import package_deployed_assets
from cashtide.plans.settings import REPLAY_BATCHES, VOCABULARY
from cashtide.schema import (
    BASE_TRANSACTION_SCHEMA,
    PAST_PREDICTIONS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)
from cashtide.sources.transaction_files import stream_file_lines
from cashtide.sources.warehouse import Warehouse
from cashtide.streaming.features import MonthlyFeaturesJob
from cashtide.streaming.job import StreamJob
from cashtide.streaming.replay import compute_batch_byte_limit, replay_as_stream
from cashtide.streaming.scoring import AccuracyMonitorJob, FileScoringJob
from cashtide.streaming.totals import (
    CustomerHistoryJob,
    MonthCloseJob,
    MonthlyTargetsJob,
)


def stream_monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update month-to-date inflow and outflow from the transaction stream."""
    warehouse = Warehouse(spark, data_dir)
    job = MonthlyTargetsJob(
        spark, new_scratch_folder(spark, "stream"), warehouse.directions
    )
    return _backfill(job, warehouse.path("transactions"), BASE_TRANSACTION_SCHEMA)


def stream_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update month-to-date features from the transaction stream."""
    job = MonthlyFeaturesJob(spark, new_scratch_folder(spark, "stream"), VOCABULARY)
    return _backfill(
        job, Warehouse(spark, data_dir).path("transactions"), BASE_TRANSACTION_SCHEMA
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's trailing and all-history averages from the transaction stream."""
    warehouse = Warehouse(spark, data_dir)
    job = CustomerHistoryJob(
        spark, new_scratch_folder(spark, "stream"), warehouse.directions
    )
    return _backfill(job, warehouse.path("transactions"), BASE_TRANSACTION_SCHEMA)


def stream_month_close(
    spark: SparkSession, data_dir: str, grace_days: int = 5
) -> DataFrame:
    """Finalize monthly totals after a grace period and count late-arriving rows."""
    warehouse = Warehouse(spark, data_dir)
    job = MonthCloseJob(
        spark, new_scratch_folder(spark, "stream"), warehouse.directions, grace_days
    )
    return _backfill(job, warehouse.path("transactions"), TRANSACTIONS_SCHEMA)


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each scoring run's error and coverage from the prediction stream."""
    job = AccuracyMonitorJob(spark, new_scratch_folder(spark, "stream"))
    return _backfill(
        job,
        Warehouse(spark, data_dir).path("past_predictions"),
        PAST_PREDICTIONS_SCHEMA,
    )


def score_arriving_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's predictions as inbox files are ingested in micro-batches."""
    warehouse = Warehouse(spark, data_dir)
    inbox_dir, model_folder = run_concurrently(
        spark,
        lambda: restore_inbox(warehouse),
        lambda: package_deployed_assets(warehouse),
    )
    max_bytes_per_batch = compute_batch_byte_limit(spark, inbox_dir, REPLAY_BATCHES)
    job = FileScoringJob(
        spark, new_scratch_folder(spark, "stream"), model_folder.load()
    )
    return job.catch_up(stream_file_lines(spark, inbox_dir, max_bytes_per_batch))


def _backfill(job: StreamJob, path: str, schema: StructType) -> DataFrame:
    return job.catch_up(replay_as_stream(job.spark, path, schema, REPLAY_BATCHES))
