"""Streaming jobs recover from a mid-batch failure without losing or duplicating rows."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from cashtide.plans import features_sql, files_sql, flows_sql, scoring_sql, streams_sql
from cashtide.plans.scoring import load_deployed_assets
from cashtide.plans.settings import VOCABULARY
from cashtide.schema import PAST_PREDICTIONS_SCHEMA, TRANSACTIONS_SCHEMA
from cashtide.sources.transaction_files import (
    stream_file_lines,
    write_transaction_files,
)
from cashtide.sources.warehouse import Warehouse
from cashtide.streaming.features import MonthlyFeaturesJob
from cashtide.streaming.replay import compute_batch_byte_limit, replay_as_stream
from cashtide.streaming.scoring import AccuracyMonitorJob, FileScoringJob
from cashtide.streaming.totals import (
    CustomerHistoryJob,
    MonthCloseJob,
    MonthlyTargetsJob,
)
from tests.support import HEADER, assert_matches_sql, assert_same_rows, to_money


@pytest.fixture(scope="module")
def data(spark, awkward_dir) -> Warehouse:
    return Warehouse(spark, awkward_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def arriving(spark, data):
    return replay_as_stream(
        spark, data.path("transactions"), TRANSACTIONS_SCHEMA, batches=3
    )


def fail_and_resume(job_factory, stream):
    """Run a job until the injected failure, then run a new instance to completion."""
    with pytest.raises(StreamingQueryException, match="stopped"):
        job_factory().catch_up(stream)
    job = job_factory()
    job.catch_up(stream)
    return job


def test_monthly_targets_recover_from_failure_after_upsert(
    spark, data, folder, arriving
):
    batches_to_fail = ["batch-1"]

    class FailingJob(MonthlyTargetsJob):
        def apply(self, batch, label):
            super().apply(batch, label)
            if label in batches_to_fail:
                raise InterruptedError(f"stopped after {batches_to_fail.pop()}")

    job = fail_and_resume(lambda: FailingJob(spark, folder, data.directions), arriving)
    assert job.table.holds("batch-2")
    assert_matches_sql(job.table.read(), data.folder, flows_sql.MONTHLY_TARGETS)


def test_features_recover_from_failure_between_table_commits(
    spark, data, folder, arriving, stop_before_commit
):
    stop_before_commit("features", "batch-1")
    job = fail_and_resume(
        lambda: MonthlyFeaturesJob(spark, folder, VOCABULARY), arriving
    )
    assert_matches_sql(job.table.read(), data.folder, features_sql.MONTHLY_FEATURES)


def test_history_recovers_from_failure_between_table_commits(
    spark, data, folder, arriving, stop_before_commit
):
    stop_before_commit("lookup", "batch-1")
    job = fail_and_resume(
        lambda: CustomerHistoryJob(spark, folder, data.directions), arriving
    )
    assert_matches_sql(job.table.read(), data.folder, streams_sql.CUSTOMER_HISTORY)


def test_month_close_accounts_for_every_row(
    spark, data, folder, arriving, stop_before_commit
):
    stop_before_commit("late_rows", "batch-1")
    job = fail_and_resume(
        lambda: MonthCloseJob(spark, folder, data.directions, 5), arriving
    )
    assert_matches_sql(job.table.read(), data.folder, streams_sql.CLOSED_MONTHS)
    has_keys = "user_id IS NOT NULL AND transaction_date IS NOT NULL"
    is_late = "loaded_on > date_add(last_day(transaction_date), 5)"
    assert_same_rows(
        job.late_rows.read(), data.transactions.filter(f"{has_keys} AND {is_late}")
    )
    assert_same_rows(
        job.quarantine.read(), data.transactions.filter(f"NOT ({has_keys})")
    )


def test_redelivered_predictions_are_deduplicated(
    spark, data, folder, tmp_path, stop_before_commit
):
    source_path = str(tmp_path / "arrivals")
    data.past_predictions.union(data.past_predictions).repartition(3).write.parquet(
        source_path
    )
    stop_before_commit("metrics", "batch-1")
    stream = replay_as_stream(spark, source_path, PAST_PREDICTIONS_SCHEMA, batches=3)
    job = fail_and_resume(lambda: AccuracyMonitorJob(spark, folder), stream)
    assert_matches_sql(job.table.read(), data.folder, streams_sql.RUN_ACCURACY)
    assert (
        len(os.listdir(job.path("progress/state"))) == 2
    ), "one deduplication, one aggregation"


def test_partitioned_table_streams_in_place_in_bounded_batches(spark, data, tmp_path):
    table_path = tmp_path / "table"
    data.transactions.write.partitionBy("mcc_group").parquet(str(table_path))
    byte_limit = 2 * max(file.stat().st_size for file in table_path.rglob("*.parquet"))
    stream = replay_as_stream(
        spark,
        str(table_path),
        TRANSACTIONS_SCHEMA,
        batches=1,
        max_batch_bytes=byte_limit,
    )
    batches = []
    writer = stream.select(
        "*", "_metadata.file_path", "_metadata.file_size"
    ).writeStream
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.toArrow()))
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/job"
    ).awaitTermination()
    for batch in batches:
        file_sizes = dict(
            zip(batch["file_path"].to_pylist(), batch["file_size"].to_pylist())
        )
        assert sum(file_sizes.values()) <= byte_limit and all(
            str(table_path) in path for path in file_sizes
        )
    assert_same_rows(
        pa.concat_tables(batches).select(TRANSACTIONS_SCHEMA.names), data.transactions
    )


def test_incoming_files_are_scored_exactly_once(
    spark, data, folder, tmp_path, stop_before_commit
):
    landing_dir = tmp_path / "landing"
    assets = load_deployed_assets(data)
    write_transaction_files(data.inbox_lines, str(landing_dir), lines_per_piece=6)
    stream = stream_file_lines(
        spark, str(landing_dir), compute_batch_byte_limit(spark, str(landing_dir), 3)
    )
    stop_before_commit("estimates", "batch-1")
    job = fail_and_resume(lambda: FileScoringJob(spark, folder, assets), stream)
    assert_matches_sql(
        job.table.read(), data.folder, scoring_sql.INBOX_SCORES_WITH_ROW_COUNTS
    )
    assert_matches_sql(job.quarantine.read(), data.folder, files_sql.REJECTED_LINES)

    other_users_df = job.table.read().filter("user_id != 4")
    (landing_dir / "later.csv").write_text(f"{HEADER}\n4,2016-08-30,pos,1,5\n")
    one_year_ago = time.time() - 365 * 86400
    os.utime(landing_dir / "later.csv", (one_year_ago, one_year_ago))
    updated_df = job.catch_up(stream)
    assert_same_rows(updated_df.filter("user_id != 4"), other_users_df)
    rescored_df = updated_df.filter("user_id = 4").select("row_count", "out_flow_sum")
    assert_same_rows(rescored_df, [(2, to_money(25))])


def test_hidden_file_is_quarantined_once_and_scored_when_renamed(spark, data, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "_b.csv").write_text(f"{HEADER}\n4,2016-08-30,pos,1,5\n")
    job = FileScoringJob(spark, str(tmp_path / "job"), load_deployed_assets(data))
    for _ in range(2):
        assert job.score_folder(str(landing_dir)).isEmpty()
    assert_same_rows(job.quarantine.read(), [("_b.csv", None, "hidden_file_name")])
    (landing_dir / "_b.csv").rename(landing_dir / "b.csv")
    assert_same_rows(
        job.score_folder(str(landing_dir)).select("user_id", "row_count"), [(4, 1)]
    )
