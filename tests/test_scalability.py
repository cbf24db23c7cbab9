"""Test the query plan properties that determine scalability on a cluster."""

from __future__ import annotations

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from cashtide.execution import get_shared_folder
from cashtide.jobs.extracts import sort_transactions
from cashtide.operators import headers
from cashtide.operators.small_tables import join_lookup
from cashtide.plans import evaluation, exploration, features, flows, profiling, scoring
from cashtide.schema import BASE_TRANSACTION_COLUMNS
from cashtide.sources.deliveries import read_lines
from cashtide.sources.transaction_files import read_transaction_files
from tests.support import HEADER, assert_same_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (flows.transaction_flows, 1, 0),
        (flows.monthly_targets, 1, 1),
        (flows.trailing_flow_average, 1, 2),
        (flows.restate_late_history, 1, 2),
        (features.type_mix, 1, 2),
        (features.user_features, 1, 2),
        (features.build_training_table, 1, 2),
        (features.scoring_features, 2, 4),
        (exploration.flow_autocorrelation, 1, 2),
        (evaluation.prediction_diagnostics, 1, 0),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plans_have_expected_scans_and_shuffles_and_no_python_udfs(
    spark, small_dir, plan_of, query, scans, shuffles
):
    plan = plan_of(query(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop|memo", plan)
    if shuffles:
        assert "partial_" in plan.rpartition("Exchange")[2], "raw rows are shuffled"


def test_scoring_adds_one_python_udf_step_and_no_shuffle(spark, small_dir, plan_of):
    plan = plan_of(scoring.predict_flows(spark, small_dir))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 4)
    assert "GreaterThanOrEqual(transaction_date,2016-07-01)" in plan
    assert "LessThan(transaction_date,2016-07-01)" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_row_limit_is_broadcast_in_chunks(spark, plan_of, how):
    df = spark.range(0, 200, numPartitions=5).selectExpr(
        "id", "if(id < 70, 0, id % 9) AS key"
    )
    lookup_df = spark.range(6).selectExpr("id AS key", "id * id AS square")
    chunked_df = join_lookup(df, lookup_df, ["key"], how, max_broadcast_rows=5)
    unchunked_df = join_lookup(df, lookup_df, ["key"], how, max_broadcast_rows=6)
    assert (
        plan_of(chunked_df).count("BroadcastExchange")
        > 1
        == plan_of(unchunked_df).count("Exchange")
    )
    assert "hashpartitioning" not in plan_of(chunked_df)
    assert_same_rows(chunked_df, df.join(lookup_df, "key", how))
    assert_same_rows(unchunked_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("limit", [3, 1000])
def test_raw_lines_are_neither_sorted_nor_shuffled(
    spark, plan_of, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(
        headers, "join_lookup", partial(join_lookup, max_broadcast_rows=limit)
    )
    for user_id in range(6):
        (tmp_path / f"{user_id}.csv").write_text(f"{HEADER}\n{user_id},,,,\n")
    layouts_df = headers.infer_file_layouts(
        read_lines(spark, str(tmp_path)), BASE_TRANSACTION_COLUMNS
    )
    assert not re.search("Sort|ObjectHash", plan_of(layouts_df))
    accepted_df = read_transaction_files(spark, str(tmp_path)).accepted
    assert not re.search("Sort|hashpartitioning", plan_of(accepted_df))
    assert_same_rows(
        accepted_df.select("user_id"), [(user_id,) for user_id in range(6)]
    )


def test_user_sketches_merge_in_salted_groups(spark, small_dir, plan_of):
    scan_stage = plan_of(profiling.approx_active_users(spark, small_dir)).rpartition(
        "Exchange"
    )[2]
    assert (
        "SPARK_PARTITION_ID" in scan_stage
        and "shard" not in scan_stage.partition(")")[0]
    )


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Create a stub SparkSession, since a real session cannot change its master."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_only_local_session_falls_back_to_temporary_folder():
    local_session = make_stub_session("local[2]", {})
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_sorting_duplicate_rows_avoids_partition_skew(spark, many_partitions):
    duplicates_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "DATE '2016-07-01' transaction_date"
    )
    partition_sizes = sort_transactions(duplicates_df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 2000
