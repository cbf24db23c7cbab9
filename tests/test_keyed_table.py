"""Test that upserts are idempotent, atomic and independent of snapshot timing."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import LongType, StringType

from cashtide.operators.small_tables import create_local_relation
from cashtide.schema import (
    MONTHLY_TOTALS_SCHEMA,
    USER_KEYS,
    USER_MONTH_KEYS,
    build_schema,
)
from cashtide.sources import commits, filesystem
from cashtide.sources.keyed_table import KeyedTable, sum_values, keep_latest
from tests.support import assert_same_rows, monthly_totals

SCHEMA = build_schema(key=StringType(), value=LongType())
UPSERTS = [{"a": 5, None: 1}, {"a": 2, "b": 7}, {None: 3}, {"b": 1, "c": 4}]


def make_key_value_df(spark, entries: dict):
    return create_local_relation(spark, entries.items(), SCHEMA.toDDL())


@pytest.mark.parametrize("max_pending", [0, 1, 16])
@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (keep_latest(), {"a": 2, "b": 1, "c": 4, None: 3}),
        (keep_latest("value"), {"a": 5, "b": 7, "c": 4, None: 3}),
        (sum_values(), {"a": 7, "b": 8, "c": 4, None: 4}),
    ],
    ids=["last upsert", "largest value", "sum"],
)
def test_upserts_merge_by_key_and_are_idempotent(
    spark, tmp_path, merge, expected, max_pending
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge, max_pending)

    for batch_id, entries in enumerate(UPSERTS):
        assert open_table().upsert(
            f"load_{batch_id}", make_key_value_df(spark, entries)
        )
        assert not open_table().upsert("load_0", make_key_value_df(spark, entries))
    assert_same_rows(open_table().read(), expected.items())
    assert_same_rows(
        open_table().touched_by("load_3", ["key"]), [(k, expected[k]) for k in "bc"]
    )
    active_folders = {
        str(Path(urlparse(file).path).parent)
        for file in open_table().read().inputFiles()
    }
    assert len(active_folders) == min(max_pending + 1, len(UPSERTS))
    assert (
        set(open_table().superseded_folders())
        == set(map(str, tmp_path.glob("commit=*"))) - active_folders
    )


def test_interrupted_upsert_is_atomic_and_retryable(
    spark, tmp_path, stop_before_commit
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], sum_values())

    assert open_table().read().isEmpty()
    open_table().upsert("first", make_key_value_df(spark, {"a": 1}))
    stop_before_commit()
    with pytest.raises(InterruptedError):
        open_table().upsert("second", make_key_value_df(spark, {"a": 10}))
    assert_same_rows(open_table().read(), [("a", 1)])
    open_table().upsert("second", make_key_value_df(spark, {"a": 10}))
    assert_same_rows(open_table().read(), [("a", 11)])


def test_stale_writer_cannot_duplicate_commit(spark, tmp_path):
    writer, stale_writer = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], sum_values())
        for _ in range(2)
    )
    writer.upsert("first", make_key_value_df(spark, {"a": 1}))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.upsert("first", make_key_value_df(spark, {"a": 1}))
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], sum_values()).read(),
        [("a", 1)],
    )


def test_upsert_rejects_schema_mismatch_and_unsafe_labels(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    with pytest.raises(ValueError, match="expected"):
        table.upsert("first", make_key_value_df(spark, {"a": 1}).select("value", "key"))
    with pytest.raises(ValueError, match="label"):
        table.upsert("../first", make_key_value_df(spark, {"a": 1}))


def test_small_batch_avoids_full_scan_and_rewrite(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(
        spark,
        str(tmp_path),
        MONTHLY_TOTALS_SCHEMA,
        USER_MONTH_KEYS,
        sum_values(),
        max_pending=2,
    )
    initial_df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        "id DIV 2", "make_date(2016, 1 + id % 2, 1)", *["CAST(1 AS DECIMAL(28, 2))"] * 2
    )
    table.upsert("state", initial_df.toDF(*MONTHLY_TOTALS_SCHEMA.names))
    for batch_id in range(3):
        table.upsert(f"one-{batch_id}", monthly_totals(spark, {7: {"2016-01": 1}}))
    table.upsert(
        "apart", monthly_totals(spark, {9: {"2016-01": 1}, 299_000: {"2016-02": 1}})
    )
    assert len(table.superseded_folders()) == 3
    assert not any(folder.endswith("_state") for folder in table.superseded_folders())
    for label, join_keys, expected_totals in (
        ("one-2", USER_KEYS, [1, 4]),
        ("apart", USER_MONTH_KEYS, [2, 2]),
    ):
        affected_df = table.touched_by(label, join_keys)
        assert (
            sorted(row.in_flow_sum for row in affected_df.collect()) == expected_totals
        )
        scan = affected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 60_000


def test_commit_log_open_and_lookup_avoid_full_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "PAGE_SIZE", 4)
    for batch_id in range(30):
        with commits.CommitLog(spark, str(tmp_path)).commit(
            "rows", f"batch-{batch_id}", batch_id
        ):
            pass
    listed_names = []
    original_list_names = filesystem.list_names

    def spy_list_names(spark, folder: str) -> list[str]:
        listed_names.extend(names := original_list_names(spark, folder))
        return names

    monkeypatch.setattr(filesystem, "list_names", spy_list_names)
    log = commits.CommitLog(spark, str(tmp_path))
    assert log.note(log.find("rows", "batch-5")) == 5 and not log.find(
        "rows", "batch-30"
    )
    assert len(listed_names) <= 9
    assert [commit.label for commit in log] == [
        f"batch-{batch_id}" for batch_id in range(30)
    ]
