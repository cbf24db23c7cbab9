"""Incremental jobs produce the same tables after retries, reordering or interruptions."""

from __future__ import annotations

import pytest

from cashtide.jobs import load_merging
from cashtide.jobs.archiving import TransactionHistory
from cashtide.jobs.extracts import export_months
from cashtide.jobs.load_merging import merge_loads, merged_totals_table
from cashtide.jobs.lookup_refresh import RefreshableLookup
from cashtide.jobs.publishing import publish_runs, serving_table
from cashtide.operators.line_parsing import parse_numbered_lines
from cashtide.plans import upserts_sql
from cashtide.sources.keyed_table import KeyedTable
from cashtide.sources.transaction_files import (
    read_transaction_files,
    write_transaction_files,
)
from cashtide.sources.warehouse import Warehouse
from tests.support import (
    DIRECTIONS,
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    make_booking,
    day,
    make_inbox,
    to_money,
    transactions,
)

TODAY = day("2016-09-01")


def files(spark, **lines: list[str]):
    return parse_numbered_lines(
        make_inbox(spark, {name: [HEADER, *lines[name]] for name in lines})
    )


def test_runs_can_be_published_in_any_order(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    predictions_df = Warehouse(spark, awkward_dir).past_predictions
    output_dir = str(tmp_path)
    latest_df = publish_runs(
        predictions_df.filter("run_month = '2015-03-01'"), output_dir
    )
    stop_before_commit()
    with pytest.raises(InterruptedError):
        publish_runs(predictions_df, output_dir)
    assert_same_rows(serving_table(spark, output_dir).read(), latest_df)
    publish_runs(predictions_df, output_dir)
    assert_matches_sql(
        publish_runs(predictions_df, output_dir), awkward_dir, upserts_sql.SERVING_TABLE
    )


def test_loads_merge_exactly_once_after_interruption(
    spark, tmp_path, stop_before_commit
):
    load_dates = ["2016-05-02", "2016-05-02", "2016-06-03", "2016-07-04"]
    history_df = transactions(
        spark,
        [make_booking(1, "2016-05-01", loaded=load_date) for load_date in load_dates],
    )
    merge_loads(
        history_df.filter("loaded_on = '2016-07-04'"), DIRECTIONS, str(tmp_path)
    )
    stop_before_commit(label="2016-06")
    with pytest.raises(InterruptedError):
        merge_loads(history_df, DIRECTIONS, str(tmp_path))
    assert_same_rows(
        merge_loads(history_df, DIRECTIONS, str(tmp_path)),
        [(1, day("2016-05"), to_money(0), to_money(4), 4, day("2016-07-04"))],
    )


def test_daily_loads_in_same_month_are_each_merged_once(spark, tmp_path):
    for load_date in ("2016-05-02", "2016-05-03", "2016-05-02"):
        load_df = transactions(spark, [make_booking(1, "2016-05-01", loaded=load_date)])
        merged_df = merge_loads(load_df, DIRECTIONS, str(tmp_path), daily=True)
    assert_same_rows(
        merged_df, [(1, day("2016-05"), to_money(0), to_money(2), 2, day("2016-05-03"))]
    )


def test_remainder_of_partial_load_is_merged_once_at_any_grain(spark, tmp_path):
    def merge_and_get_outflow(*rows, daily=False):
        merged_df = merge_loads(
            transactions(spark, rows), DIRECTIONS, str(tmp_path), daily
        )
        return merged_df.first().out_flow_sum

    first = make_booking(amount=10)
    second = make_booking(amount=5, loaded="2016-07-20")
    assert [
        merge_and_get_outflow(first),
        merge_and_get_outflow(first, second),
        merge_and_get_outflow(first, second, daily=True),
    ] == [10, 15, 15]
    with pytest.raises(ValueError, match="merged with other rows: 2016-07-05"):
        merge_and_get_outflow(first, make_booking(amount=5))
    assert merge_and_get_outflow() == 15


def test_per_load_upserts_add_no_shuffles(spark, tmp_path, monkeypatch, capsys):
    original_upsert, plans = KeyedTable.upsert, []

    def capture_plan_and_upsert(table, label, rows, note):
        rows.explain()
        plans.append(capsys.readouterr().out.partition("InMemoryRelation")[0])
        return original_upsert(table, label, rows, note)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan_and_upsert)
    rows = [
        make_booking(user_id, booking_date)
        for user_id in range(5)
        for booking_date in ("2016-06-01", "2016-07-01")
    ]
    assert (
        merge_loads(transactions(spark, rows), DIRECTIONS, str(tmp_path)).count() == 10
    )
    assert [plan.count("Exchange") for plan in plans] == [0, 0]


def test_write_task_count_scales_with_load_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(load_merging, "TRANSACTIONS_PER_WRITE", 100)
    rows = [make_booking(user_id, "2016-06") for user_id in range(90)]
    rows += [make_booking(user_id, "2016-07") for user_id in range(290)]
    merge_loads(transactions(spark, rows), DIRECTIONS, str(tmp_path))
    commit_dirs = sorted(tmp_path.glob("commit=*"))
    assert [len(list(commit_dir.glob("*.parquet"))) for commit_dir in commit_dirs] == [
        1,
        3,
    ]


@pytest.mark.parametrize("daily", [False, True])
def test_edge_case_rows_count_consistently_in_merged_and_daily_totals(
    spark, tmp_path, daily
):
    existing_rows = [
        make_booking(amount=2),
        make_booking(amount=2),
        make_booking(user=None),
        make_booking(on=None),
    ]
    new_rows = [
        make_booking(code=None, loaded="2016-07-06"),
        make_booking(code="wag", amount=7, loaded="2016-07-20"),
        make_booking(on="2016-06-30", amount=None, loaded="2016-07-20"),
        make_booking(amount=-1, loaded="2016-08-02"),
    ]
    assert merge_loads(
        transactions(spark, []), DIRECTIONS, str(tmp_path), daily
    ).isEmpty()
    merge_loads(transactions(spark, existing_rows), DIRECTIONS, str(tmp_path), daily)
    assert_same_rows(
        merge_loads(
            transactions(spark, existing_rows + new_rows),
            DIRECTIONS,
            str(tmp_path),
            daily,
        ),
        [
            (1, day("2016-06"), to_money(0), to_money(0), 1, day("2016-07-20")),
            (1, day("2016-07"), to_money(7), to_money(3), 5, day("2016-08-02")),
        ],
    )
    assert merged_totals_table(spark, str(tmp_path)).note() == {
        "2016-07-05": ["2", "0.00", "4.00"],
        "2016-07-06": ["1", "0.00", "0.00"],
        "2016-07-20": ["2", "7.00", "0.00"],
        "2016-08-02": ["1", "0.00", "-1.00"],
    }


def test_deduplicates_deliveries_by_name_and_keeps_all_parts(spark, tmp_path):
    lines = [HEADER, *["1,2016-08-01,wag,,1"] * 5]
    for weekday in ("mon", "tue"):
        delivery_dir = tmp_path / "inbox" / weekday
        write_transaction_files(
            make_inbox(spark, {"large.csv": lines}),
            str(delivery_dir),
            lines_per_piece=2,
        )
        (delivery_dir / "a.csv").write_text(f"{HEADER}\n1,2016-08-01,wag,,10\n")
    deliveries_df = read_transaction_files(spark, str(tmp_path / "inbox"))
    history = TransactionHistory(spark, str(tmp_path / "history"))
    history.add_files(deliveries_df, TODAY)
    assert_same_rows(history.table.files(), [("a.csv", 1, 0), ("large.csv", 5, 0)])
    assert_same_rows(history.month_summary(), [("2016-08", 6, 6, 1, to_money(15))])
    store = RefreshableLookup(spark, str(tmp_path / "lookup"), DIRECTIONS)
    store.add_files(deliveries_df)
    assert_same_rows(store.lookup.read(), [(1, 1, 15.0, 0.0, "inserted")])


def test_multi_month_export_is_ingested_as_one_delivery(spark, tmp_path):
    transactions_df = transactions(
        spark, [make_booking(on="2016-06"), make_booking(on="2016-07")]
    )
    export_months(transactions_df.coalesce(1), str(tmp_path))
    history = TransactionHistory(spark, str(tmp_path / "history"))
    history.add_files(read_transaction_files(spark, str(tmp_path / "extracts")), TODAY)
    assert history.table.read().count() == 2


def test_history_ingests_each_file_exactly_once(spark, tmp_path, stop_before_commit):
    def open_history() -> TransactionHistory:
        return TransactionHistory(spark, str(tmp_path))

    initial_df = transactions(spark, [make_booking(1, "2016-07-05")])
    lines = ["1,2016-07-05,pos,,1", "1,2016-07-05,pos,,1", "made-up junk"]
    assert open_history().start_with(initial_df) and not open_history().start_with(
        initial_df
    )
    stop_before_commit()
    with pytest.raises(InterruptedError):
        open_history().add_files(files(spark, a=lines), TODAY)
    assert open_history().table.read().count() == 1

    assert open_history().add_files(files(spark, a=lines), TODAY)
    assert not open_history().add_files(files(spark, a=["9,2016-08-01,pos,,9"]), TODAY)
    assert open_history().add_files(files(spark, a=lines, b=["2,,pos,,5"]), TODAY)
    assert_same_rows(
        open_history().month_summary(),
        [("2016-07", 3, 2, 1, to_money(3)), ("undated", 1, 1, 1, to_money(5))],
    )
    assert_same_rows(
        open_history().table.quarantine(), [("a", "made-up junk", "bad_shape")]
    )
    assert_same_rows(open_history().table.files(), [("a", 2, 1), ("b", 1, 0)])
    assert list(tmp_path.glob("rows/*/month_label=undated"))


def test_lookup_applies_each_file_exactly_once(spark, tmp_path, stop_before_commit):
    def open_lookup() -> RefreshableLookup:
        return RefreshableLookup(spark, str(tmp_path), DIRECTIONS)

    history_df = transactions(
        spark,
        [make_booking(user_id, "2016-07", "wag", amount=10) for user_id in range(4)],
    )
    lines = [
        "1,2016-07-09,wag,,4",
        "2,2016-08-01,wag,,4",
        "3,,wag,,4",
        "4,2016-08-01,pos,,4",
    ]
    open_lookup().start_with(history_df)
    stop_before_commit("lookup")
    with pytest.raises(InterruptedError):
        open_lookup().add_files(files(spark, a=lines))
    for _ in range(2):
        open_lookup().add_files(files(spark, a=lines))
        assert_same_rows(
            open_lookup().lookup.read(),
            [
                (0, 1, 10.0, 0.0, "kept"),
                (1, 1, 14.0, 0.0, "updated"),
                (2, 2, 7.0, 0.0, "updated"),
                (3, 1, 10.0, 0.0, "kept"),
                (4, 1, 0.0, 4.0, "inserted"),
            ],
        )
