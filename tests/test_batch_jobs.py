"""End-to-end tests for the batch jobs and their CLI commands."""

from __future__ import annotations

import csv

import pytest

from cashtide.cli import main
from cashtide.jobs import extracts, scoring
from cashtide.jobs.archiving import TransactionHistory
from cashtide.jobs.backtesting import backtest_models
from cashtide.jobs.load_merging import merged_totals_table
from cashtide.jobs.publishing import serving_table
from cashtide.jobs.reporting import write_predictions
from cashtide.models.scoring import predict_flows
from cashtide.operators.evaluation import attach_targets
from cashtide.operators.flows import compute_user_targets
from cashtide.operators.line_parsing import parse_numbered_lines
from cashtide.plans.scoring import load_deployed_assets
from cashtide.plans.training import prepare_training
from cashtide.schema import SCORED_CUSTOMERS_SCHEMA, TOTAL_COLUMNS
from cashtide.sources.model_folder import ModelFolder
from cashtide.streaming.scoring import FileScoringJob
from tests.support import (
    HEADER,
    assert_same_rows,
    make_booking,
    read_csv_rows,
    day,
    to_money,
    transactions,
)
from tests.warehouses import write_warehouse


def run(*arguments) -> None:
    main([str(argument) for argument in arguments])


@pytest.fixture
def csv_inputs(tmp_path) -> list:
    """Write a synthetic history and both lookup tables as CSV, and return their CLI options."""
    lines = [
        f"{user},2016-0{month}-03,{code},{group},{user * 10 + month % 2}"
        for user in range(1, 40)
        for month in range(1, 4)
        for code, group in (("wag", ""), ("pos", "1.0"))
    ]
    (tmp_path / "history.csv").write_text("\n".join([HEADER, *lines, "made-up junk"]))
    (tmp_path / "types.csv").write_text("type,direction\nwag,In\npos,Out\n")
    (tmp_path / "groups.csv").write_text("mcc_group,explanation\n1,Food\n")
    paths = {
        "--history": "history.csv",
        "--types": "types.csv",
        "--mcc-groups": "groups.csv",
    }
    return [arg for option, name in paths.items() for arg in (option, tmp_path / name)]


def test_sample_extract_is_scored_and_reevaluated(small, tmp_path):
    sample = extracts.write_sample_extract(
        small.transactions,
        small.directions,
        str(tmp_path),
        day("2016-07"),
        size=20,
        seed=1,
    )
    dates = [row["transaction_date"] for row in read_csv_rows(tmp_path / "sample")]
    assert dates == sorted(dates) and len(dates) == sample.count() > 0

    run("package", "--warehouse", small.folder, "-o", tmp_path / "model")
    run(
        "score",
        "-i",
        tmp_path / "sample",
        "-m",
        tmp_path / "model",
        "-o",
        tmp_path / "out",
    )
    predictions = read_csv_rows(tmp_path / "out" / "predictions")
    assert list(predictions[0]) == SCORED_CUSTOMERS_SCHEMA.names
    assert_same_rows(
        [
            (int(row["user_id"]), *(to_money(row[column]) for column in TOTAL_COLUMNS))
            for row in predictions
        ],
        compute_user_targets(sample, small.directions),
    )

    run("evaluate", "-i", tmp_path / "out" / "predictions", "-o", tmp_path / "again")
    first_report, second_report = (
        read_csv_rows(tmp_path / name / "report" / "points")
        for name in ("out", "again")
    )
    assert len(first_report) == 2 * len(predictions)
    assert_same_rows(map(dict.values, first_report), map(dict.values, second_report))


def test_month_is_scored_published_archived_and_merged(spark, small, tmp_path):
    history_path = small.path("transactions")
    types_args = ("--types", small.path("transaction_types"))
    sample_dir = tmp_path / "sample"
    model_dir = tmp_path / "model"
    month_args = ("--month", "2016-07")
    run("package", "--warehouse", small.folder, "-o", model_dir)
    run("sample", "--history", history_path, *types_args, *month_args, "-o", tmp_path)
    run("rescore", "-i", sample_dir, "-m", model_dir, "-o", tmp_path / "live")
    assets = ModelFolder(spark, str(model_dir)).load()
    scored_df = FileScoringJob(spark, str(tmp_path / "live"), assets).table.read()

    write_predictions(scored_df, str(tmp_path))
    publish_args = (*month_args, "--scored-at", "2016-08-01T02:00+00:00")
    run(
        "publish",
        "-i",
        tmp_path / "predictions",
        *publish_args,
        "-o",
        tmp_path / "serving",
    )
    published_df = serving_table(spark, str(tmp_path / "serving")).read()
    published_df = published_df.filter(
        "run_month = '2016-07-01' AND scored_at = '2016-08-01 02:00:00Z'"
    )
    assert_same_rows(
        published_df.drop("run_month", "scored_at"),
        scored_df.drop("row_count", *TOTAL_COLUMNS),
    )

    run("archive", "-i", sample_dir, "-o", tmp_path / "history")
    archived_df = TransactionHistory(spark, str(tmp_path / "history")).table.read()
    assert archived_df.count() == len(read_csv_rows(sample_dir))

    run("merge", "--loads", history_path, *types_args, "-o", tmp_path / "totals")
    totals = merged_totals_table(spark, str(tmp_path / "totals")).read()
    totals = totals.filter("month_year = '2016-07-01'").select(
        "user_id", *TOTAL_COLUMNS
    )
    assert_same_rows(totals, scored_df.select("user_id", *TOTAL_COLUMNS))


def test_stepwise_scoring_matches_single_pass_scoring(small):
    assets = load_deployed_assets(small)
    accepted_df = parse_numbered_lines(small.inbox_lines).accepted
    predictions = predict_flows(
        scoring.scoring_features(accepted_df, assets), assets.models
    )
    assert_same_rows(
        attach_targets(
            predictions, compute_user_targets(accepted_df, small.directions)
        ),
        scoring.score_transactions(accepted_df, assets),
    )


def test_scoring_without_model_folder_fails_and_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("score", "-i", tmp_path, "-m", tmp_path / "absent", "-o", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_prepare_keeps_both_total_columns_when_identical(spark, csv_inputs, tmp_path):
    run("prepare", *csv_inputs, "-o", tmp_path / "out")
    (tmp_path / "types.csv").write_text("type,direction\nwag,In\npos,Out\nPOS,Out\n")
    run("prepare", *csv_inputs, "-o", tmp_path / "out")
    training_rows = read_csv_rows(tmp_path / "out" / "training_table")
    assert len(training_rows) == 39 * 3
    assert {*TOTAL_COLUMNS, "ttype_pos_count", "ttype_POS_count"} <= set(
        training_rows[0]
    )
    assert "prev_monthly_in_flow_avg" not in training_rows[0]
    model_folder = ModelFolder(spark, str(tmp_path / "out" / "model"))
    assert model_folder.load_dictionaries().vocabulary.types == ("wag", "pos", "POS")
    assert model_folder.load_lookup().count() == 39


def test_training_from_csv_writes_complete_model_folder(spark, csv_inputs, tmp_path):
    run("train", *csv_inputs, "-o", tmp_path / "model")
    inventory = ModelFolder(spark, str(tmp_path / "model")).load().describe()
    assert inventory.filter("asset = 'model' AND number > 0").count() == 6
    assert not list((tmp_path / "model").glob("[lq]*"))

    (tmp_path / "history.csv").write_text("made-up,header\n1,2\n")
    with pytest.raises(ValueError, match="no readable row"):
        run("train", *csv_inputs, "-o", tmp_path / "model")
    assert_same_rows(
        ModelFolder(spark, str(tmp_path / "model")).load().describe(), inventory
    )


def test_scoring_rejects_string_ids_with_bigint_lookup(small, csv_inputs, tmp_path):
    run("package", "--warehouse", small.folder, "-o", tmp_path / "model")
    path_args = (
        "-i",
        tmp_path / "history.csv",
        "-m",
        tmp_path / "model",
        "-o",
        tmp_path / "out",
    )
    with pytest.raises(ValueError, match="has bigint ids"):
        run("score", *path_args, "--id-type", "string")


def test_training_table_round_trips_case_sensitive_codes(spark, small, tmp_path):
    code_counts = {"pos": 1, "POS": 2, 'a "b",\n.c': 4}
    rows = [
        make_booking(code=code)
        for code, count in code_counts.items()
        for _ in range(count)
    ]
    types = [(line_no, code, "Out") for line_no, code in enumerate(code_counts)]
    warehouse_dir = write_warehouse(
        tmp_path, small.folder, transactions=rows, transaction_types=types
    )
    totals = {
        row.column_name: row.total
        for row in prepare_training(spark, warehouse_dir).collect()
    }
    assert {code: totals[f"ttype_{code}_count"] for code in code_counts} == code_counts


def test_export_reports_unscorable_rows(spark, tmp_path):
    df = transactions(spark, [make_booking(1, code="two\nlines"), make_booking(2)])
    extracts.export_months(df, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unscorable")).select("user_id"), [(1,)]
    )


def test_backtest_writes_monthly_partitions_without_lookahead(small, tmp_path):
    def run_backtest(end_month: str):
        history = small.transactions.filter(f"transaction_date < '{end_month}-01'")
        return backtest_models(
            history, small.dictionaries, small.models, str(tmp_path / end_month)
        )

    assert_same_rows(
        run_backtest("2015-10"),
        run_backtest("2016-01").filter("month_year < '2015-10-01'"),
    )
    partitions = sorted(
        path.name for path in tmp_path.glob("2015-10/predictions/month_year=*")
    )
    assert partitions == ["month_year=2015-08-01", "month_year=2015-09-01"]


def test_explore_writes_four_report_tables(small, tmp_path):
    input_args = (
        "--history",
        small.path("transactions"),
        "--types",
        small.path("transaction_types"),
    )
    run("explore", *input_args, "-o", tmp_path)
    report_dir = tmp_path / "report"
    assert len(read_csv_rows(report_dir / "series_summary")) == 6
    assert len(read_csv_rows(report_dir / "column_profile")) == len(
        small.transactions.columns
    )
    assert list(read_csv_rows(report_dir / "monthly_flow_trend")[0]) == [
        "month_year",
        "variable",
        "value",
    ]
    assert (
        len(
            {
                row["user_id"]
                for row in read_csv_rows(report_dir / "sampled_trajectories")
            }
        )
        == 50
    )


def test_reexporting_month_overwrites_only_its_partition(spark, tmp_path):
    input_dates = ["2016-06-09", "2016-07-02", "2016-06-01", None, "2016-06-05"]
    history = transactions(
        spark, [make_booking(1, date) for date in input_dates]
    ).coalesce(1)
    extracts.export_months(history, str(tmp_path))
    extracts.export_months(
        transactions(spark, [make_booking(2, "2016-07-30")]), str(tmp_path)
    )
    assert_same_rows(
        extracts.read_months(spark, str(tmp_path)).select("month_label", "user_id"),
        [*[("2016-06", 1)] * 3, ("2016-07", 2), ("undated", 1)],
    )
    (june_file,) = tmp_path.glob("extracts/month_label=2016-06/*.csv")
    dates = [
        row["transaction_date"]
        for row in csv.DictReader(june_file.read_text().splitlines())
    ]
    assert dates == ["2016-06-01", "2016-06-05", "2016-06-09"]


def test_sorting_puts_null_dates_last(spark, many_partitions):
    input_dates = ["2016-06-09", None, "2015-01-01", "2016-06-01", "2016-06-01"]
    sorted_df = extracts.sort_transactions(
        transactions(spark, [make_booking(1, date) for date in input_dates])
    )
    expected = [*sorted(map(day, filter(None, input_dates))), None]
    assert [row.transaction_date for row in sorted_df.collect()] == expected
