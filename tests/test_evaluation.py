"""Test metrics, chart tables and report output against hand-computed results."""

from __future__ import annotations

import pytest

from cashtide.jobs import reporting
from cashtide.operators import evaluation
from cashtide.operators.small_tables import create_local_relation
from cashtide.schema import SCORED_CUSTOMERS_SCHEMA
from tests.support import assert_same_rows, read_csv_rows, to_money


def make_cases(spark, rows):
    schema = "target double, pred double, pred_lo double, pred_hi double"
    return create_local_relation(spark, rows, schema).selectExpr(
        "*", "'inflow' AS flow", "'new' AS segment", "1L AS user_id"
    )


def predictions(spark, *rows):
    """Build identical predictions for both flows from (user_id, is_new_customer, pred, total)."""
    wide_rows = [
        (*keys, *[pred, 0.0, 50.0] * 2, *[to_money(total)] * 2)
        for *keys, pred, total in rows
    ]
    return create_local_relation(spark, wide_rows, SCORED_CUSTOMERS_SCHEMA.toDDL())


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(100, 90, 80, 100), (200, 220, 210, 260), (300, 300, 320, 280)],
            (3, (500 / 3) ** 0.5, 0.975, 10.0, 1 / 3),
        ),
        ([(1, 1, 0, 2), (1, 1, 0, 2)], (2, 0.0, 1.0, 0.0, 1.0)),
        ([(1, 1, 0, 2), (1, 2, None, 2)], (2, 0.5**0.5, 0.0, 0.5, 0.5)),
        ([(5, 7, 5, 9)], (1, 2.0, None, 2.0, 1.0)),
    ],
    ids=["crossed bounds", "constant and perfect", "constant and wrong", "one case"],
)
def test_accuracy_metrics(spark, rows, expected):
    assert_same_rows(
        evaluation.compute_accuracy_metrics(make_cases(spark, rows)),
        [("inflow", "new", *expected)],
    )


@pytest.mark.parametrize(
    ("widths", "box", "outliers"),
    [
        ([1, 2, 3, 4, 100, None], (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), [100]),
        ([-1, 2, 3, 4, 7], (5, 2.0, 3.0, 4.0, -1.0, 7.0, 0), []),
        ([0, 100, 100, 100], (4, 75.0, 100.0, 100.0, 75.0, 100.0, 1), [0]),
    ],
    ids=["one outlier", "on the fences", "whisker stops at the box"],
)
def test_interval_width_boxplot(spark, widths, box, outliers):
    quartiles_df = evaluation.attach_width_quartiles(
        make_cases(spark, [(0, 0, 0, width) for width in widths])
    )
    assert_same_rows(
        evaluation.compute_width_boxplot_stats(quartiles_df), [("inflow", "new", *box)]
    )
    assert [
        row.bound_size for row in evaluation.find_width_outliers(quartiles_df).collect()
    ] == outliers


def test_predictions_round_trip(small, tmp_path):
    predictions_df = small.past_predictions.select(*SCORED_CUSTOMERS_SCHEMA.names)
    saved_df = reporting.write_predictions(predictions_df, str(tmp_path))
    assert (
        saved_df.count() == predictions_df.count()
        and saved_df.exceptAll(predictions_df).isEmpty()
    )


def test_rerun_overwrites_report(spark, tmp_path):
    reporting.write_report(
        predictions(spark, (1, True, 5.0, 7), (2, False, 1.0, 1)), str(tmp_path)
    )
    reporting.write_report(predictions(spark, (3, False, 10.0, 4)), str(tmp_path))
    report_dir = tmp_path / "report"
    for flow in ("inflow", "outflow"):
        (metrics,) = read_csv_rows(report_dir / "eval_metrics" / f"flow={flow}")
        assert (metrics["segment"], metrics["mae"], metrics["r2"]) == (
            "returning",
            "6.0",
            "",
        )
        assert read_csv_rows(report_dir / "points" / f"flow={flow}") == [
            {"user_id": "3", "target": "4.00", "pred": "10.0", "residual": "6.0"}
        ]
    assert [
        row["median"] for row in read_csv_rows(report_dir / "bound_size_boxplot")
    ] == ["50.0"] * 2
    assert read_csv_rows(report_dir / "bound_size_outliers") == []


@pytest.mark.parametrize(
    ("row", "column"),
    [((1, True, None, 7), "in_flow_sum_pred"), ((1, True, 5.0, None), "in_flow_sum")],
)
def test_null_prediction_or_target_raises_before_writing(spark, tmp_path, row, column):
    with pytest.raises(ValueError, match=f"{column} in 1 rows"):
        reporting.write_report(predictions(spark, row), str(tmp_path))
    assert not (tmp_path / "report").exists()
