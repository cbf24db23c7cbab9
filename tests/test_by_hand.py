"""Test reports against hand-computed results for ties, nulls and boundary values."""

from __future__ import annotations

from datetime import UTC, datetime

from cashtide.operators import audits, evaluation, series
from cashtide.operators.small_tables import create_local_relation
from cashtide.schema import PAST_PREDICTIONS_SCHEMA
from tests.support import (
    DIRECTIONS,
    assert_same_rows,
    make_booking,
    day,
    to_money,
    monthly_totals,
    transactions,
)


def make_cases(spark, rows):
    """Build evaluation cases for one flow and segment from targets, predictions and bounds."""
    schema = "target double, pred double, pred_lo double, pred_hi double"
    return create_local_relation(spark, rows, schema).selectExpr(
        "*", "'f' AS flow", "'s' AS segment"
    )


def test_interval_outcomes_use_inclusive_bounds_and_first_failed_check(spark):
    rows = [
        (1, 0, 1, 2),
        (2, 0, 1, 2),
        (0, 0, 1, 2),
        (-2, 0, 1, 2),
        (6, 0, 1, 2),
        (9, 0, 3, 1),
    ]
    rows += [(9, 0, None, 1), (0, 0, 0, None)]
    assert_same_rows(
        evaluation.summarize_interval_outcomes(make_cases(spark, rows)).drop(
            "flow", "segment"
        ),
        [
            ("covered", 2, None, 0.25),
            ("below", 2, 2.0, 0.25),
            ("above", 1, 4.0, 0.125),
            ("crossed", 1, None, 0.125),
            ("missing", 2, None, 0.25),
        ],
    )


def test_equal_targets_share_a_decile(spark):
    rows = [(*pair, None, None) for pair in [(0, 1), (0, -3), (5, 5), (7, 8), (7, 9)]]
    assert_same_rows(
        evaluation.residuals_by_target_decile(make_cases(spark, rows)).drop(
            "flow", "segment"
        ),
        [
            (1, 2, 0.0, 0.0, -1.0, 2.0),
            (5, 1, 5.0, 5.0, 0.0, 0.0),
            (7, 2, 7.0, 7.0, 1.5, 1.5),
        ],
    )


def test_calibration_margin_is_order_statistic_of_latest_prediction_errors(spark):
    def make_prediction(
        user_id: int, month: int, total: int, hour: int = 1, hi: float | None = 0.0
    ) -> tuple:
        scored_at = datetime(2015, month + 1, 2, hour, tzinfo=UTC)
        estimates = (0.0, 0.0, hi)
        return (
            user_id,
            day(f"2015-0{month}"),
            scored_at,
            False,
            *estimates * 2,
            *[to_money(total)] * 2,
        )

    # The 19 nonconformity scores are 1 to 19, and ceil(0.9 * 20) selects the 18th.
    rows = [make_prediction(user_id, 1, user_id) for user_id in range(1, 20)] + [
        make_prediction(1, 1, 500, hour=0)
    ]
    rows += [
        make_prediction(50, 1, 900, hi=None),
        *(make_prediction(x, 2, x) for x in (0, -18, 18, 19)),
    ]
    predictions_df = create_local_relation(spark, rows, PAST_PREDICTIONS_SCHEMA.toDDL())
    result = evaluation.calibrate_intervals(predictions_df, 90)
    expected = ("returning", 19, 4, 18.0, 0.25, 0.75)
    assert_same_rows(result, [("inflow", *expected), ("outflow", *expected)])


def test_segment_trend_counts_customers_as_new_once_and_interpolates_medians(spark):
    totals = {1: {"2016-01": 4, "2016-03": 9}} | {
        user_id: {"2016-03": 0} for user_id in (2, 3)
    }
    totals |= {4: {"2016-03": 1}, 5: {"2016-03": 11}}
    assert_same_rows(
        series.customer_segment_trend(monthly_totals(spark, totals)),
        [
            (day("2016-01"), "new", 1, 4.0, 8.0, 4.0, 8.0),
            (day("2016-03"), "new", 4, 3.0, 6.0, 0.5, 1.0),
            (day("2016-03"), "returning", 1, 9.0, 18.0, 9.0, 18.0),
        ],
    )


def test_unknown_codes_matches_exactly_and_reports_multiple_issues_per_row(spark):
    rows = [make_booking(1, code="POS", mcc=99, amount=2)] * 2
    rows += [
        make_booking(None, "2016-01", "POS", 1, None),
        make_booking(2, None, "hld"),
    ]
    rows += [make_booking(code=None), make_booking(mcc=1)]
    assert_same_rows(
        audits.unknown_codes(transactions(spark, rows), DIRECTIONS, [1]),
        [
            ("unknown_type", "POS", 3, 1, to_money(4), day("2016-01")),
            ("unknown_mcc", "99", 2, 1, to_money(4), day("2016-07-05")),
            ("no_direction", "hld", 1, 1, to_money(1), None),
        ],
    )


def test_load_delays_are_measured_from_month_end(spark):
    load_dates = ["2016-02-02", "2016-02-29", "2016-03-01", "2016-03-31"]
    rows = [make_booking(on="2016-02-01", loaded=load_date) for load_date in load_dates]
    assert_same_rows(
        audits.load_delays(
            transactions(spark, [*rows, make_booking(None), make_booking(on=None)])
        ),
        [
            (0, 2, to_money(2), 0.5),
            (1, 1, to_money(1), 0.75),
            (31, 1, to_money(1), 1.0),
        ],
    )
