"""Test directions, flow totals and historical averages against hand-computed results."""

from __future__ import annotations

from cashtide.operators import flows, history, history_checks
from tests.support import (
    DIRECTIONS,
    assert_same_rows,
    make_booking,
    day,
    to_money,
    monthly_totals,
    transactions,
)


def test_flows_require_exact_direction_match(spark):
    rows = [
        ("wag", 5),
        ("pos", -3),
        ("POS", 7),
        ("hld", 7),
        ("adj", 7),
        (None, 7),
        ("dbt", None),
    ]
    df = transactions(
        spark, [make_booking(code=code, amount=amount) for code, amount in rows]
    )
    flows_df = flows.split_flows(flows.attach_direction(df, DIRECTIONS))
    assert_same_rows(
        flows_df.select("transaction_type", "direction", "in_flow", "out_flow"),
        [
            ("wag", "In", to_money(5), to_money(0)),
            ("pos", "Out", to_money(0), to_money(-3)),
            ("POS", None, to_money(0), to_money(0)),
            ("hld", "out", to_money(0), to_money(0)),
            ("adj", None, to_money(0), to_money(0)),
            (None, None, to_money(0), to_money(0)),
            ("dbt", "Out", to_money(0), None),
        ],
    )
    assert_same_rows(
        flows.compute_user_targets(df, DIRECTIONS), [(1, to_money(5), to_money(-3))]
    )


def test_codes_allow_special_characters(spark):
    codes = ["it's", "a\\", "${x}", "pós", "a\nb", ""]
    df = transactions(spark, [make_booking(code=code) for code in (*codes, "other")])
    totals_df = flows.compute_user_targets(df, dict.fromkeys(codes, "In"))
    assert_same_rows(totals_df, [(1, to_money(len(codes)), to_money(0))])


def test_empty_dictionary_yields_null_direction(spark):
    df = transactions(spark, [make_booking()])
    assert flows.attach_direction(df, {}).first().direction is None
    assert_same_rows(
        flows.compute_user_targets(df, {}), [(1, to_money(0), to_money(0))]
    )


def test_totals_of_max_amounts_preserve_decimal_precision(spark):
    df = transactions(
        spark, [make_booking(code="wag", amount="9999999999999999.99")] * 1000
    )
    total = flows.compute_monthly_targets(df, DIRECTIONS).first().in_flow_sum
    assert total == to_money("9999999999999999990.00")


def test_trailing_average_counts_active_months_only(spark):
    monthly_df = monthly_totals(
        spark, {1: {"2016-02": 0, "2016-03": 200, "2016-07": 600}}
    )
    averages_df = history.trailing_flow_average(monthly_df)
    assert_same_rows(
        averages_df.select("month_year", "prev_monthly_in_flow_avg", "is_new_customer"),
        [
            (day("2016-02"), None, True),
            (day("2016-03"), 0.0, False),
            (day("2016-07"), 100.0, False),
        ],
    )


def test_history_definitions_diverge_after_five_months(spark):
    monthly_df = monthly_totals(
        spark, {1: {f"2016-0{month}": 10 * month for month in range(1, 8)}}
    )
    july_filter = "month_year = '2016-07-01'"
    trailing = history.trailing_flow_average(monthly_df).filter(july_filter).first()
    weighted = (
        history.weighted_trailing_flow_average(monthly_df).filter(july_filter).first()
    )
    assert trailing.prev_monthly_in_flow_avg == 40
    assert (
        weighted.weighted_in_flow_avg == (5 * 60 + 4 * 50 + 3 * 40 + 2 * 30 + 20) / 15
    )
    assert_same_rows(history.returning_user_lookup(monthly_df), [(1, 40.0, 80.0)])
    assert_same_rows(
        history_checks.history_definition_gap(monthly_df),
        [(day("2016-07"), 1, 5.0, 5.0, 10.0, 10.0)],
    )


def test_late_arriving_row_restates_its_month_and_later_months(spark):
    late_load_date = "2016-08-02"
    df = transactions(
        spark,
        [
            make_booking(1, "2016-04", loaded=late_load_date),
            make_booking(1, "2016-05"),
            make_booking(2, "2016-04"),
            make_booking(2, "2016-05"),
            make_booking(2, "2016-05", loaded=late_load_date),
            make_booking(3, "2016-05"),
            make_booking(3, "2016-05", amount=0, loaded=late_load_date),
        ],
    )
    restated_df = history_checks.restate_late_history(df, DIRECTIONS, day("2016-07-31"))
    assert_same_rows(
        restated_df.select("user_id", "month_year", "status"),
        [
            (1, day("2016-04"), "added"),
            (1, day("2016-05"), "history"),
            (2, day("2016-05"), "totals"),
        ],
    )
