"""Test that approximate queries match the exact results within their error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cashtide.operators import sketches
from cashtide.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    profiling,
)
from cashtide.schema import AMOUNT_COLUMN, MEASURE_COLUMNS
from tests.support import to_sorted_rows, run_duckdb_query


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_quartiles(row, values) -> None:
    """Assert that the quartiles are ordered and within a 1% rank error."""
    values = np.array(values, dtype=float)
    quartiles = [row.p25, row.p50, row.p75]
    if not len(values):
        assert quartiles == [None] * 3
        return
    assert quartiles == sorted(quartiles)
    for level, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        assert (values < quartile - 1e-9).sum() <= (level + 0.01) * len(values) + 1
        assert (values <= quartile + 1e-9).sum() >= max(
            (level - 0.01) * len(values) - 1, 1
        )


def test_column_profile(spark, folder):
    table = run_duckdb_query(folder, "FROM transactions")
    profile = profiling.approx_profile_columns(spark, folder).collect()
    assert [row.column_name for row in profile] == table.column_names
    for row in profile:
        values = table[row.column_name].drop_null().to_pylist()
        assert (row.non_null, row.missing) == (
            len(values),
            table.num_rows - len(values),
        )
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
        assert_close_quartiles(
            row, values if row.column_name in MEASURE_COLUMNS else []
        )


def test_frequent_values(spark, folder):
    table = run_duckdb_query(
        folder, f"SELECT user_id, {AMOUNT_COLUMN}, memo FROM transactions"
    )
    exact_counts = Counter(
        (name, str(value))
        for name in table.column_names
        for value in table[name].drop_null().to_pylist()
    )
    estimates = {
        row[:2]: row[2]
        for row in to_sorted_rows(profiling.approx_frequent_values(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * table.num_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key]
            >= 0.001 * table.num_rows
            >= abs(estimate - exact_counts[key])
        )


def test_active_users(spark, folder):
    sql = """
        SELECT date_trunc('month', transaction_date)::DATE, list(user_id) FROM transactions
        WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1"""
    actual = to_sorted_rows(profiling.approx_active_users(spark, folder))
    cumulative_users = set()
    for (month, users), row in zip(
        to_sorted_rows(run_duckdb_query(folder, sql)), actual, strict=True
    ):
        cumulative_users.update(users)
        assert row[:2] == (month, len(users))
        assert row[2:] == pytest.approx(
            (len(set(users)), len(cumulative_users)), rel=0.03, abs=2
        )


def test_user_estimates_above_sketch_capacity_ignore_duplicates_and_order(spark):
    df = spark.range(400_000).selectExpr(
        "id % 300000 AS user_id",
        "make_date(2016, 1 + id DIV 200000, 1) AS transaction_date",
    )
    baseline = to_sorted_rows(sketches.approx_active_users(df))
    with_duplicates = to_sorted_rows(
        sketches.approx_active_users(df.union(df).repartition(5))
    )
    assert [row[2:] for row in baseline] == [row[2:] for row in with_duplicates]
    assert baseline[1][2:] == pytest.approx((200_000, 300_000), rel=0.03)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 500_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS x"
    )
    (actual,) = sketches.approx_frequent_values(df, ["x"], share=0.002).collect()
    assert (actual.value, actual.count_estimate) == ("-1", pytest.approx(1000, abs=250))


def test_series_summary(spark, folder):
    sql = f"SELECT series, list(x) FROM ({exploration_sql.SERIES_VALUES}) GROUP BY 1"
    values_by_series = dict(to_sorted_rows(run_duckdb_query(folder, sql)))
    summary = exploration.approx_series_summary(spark, folder).collect()
    assert len(summary) == 6
    for row in summary:
        values = values_by_series.get(row.series, [])
        min_max = (min(values, default=None), max(values, default=None))
        assert (row.n, row.min_value, row.max_value) == pytest.approx(
            (len(values), *min_max)
        )
        assert_close_quartiles(row, values)


def test_interval_width_quartiles(spark, folder):
    sql = f"""
        SELECT run_month, flow, segment, list(bound_size)
        FROM ({evaluation_sql.PREDICTION_DIAGNOSTICS}) WHERE bound_size IS NOT NULL GROUP BY ALL"""
    actual = sorted(evaluation.approx_interval_width_quartiles(spark, folder).collect())
    for (*key, widths), row in zip(
        to_sorted_rows(run_duckdb_query(folder, sql)), actual, strict=True
    ):
        assert row[:5] == (*key, len(widths), sum(width < 0 for width in widths))
        assert_close_quartiles(row, widths)
