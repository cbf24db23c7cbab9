"""Test autocorrelation and volatility for short, constant and large-magnitude series."""

from __future__ import annotations

import numpy as np
import pytest

from cashtide.operators import series
from tests.support import assert_same_rows, monthly_totals

HUGE_AMOUNT = "9000000000000000"
SERIES = {
    "gaps": {"2016-02": 100, "2016-03": 200, "2016-05": 600, "2016-07": 300},
    "constant": {f"2016-0{month}": "0.10" for month in range(1, 8)},
    "constant after the first": {"2016-01": 9, "2016-02": "0.10", "2016-03": "0.10"},
    "single": {"2016-01": 5},
    "zero mean": {"2016-01": 5, "2016-02": -5},
    "negative mean": {"2016-01": -1, "2016-02": -3},
    "huge": {f"2016-0{month}": f"{HUGE_AMOUNT}.0{month}" for month in range(1, 5)},
}


@pytest.fixture(scope="module")
def statistics(spark):
    monthly_df = monthly_totals(spark, dict(enumerate(SERIES.values())))
    return dict(
        zip(
            SERIES,
            sorted(series.compute_series_statistics(monthly_df).collect()),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("name", "lag1", "lag2", "volatility"),
    [
        (
            "gaps",
            np.corrcoef([100, 200, 600], [200, 600, 300])[0, 1],
            -1,
            35000**0.5 / 300,
        ),
        ("constant", None, None, 0),
        (
            "constant after the first",
            None,
            None,
            np.std([9, 0.1, 0.1]) / np.mean([9, 0.1, 0.1]),
        ),
        ("single", None, None, 0),
        ("zero mean", None, None, None),
        ("negative mean", None, None, -0.5),
        ("huge", 1, 1, 0),
    ],
)
def test_per_customer_autocorrelation_and_volatility(
    statistics, name, lag1, lag2, volatility
):
    row = statistics[name]
    actual = (row.inflow_autocorr_lag1, row.inflow_autocorr_lag2, row.inflow_rel_std)
    assert actual == pytest.approx((lag1, lag2, volatility), abs=1e-12)


def test_summary_includes_all_null_series(spark):
    per_customer_df = spark.sql(
        "SELECT 1L AS user_id, 2D AS present, double(NULL) AS absent"
    )
    assert_same_rows(
        series.series_summary(per_customer_df),
        [("present", 1, 2.0, None, *[2.0] * 5), ("absent", 0, *[None] * 7)],
    )
    assert_same_rows(
        series.approx_series_summary(per_customer_df),
        [("present", 1, *[2.0] * 5), ("absent", 0, *[None] * 5)],
    )
