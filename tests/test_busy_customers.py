"""Test that only hot keys (high-volume customers) are pre-aggregated before the shuffle.

Pre-aggregation does not change feature values.
"""

from __future__ import annotations

import pytest

from cashtide.operators import features
from cashtide.plans import features as feature_plans
from cashtide.schema import USER_KEYS
from tests.support import assert_same_rows, make_booking, transactions
from tests.warehouses import write_warehouse

LOW_VOLUME_BOOKINGS = [
    make_booking(user, code=code) for user in range(1, 9) for code in ("pos", "wag")
]
HOT_KEY_BOOKINGS = [make_booking(0)] * 50


@pytest.mark.parametrize(
    ("rows", "scans", "shuffles"),
    [
        (LOW_VOLUME_BOOKINGS, 1, 1),
        (HOT_KEY_BOOKINGS, 1, 2),
        (LOW_VOLUME_BOOKINGS + HOT_KEY_BOOKINGS, 2, 3),
    ],
    ids=["quiet", "busy", "both"],
)
def test_only_hot_keys_are_shuffled_twice(
    spark, small_dir, tmp_path, capsys, rows, scans, shuffles
):
    warehouse_dir = write_warehouse(tmp_path, small_dir, transactions=rows)
    feature_plans.monthly_features(spark, warehouse_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)


def test_key_exceeding_task_size_is_hot_regardless_of_group_count(spark, monkeypatch):
    monkeypatch.setattr(features, "TRANSACTIONS_PER_TASK", 20)
    df = transactions(
        spark, LOW_VOLUME_BOOKINGS + [make_booking(0, mcc=mcc) for mcc in range(50)]
    )
    is_hot_key, *counts = features._plan_preaggregation(df, USER_KEYS)
    assert_same_rows(df.filter(is_hot_key).select("user_id").distinct(), [(0,)])
    assert counts == [50, 50 + len(LOW_VOLUME_BOOKINGS)]
