"""Test bin edges and tie-breaking in exact data profiles."""

from __future__ import annotations

import pytest

from cashtide.operators import profiling
from cashtide.schema import AMOUNT_COLUMN
from tests.support import assert_same_rows, make_booking, transactions

MAX_AMOUNT = "9999999999999999.99"


@pytest.mark.parametrize(
    ("amounts", "bins"),
    [
        (
            ["0", "0.09", "0.10", "0.30", None],
            [(0, 0.0, 0.1, 2), (1, 0.1, 0.2, 1), (2, 0.2, 0.3, 1)],
        ),
        (["-3", "0"], [(0, -3.0, -2.0, 1), (1, -2.0, -1.0, 0), (2, -1.0, 0.0, 1)]),
        (["5", "5"], [(0, 5.0, 5.0, 2)]),
        ([None], []),
        (
            [
                f"-{MAX_AMOUNT}",
                "3333333333333333.32",
                "3333333333333333.33",
                MAX_AMOUNT,
            ],
            [
                (0, -1e16, -1e16 / 3, 1),
                (1, -1e16 / 3, 1e16 / 3, 1),
                (2, 1e16 / 3, 1e16, 2),
            ],
        ),
    ],
    ids=[
        "on a border",
        "empty bin",
        "constant",
        "no values",
        "a cent from a huge border",
    ],
)
def test_histogram(spark, amounts, bins):
    df = transactions(spark, [make_booking(amount=amount) for amount in amounts])
    assert_same_rows(profiling.histogram(df, AMOUNT_COLUMN, 3), bins)


def test_frequent_values_breaks_ties_lexicographically(spark):
    df = transactions(spark, [make_booking(user_id) for user_id in (7, 7, 9, 10, None)])
    assert_same_rows(
        profiling.frequent_values(df, ["user_id"], top=2),
        [("user_id", 1, "7", 2, 0.4), ("user_id", 2, "10", 1, 0.2)],
    )
