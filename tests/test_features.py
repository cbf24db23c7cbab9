"""Test how category features handle nulls, zeros and unknown codes."""

from __future__ import annotations

import pytest

from cashtide.operators import category_mix, features
from cashtide.operators.features import Vocabulary
from cashtide.operators.inputs import MissingFeaturesError, select_inputs
from tests.support import DIRECTIONS, assert_same_rows, make_booking, day, transactions

VOCABULARY = Vocabulary(("wag", "pos", "dbt"), (1, 2))

# (transaction type, merchant category, amount) rows, keyed by user ID.
ROWS = {
    1: [("wag", None, 100), ("pos", 1, 30), ("pos", 2, 10), ("dbt", None, 60)],
    2: [("zzz", 9, 25), ("pos", 1, 75)],
    3: [("pos", 1, 4), ("pos", 1, -4)],
    4: [("pos", 1, None)],
    5: [(None, 1, 50), ("pos", 2, 50)],
    6: [(None, None, 5)],
    None: [("pos", 1, 5)],
}


@pytest.fixture(scope="module")
def table(spark):
    return transactions(
        spark,
        [
            make_booking(user_id, None, *row)
            for user_id, rows in ROWS.items()
            for row in rows
        ],
    )


@pytest.fixture(scope="module")
def wide(table):
    return {
        row.user_id: row
        for row in features.build_user_features(table, VOCABULARY).collect()
    }


@pytest.mark.parametrize(
    ("user", "counts", "shares", "seen"),
    [
        (1, [1, 2, 1, 1, 1, 2], [0.5, 0.2, 0.3, 0.15, 0.05, 0.8], (3, 3)),
        (2, [0, 1, 0, 1, 0, 0], [0, 0.75, 0, 0.75, 0, 0], (2, 2)),
        (3, [0, 2, 0, 2, 0, 0], [0, None, 0, None, 0, 0], (1, 1)),
        (4, [0, 1, 0, 1, 0, 0], [0, None, 0, None, 0, 0], (1, 1)),
        (5, [0, 1, 0, 1, 1, 0], [0, 1, 0, 0.5, 0.5, 0], (1, 2)),
        (6, [0, 0, 0, 0, 0, 1], [0, 0, 0, 0, 0, 1], (0, 1)),
    ],
    ids=[
        "plain",
        "unknown codes",
        "zero volume",
        "null amount",
        "null type",
        "only nulls",
    ],
)
def test_counts_shares_and_diversity(wide, user, counts, shares, seen):
    row = wide[user]
    assert [row[f"{prefix}_count"] for prefix in VOCABULARY.stems] == counts
    assert [row[f"{prefix}_share"] for prefix in VOCABULARY.stems] == shares
    assert (row.num_ttypes_seen, row.num_mcc_groups_seen) == seen


def test_excludes_rows_with_null_user_id(wide):
    assert sorted(wide) == [1, 2, 3, 4, 5, 6]


def test_long_format_includes_known_and_observed_codes(table):
    mix_df = category_mix.type_mix(table, ["pos", "wag"]).filter("user_id IN (2, 6)")
    assert_same_rows(
        mix_df,
        [
            (2, "pos", 1, 0.75, 2),
            (2, "wag", 0, 0.0, 2),
            (2, "zzz", 1, 0.25, 2),
            (6, "pos", 0, 0.0, 0),
            (6, "wag", 0, 0.0, 0),
        ],
    )


def test_codes_are_case_sensitive_and_allow_special_characters(spark):
    codes = ("pos", "POS", "a.b", "`")
    rows = [
        make_booking(code=code)
        for count, code in enumerate(codes, start=1)
        for _ in range(count)
    ]
    training_df = features.training_table(
        transactions(spark, rows), Vocabulary(codes, ()), DIRECTIONS
    )
    inputs_df = select_inputs(training_df, [f"ttype_{code}_count" for code in codes])
    assert_same_rows(inputs_df, [(1.0, 2.0, 3.0, 4.0)])


def test_select_inputs_reports_missing_features(table):
    with pytest.raises(MissingFeaturesError, match="mcc_7_count, ttype_x_share"):
        select_inputs(table, ["mcc_group", "ttype_x_share", "mcc_7_count"])


def test_scoring_history_ends_before_the_scored_month(spark):
    rows = [
        *(
            make_booking(1, f"2016-0{month}", "wag", amount=month)
            for month in range(1, 9)
        ),
        make_booking(2, "2016-07-31"),
        make_booking(2, None),
        make_booking(3, "2016-06-30"),
    ]
    history_df = transactions(spark, rows)
    scoring_df = features.build_scoring_table(
        history_df, day("2016-07"), VOCABULARY, DIRECTIONS
    )
    assert_same_rows(
        scoring_df.select(
            "user_id", "mcc_nan_count", "prev_monthly_in_flow_avg", "is_new_customer"
        ),
        [(1, 1, 3.5, False), (2, 1, None, True)],
    )


def test_features_are_independent_of_row_order_and_partitioning(small):
    vocabulary = small.dictionaries.vocabulary
    assert_same_rows(
        features.build_monthly_features(small.transactions.repartition(5), vocabulary),
        features.build_monthly_features(small.transactions, vocabulary),
    )
