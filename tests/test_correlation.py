"""Test pairwise-complete correlations against pandas, and order-dependent feature pruning."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cashtide.operators import correlation
from cashtide.operators.correlation import AbsoluteCorrelations, redundant_columns
from cashtide.operators.moments import PairwiseMoments
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    base = rng.normal(size=300)
    null_mask = rng.random(300) < 0.3
    return pd.DataFrame(
        {
            "base": base,
            "copy": 3 - 2 * base,
            "offset": 1e6 + base + rng.normal(size=300),
            "holes": np.where(null_mask, np.nan, rng.normal(size=300)),
            "huge in holes": np.where(null_mask, 1e16, base),
            "constant outside holes": np.where(null_mask, base, 0.1),
            "constant": 0.1,
            "empty": np.nan,
        }
    )


@pytest.fixture(scope="module")
def table(spark, frame):
    return spark.createDataFrame(frame).replace(float("nan"), None).repartition(4)


def test_correlation_matrix_matches_pandas(table, frame):
    def compute_expected_row(later: str, earlier: str) -> tuple:
        complete = frame[[later, earlier]].dropna()
        has_variance = complete.nunique().min() > 1
        return (
            later,
            earlier,
            len(complete),
            complete[later].corr(complete[earlier]) if has_variance else None,
        )

    assert_same_rows(
        correlation.correlation_matrix(table, table.columns),
        [
            compute_expected_row(later, earlier)
            for earlier, later in combinations(frame.columns, 2)
        ],
    )


def test_correlated_groups_list_earlier_correlated_columns(table):
    assert_same_rows(
        correlation.correlated_groups(table, table.columns), [("copy", ["base"])]
    )


def test_target_correlation_tie_selects_earlier_column(table):
    scores = correlation.target_correlation(table, table.columns, "offset")
    assert [row.column_name for row in scores.collect() if row.is_best] == ["base"]


@settings(deadline=None, database=None)
@given(
    arrays(float, (12, 3), elements=st.sampled_from([np.nan, 0.0, 0.1, -7.5, 1e6])),
    st.integers(0, 12),
)
def test_moments_are_independent_of_batching(rows, split_index):
    moments = PairwiseMoments(3)
    moments.add(rows[:split_index])
    moments.add(rows[split_index:])
    for i, j in combinations(range(3), 2):
        x, y = rows[~np.isnan(rows[:, [i, j]]).any(axis=1)][:, [i, j]].T
        assert moments.n[i, j] == len(x)
        if len(x):
            products = (x - x.mean()) @ (y - y.mean())
            assert moments.products[i, j] == pytest.approx(products, abs=1e-2)
            assert (moments.squares[i, j] == 0) == (len(set(x)) == 1)


@pytest.mark.parametrize(
    ("duplicates", "scores", "protect", "dropped"),
    [
        (["AB", "BC"], [0.5, 0.6, 0.7], "", {"A": "B", "B": "C"}),
        (["AB", "BC"], [0.7, 0.6, 0.5], "", {"B": "A"}),
        (["AB"], [0.5 + 1e-13, 0.5, 0.1], "", {"A": "B"}),
        (["AB"], [0.0, None, 0.1], "", {"B": "A"}),
        (["AB", "AC"], [0.6, 0.7, 0.5], "A", {"C": "A"}),
        ([], [0.95, 0.1, 0.1], "", {"A": "T"}),
    ],
    ids=[
        "a winner loses later",
        "a dropped column beats nobody",
        "a tie keeps the later column",
        "an undefined score ranks last",
        "a protected loser stays in play",
        "the target evicts its duplicates",
    ],
)
def test_prunes_redundant_columns(duplicates, scores, protect, dropped):
    correlations = dict.fromkeys(map(frozenset, duplicates), 0.95)
    for name, score in zip("ABC", scores, strict=True):
        if score is not None:
            correlations[frozenset((name, "T"))] = score
    assert (
        redundant_columns(
            AbsoluteCorrelations("ABCT", correlations), "T", protect=protect
        )
        == dropped
    )
