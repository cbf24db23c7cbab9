"""Test distributed ranks and quantiles against NumPy."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from cashtide.operators.histograms import RELATIVE_BIN_WIDTH, binned_quantiles
from cashtide.operators.small_tables import create_local_relation

RNG = np.random.default_rng(3)
GROUPS = {
    "spread": RNG.lognormal(size=2001),
    "a third tied": np.concatenate([np.zeros(700), RNG.normal(size=1400)]),
    "far from zero": 1e9 + RNG.integers(0, 50, size=500) / 4,
    "few": np.array([1.0, 2.0, 3.0, 10.0]),
    "constant": np.full(7, 0.1),
}


@pytest.fixture
def values(spark, many_partitions):
    rows = [
        (name, value)
        for name, group in GROUPS.items()
        for value in (*group.tolist(), None)
    ]
    return create_local_relation(spark, rows, "name string, x double").repartition(3)


def test_binned_quantiles_are_within_tolerance_and_independent_of_partitioning(values):
    levels = {"least": 0.0, "lo": 0.05, "median": 0.5, "hi": 0.95, "most": 1.0}
    actual = sorted(binned_quantiles(values, ["name"], "x", levels).collect())
    assert actual == sorted(
        binned_quantiles(values.coalesce(1), ["name"], "x", levels).collect()
    )
    assert [row.name for row in actual] == sorted(GROUPS)
    for name, n, *quantiles in actual:
        expected = np.quantile(
            GROUPS[name], list(levels.values()), method="inverted_cdf"
        )
        assert n == len(GROUPS[name])
        assert quantiles == pytest.approx(
            expected, rel=RELATIVE_BIN_WIDTH if n > 10 else 1e-12
        )


def test_binned_quantiles_sort_only_bins(values, capsys):
    binned_quantiles(values, ["name"], "x", {"median": 0.5}).explain()
    plan = capsys.readouterr().out
    assert (
        "ObjectHash" not in plan and "Sort" not in plan.rpartition("partial_count")[2]
    )
