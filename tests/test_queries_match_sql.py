"""Test that queries with exact results match their reference SQL in values and types."""

from __future__ import annotations

import pytest

from cashtide.plans import (
    exploration,
    exploration_sql,
    features,
    files,
)
from tests.support import assert_matches_sql


def get_query_name(query) -> str:
    return query.__name__


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.union(df.limit(1)),
        lambda df: df.withColumn("inflow_rel_std", df.inflow_rel_std + 1e-6),
        lambda df: df.withColumn("active_months", df.active_months.cast("int")),
    ],
    ids=["extra row", "other value", "other type"],
)
def test_sql_comparison_detects_mismatch(spark, small_dir, change):
    modified_df = change(exploration.flow_volatility(spark, small_dir))
    with pytest.raises(AssertionError):
        assert_matches_sql(modified_df, small_dir, exploration_sql.FLOW_VOLATILITY)
