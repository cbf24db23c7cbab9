"""Helpers to union DataFrames and deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position. All must have the same columns in the same order."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, breaking ties arbitrarily.

    Spark also applies the one-row-per-key limit before the shuffle, dropping duplicates map-side.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_recency", F.row_number().over(latest_first))
    return ranked.filter("_recency = 1").drop("_recency")
