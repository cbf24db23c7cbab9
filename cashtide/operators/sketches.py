"""Single-pass, sketch-based profiling for datasets where exact profiling is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cashtide.functions.salting import task_salt
from cashtide.functions.sql_text import named_struct, string_literal
from cashtide.functions.statistics import QUARTILES
from cashtide.operators.flows import filter_rows_with_user_month
from cashtide.operators.rows import union_all

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_LG_K = 14

# Customers are counted in disjoint shards of 2**12 hashes each; overall standard error is 0.55%.
USER_SHARDS = 8
USER_SKETCH_LG_K = 12

# A KLL quantile sketch of this size has a rank error below 0.2%.
QUANTILE_SKETCH_SIZE = 2_000


def approx_profile_columns(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Profile each column: exact null count, distinct estimate, and quartiles for ``measures``."""
    partial_aggs = ["count(*) AS n"]
    profile_exprs = []
    aliases = {name: f"c{position}" for position, name in enumerate(df.columns)}
    for name, alias in aliases.items():
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        partial_aggs += [
            f"count({alias}) AS {alias}_n",
            f"hll_sketch_agg(nvl2({alias}, xxhash64({alias}), NULL), {DISTINCT_SKETCH_LG_K}) AS {alias}_hll",
        ]
        quartiles = dict.fromkeys(QUARTILES, "double(NULL)")
        if name in measures:
            partial_aggs.append(
                f"kll_sketch_agg_double(double({alias}), {QUANTILE_SKETCH_SIZE}) {alias}_kll"
            )
            for quartile, level in QUARTILES.items():
                quantile_expr = f"kll_sketch_get_quantile_double(kll_merge_agg_double({alias}_kll), {level})"
                quartiles[quartile] = f"if(sum({alias}_n) > 0, {quantile_expr}, NULL)"
        fields = {
            "column_name": string_literal(name),
            "non_null": f"coalesce(sum({alias}_n), 0)",
            "missing": f"coalesce(sum(n - {alias}_n), 0)",
            "distinct_estimate": f"hll_sketch_estimate(hll_union_agg({alias}_hll))",
            **quartiles,
        }
        profile_exprs.append(named_struct(fields))
    return (
        _group_for_partial_merge(df.toDF(*aliases.values()))
        .agg(*map(F.expr, partial_aggs))
        .selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
        .select(F.inline_outer("profiles"))
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return values occurring in at least ``share`` of the rows, as strings with estimated counts.

    There are no false negatives, and no value below ``share / 2`` is returned: a frequent-items
    sketch with ``m`` counters has an error of at most ``3.5 / m`` of the row count, which here is
    less than ``share / 4``.
    """
    num_counters = math.ceil(16 / share)
    num_candidates = math.ceil(2 / share) + 1

    def find_frequent_values(name: str) -> DataFrame:
        partial_sketches = _group_for_partial_merge(
            df.select(F.col(name).alias("value"))
        ).agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        )
        return (
            partial_sketches.groupBy(F.lit(name).alias("column_name"))
            .agg(
                F.sum("n").alias("n"),
                F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS all"),
            )
            .selectExpr(
                "column_name",
                "n",
                f"inline(approx_top_k_estimate(all, {num_candidates}))",
            )
            .filter(F.isnotnull("item") & (F.col("count") >= 0.75 * share * F.col("n")))
            .selectExpr(
                "column_name", "string(item) AS value", "count AS count_estimate"
            )
        )

    return union_all(map(find_frequent_values, columns))


def approx_active_users(transactions: DataFrame) -> DataFrame:
    """Return each month's row count and estimated active and cumulative customer counts.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect estimates.
    Shards are stored as columns, so each scan task holds one aggregation key per month. Partial
    sketches are merged in salted groups before the final merge.
    """
    shard_names = [f"shard_{shard}" for shard in range(USER_SHARDS)]
    shard_user_ids = (
        F.when(F.col("shard") == shard, F.col("user_id"))
        for shard in range(USER_SHARDS)
    )
    sketch_aggs = (
        F.theta_sketch_agg(x, USER_SKETCH_LG_K).alias(name)
        for x, name in zip(shard_user_ids, shard_names)
    )
    merged_sketches = F.array(
        *(F.theta_union_agg(name, USER_SKETCH_LG_K) for name in shard_names)
    )
    cumulative_window = Window.partitionBy("shard").orderBy("month_year")
    return (
        filter_rows_with_user_month(transactions)
        .withColumn("shard", F.pmod(F.xxhash64("user_id"), USER_SHARDS))
        .groupBy("month_year", task_salt())
        .agg(F.count("*").alias("n"), *sketch_aggs)
        .groupBy("month_year")
        .agg(F.sum("n").alias("n"), merged_sketches.alias("sketches"))
        .select("month_year", "n", F.posexplode("sketches").alias("shard", "active"))
        .withColumn(
            "known",
            F.theta_union_agg("active", USER_SKETCH_LG_K).over(cumulative_window),
        )
        .groupBy("month_year")
        .agg(
            F.max("n").alias("row_count"),
            F.sum(F.theta_sketch_estimate("active")).alias("active_users"),
            F.sum(F.theta_sketch_estimate("known")).alias("known_users"),
        )
    )


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group by task salt to partially merge per-task sketches before the final single-task merge."""
    return df.groupBy(task_salt())
