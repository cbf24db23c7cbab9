"""Wide category features: transaction count and volume share per category code.

Features are built in three steps. Transactions are first pre-aggregated in long format, which
handles arbitrarily skewed accounts. The aggregates are then repartitioned by customer. Only then
are they pivoted, so wide rows are never shuffled, and downstream windows or joins by customer need
no extra shuffle. The number of pivot tasks scales with the transaction count, which bounds memory
per task. Pre-aggregation scales the same way once the input is too large for the session's shuffle
partitions or for the scan tasks.

``build_monthly_features`` pre-aggregates only the customers whose row count this reduces enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtide.execution import (
    RowCounts,
    count_by_partition,
    max_partition_rows,
    spread,
    estimate_post_shuffle_tasks,
)
from cashtide.functions.money import money_sum
from cashtide.functions.months import before_month, in_month
from cashtide.functions.salting import task_salt
from cashtide.functions.sql_text import int_array, string_array
from cashtide.operators import history
from cashtide.operators.flows import (
    Directions,
    flow_sum_exprs,
    compute_monthly_targets,
    filter_rows_with_user_month,
    filter_rows_with_user,
)
from cashtide.operators.small_tables import collect_bounded
from cashtide.schema import (
    AMOUNT_COLUMN,
    HISTORY_FEATURES,
    TOTAL_COLUMNS,
    USER_KEYS,
    USER_MONTH_KEYS,
)

# Label for the null merchant category in feature names.
MISSING_MCC = "nan"

CATEGORY_COLUMNS = ("transaction_type", "mcc_group")
DIVERSITY_FEATURES = ("num_ttypes_seen", "num_mcc_groups_seen")

# Target transactions per pivot task. Each transaction yields at most one wide row.
TRANSACTIONS_PER_TASK = 500_000

# Maximum transactions per aggregation task. In the worst case, each is a separate group in memory.
TRANSACTIONS_PER_SUM = 1_000_000

# Files are split by bytes, so row counts vary; a scan task may exceed that limit by this factor.
SCAN_TOLERANCE = 2

# Maximum transactions covered by one final aggregation task. It holds each group once, whereas a
# task that runs both the partial and final aggregation holds it twice.
TRANSACTIONS_PER_MERGE = 2_000_000

# Transactions per group above which pre-aggregation reduces shuffle volume: an aggregated row is
# shuffled twice and is 1.5 times as wide as a transaction.
TRANSACTIONS_PER_CELL = 3

# Number of customer ID hash buckets used for size estimates, regardless of the customer count.
CUSTOMER_BUCKETS = 1024


@dataclass(frozen=True)
class Vocabulary:
    """Codes that get feature columns. Other codes still count in denominators and ``num_*_seen``."""

    types: tuple[str, ...]
    mcc_groups: tuple[int, ...]

    @property
    def stems(self) -> list[str]:
        """Column name prefix for each code: types, MCC groups, then the null group."""
        groups = (*self.mcc_groups, MISSING_MCC)
        return [f"ttype_{code}" for code in self.types] + [
            f"mcc_{code}" for code in groups
        ]

    @property
    def category_features(self) -> list[str]:
        """All count, share and diversity columns, sorted by name."""
        per_code = [
            f"{prefix}_{measure}"
            for prefix in self.stems
            for measure in ("count", "share")
        ]
        return sorted([*per_code, *DIVERSITY_FEATURES])

    @property
    def model_inputs(self) -> list[str]:
        """All columns available as model inputs."""
        return [*self.category_features, *HISTORY_FEATURES]


def category_cells(
    rows: DataFrame, keys: Sequence[str], transaction_count: int | RowCounts = 0
) -> DataFrame:
    """Aggregate ``row_count`` and total amount per key, type and merchant category.

    These aggregates are sufficient to compute features and flow totals, and are additive across inputs.

    Spark runs the partial aggregation in the scan tasks, while the session config determines the
    number of final aggregation tasks. If ``transaction_count`` is too large for either stage, the
    rows are repartitioned first. Keys are salted to avoid skew from large accounts, so a group then
    has one output row per salt. Passing per-partition counts avoids an extra scan.
    """
    group_cols = [*keys, *CATEGORY_COLUMNS]
    agg_exprs = F.count("*").alias("row_count"), money_sum().alias(AMOUNT_COLUMN)
    counts = transaction_count if isinstance(transaction_count, RowCounts) else None
    total_rows = counts.total if counts else transaction_count
    num_tasks = total_rows / TRANSACTIONS_PER_SUM
    max_merge_rows = TRANSACTIONS_PER_MERGE * estimate_post_shuffle_tasks(
        rows.sparkSession
    )
    if total_rows <= max_merge_rows and _can_aggregate_without_repartition(
        rows, num_tasks, counts
    ):
        return rows.groupBy(*group_cols).agg(*agg_exprs)
    salted = spread(
        rows.select(*group_cols, AMOUNT_COLUMN, task_salt().alias("salt")),
        [*group_cols, "salt"],
        num_tasks,
    )
    return salted.groupBy(*group_cols, "salt").agg(*agg_exprs).drop("salt")


def _can_aggregate_without_repartition(
    rows: DataFrame, num_tasks: float, counts: RowCounts | None
) -> bool:
    """Return whether an input that needs ``num_tasks`` tasks can be aggregated without repartitioning.

    The total row count is not enough to decide: no setting splits a Parquet row group, which may
    hold over ten million rows, and the caller's DataFrame may be partitioned arbitrarily.
    """
    if num_tasks <= 1:
        return True
    if num_tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return False
    return max_partition_rows(rows, counts) <= SCAN_TOLERANCE * TRANSACTIONS_PER_SUM


def build_features_from_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    vocabulary: Vocabulary,
    directions: Directions | None = None,
    transaction_count: int = 0,
) -> DataFrame:
    """Pivot to one row per key with category features, both flow totals and ``row_count``.

    Columns the caller does not select are pruned. Without ``directions`` the totals are 0.
    ``transaction_count`` is an upper bound on the transactions behind the aggregates. It determines
    the number of tasks and can be omitted for a batch of bounded size.
    """
    agg_exprs = [
        "count(transaction_type) AS num_ttypes_seen",
        "count_if(NOT is_type) AS num_mcc_groups_seen",
        "sum(row_count) FILTER (WHERE is_type) AS row_count",
        f"double(sum({AMOUNT_COLUMN}) FILTER (WHERE transaction_type IS NOT NULL)) AS type_volume",
        f"double(sum({AMOUNT_COLUMN}) FILTER (WHERE NOT is_type)) AS mcc_volume",
        "map_from_entries(collect_list(struct(slot, struct(row_count, volume)))"
        " FILTER (WHERE slot > 0)) AS used",
    ]
    # Collect each key's codes into a single map, bounded by the vocabulary size, so the cost
    # per row is independent of the number of columns.
    feature_exprs = {name: name for name in DIVERSITY_FEATURES}
    for slot, prefix in enumerate(vocabulary.stems, start=1):
        denominator = "type_volume" if slot <= len(vocabulary.types) else "mcc_volume"
        feature_exprs[f"{prefix}_count"] = f"coalesce(used[{slot}].row_count, 0)"
        feature_exprs[f"{prefix}_share"] = (
            f"if(used[{slot}] IS NULL, 0D, try_divide(used[{slot}].volume, {denominator}))"
        )

    feature_names = vocabulary.category_features
    return (
        _aggregate_by_code(by_customer(aggregates, transaction_count), keys)
        .selectExpr(
            "*",
            f"{_vocabulary_index_sql(vocabulary)} AS slot",
            f"double({AMOUNT_COLUMN}) AS volume",
        )
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs), *flow_sum_exprs(directions or {}))
        .selectExpr(
            *keys,
            *(feature_exprs[name] for name in feature_names),
            *TOTAL_COLUMNS,
            "row_count",
        )
        .toDF(*keys, *feature_names, *TOTAL_COLUMNS, "row_count")
    )


def by_customer(rows: DataFrame, transaction_count: int) -> DataFrame:
    """Repartition by customer, scaling the number of partitions with ``transaction_count``."""
    return spread(rows, USER_KEYS, transaction_count / TRANSACTIONS_PER_TASK)


def _aggregate_by_code(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the aggregates to one row per key and type, and one per key and merchant category.

    Counting these rows gives exact distinct code counts without holding sets in memory.
    """
    return (
        aggregates.selectExpr("*", "explode(array(true, false)) AS is_type")
        .groupBy(
            *keys,
            "is_type",
            F.expr("if(is_type, transaction_type, NULL) AS transaction_type"),
            F.expr("if(is_type, NULL, mcc_group) AS mcc_group"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(AMOUNT_COLUMN).alias(AMOUNT_COLUMN),
        )
    )


def _vocabulary_index_sql(vocabulary: Vocabulary) -> str:
    """Return SQL for the 1-based index of a row's code in ``vocabulary.stems``; 0 or null if absent."""
    groups_sql = int_array(vocabulary.mcc_groups)
    return f"""
        CASE WHEN is_type THEN array_position({string_array(vocabulary.types)}, transaction_type)
             WHEN mcc_group IS NULL THEN {len(vocabulary.stems)}
             ELSE {len(vocabulary.types)} + nullif(array_position({groups_sql}, mcc_group), 0) END"""


def _plan_preaggregation(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[Column, int, int]:
    """Return a predicate for the rows to pre-aggregate, their count, and the total row count.

    A customer bucket is pre-aggregated if it has few distinct groups for its size, or if it exceeds
    the median bucket by one task's worth of rows, as with a very large account. This affects only
    the execution plan, not the result.
    """
    bucket = F.pmod(F.xxhash64(*USER_KEYS), F.lit(CUSTOMER_BUCKETS))
    group_count = F.approx_count_distinct(
        F.xxhash64(*keys, *CATEGORY_COLUMNS), rsd=0.15
    )
    bucket_stats = collect_bounded(
        rows.groupBy(bucket).agg(F.count("*"), group_count), "customer groups"
    )
    sizes = [size for _, size, _ in bucket_stats]
    skew_threshold = median(sizes or [0]) + TRANSACTIONS_PER_TASK
    preagg_sizes = {
        bucket_id: n
        for bucket_id, n, groups in bucket_stats
        if n > min(TRANSACTIONS_PER_CELL * groups, skew_threshold)
    }
    return (
        bucket.isin(*preagg_sizes) if preagg_sizes else F.lit(False),
        sum(preagg_sizes.values()),
        sum(sizes),
    )


def _build_category_features(
    rows: DataFrame, keys: Sequence[str], vocabulary: Vocabulary, row_count: int
) -> DataFrame:
    aggregates = category_cells(rows, keys, row_count)
    features = build_features_from_aggregates(
        aggregates, keys, vocabulary, transaction_count=row_count
    )
    return features.drop(*TOTAL_COLUMNS, "row_count")


def build_user_features(transactions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build category features per customer over the whole input, regardless of date.

    A share is 0 for a code that the customer never used, and otherwise null if the volume is 0.
    Rows with a null type are excluded from type features; null categories form their own group.
    """
    rows = filter_rows_with_user(transactions)
    return _build_category_features(rows, USER_KEYS, vocabulary, rows.count())


def build_monthly_features(
    transactions: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build category features per customer and active month.

    High-volume customers are pre-aggregated before repartitioning by customer. Pre-aggregation
    would barely reduce the remaining rows, so they skip it and are shuffled only once.
    """
    rows = filter_rows_with_user_month(transactions)
    needs_preagg, preagg_count, row_count = _plan_preaggregation(rows, USER_MONTH_KEYS)
    if preagg_count == row_count:
        return _build_category_features(rows, USER_MONTH_KEYS, vocabulary, row_count)
    direct_rows = rows.filter(~needs_preagg).withColumns(
        {"row_count": F.lit(1), AMOUNT_COLUMN: F.zeroifnull(AMOUNT_COLUMN)}
    )
    direct_features = build_features_from_aggregates(
        direct_rows, USER_MONTH_KEYS, vocabulary, transaction_count=row_count
    )
    preagg_features = _build_category_features(
        rows.filter(needs_preagg), USER_MONTH_KEYS, vocabulary, preagg_count
    )
    return direct_features.drop(*TOTAL_COLUMNS, "row_count").union(preagg_features)


def training_table(
    transactions: DataFrame,
    vocabulary: Vocabulary,
    directions: Directions,
    history_months: int | None = history.TRAILING_MONTHS,
) -> DataFrame:
    """Build category features, totals and history features per customer and active month.

    ``history_months=None`` averages all prior months, as scoring does.
    """
    counts = count_by_partition(transactions)
    aggregates = category_cells(
        filter_rows_with_user_month(transactions), USER_MONTH_KEYS, counts
    )
    monthly = build_features_from_aggregates(
        aggregates, USER_MONTH_KEYS, vocabulary, directions, counts.total
    )
    return history.trailing_flow_average(monthly.drop("row_count"), history_months)


def build_scoring_table(
    transactions: DataFrame, month: date, vocabulary: Vocabulary, directions: Directions
) -> DataFrame:
    """Build category features, totals and history features for each customer active in ``month``.

    History covers only prior months, so the month's totals never leak into the features.
    """
    current = filter_rows_with_user(
        transactions.filter(in_month("transaction_date", month))
    )
    prior = transactions.filter(before_month("transaction_date", month))
    row_count = current.count()
    aggregates = category_cells(current, USER_KEYS, row_count)
    features = build_features_from_aggregates(
        aggregates, USER_KEYS, vocabulary, directions, row_count
    )
    # Co-partition the history with the features so the join does not shuffle the wide rows.
    monthly = by_customer(compute_monthly_targets(prior, directions), row_count)
    return history.join_history_features(
        features.drop("row_count"), history.returning_user_lookup(monthly)
    )
