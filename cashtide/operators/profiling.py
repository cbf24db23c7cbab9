"""Exact column profiling for any table.

Each column is aggregated in a separate scan. With columnar files this reads no more data than a
single full scan, and values keep their types instead of being unpivoted to strings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtide.operators import ranks
from cashtide.operators.rows import union_all
from cashtide.operators.small_tables import create_local_relation

_PROFILE_COUNT_COLUMNS = (
    "column_name",
    "data_type",
    "non_null",
    "missing",
    "distinct_values",
    "zeros",
)
_PROFILE_STAT_COLUMNS = ("min_value", "max_value", "mean", "std", "p25", "p50", "p75")


def profile_columns(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, distinct count and, for dates, its range.

    Numeric columns in ``measures`` also get a zero count, min, max, mean, standard deviation and quartiles.
    """

    def profile_column(name: str, data_type: str) -> DataFrame:
        date_sql = "value" if data_type == "date" else "CAST(NULL AS DATE)"
        value_counts = df.groupBy(F.col(name).alias("value")).agg(
            F.count("*").alias("n")
        )
        return value_counts.selectExpr(
            "coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS non_null",
            "coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS missing",
            "count(value) AS distinct_values",
            f"min({date_sql}) AS first_date",
            f"max({date_sql}) AS last_date",
        ).withColumns({"column_name": F.lit(name), "data_type": F.lit(data_type)})

    unpivoted = df.unpivot([], list(measures), "column_name", "value")
    extra_aggs = F.expr("count(*) AS distinct_values"), F.expr(
        "sum(if(value = 0, n, 0)) AS zeros"
    )
    measure_types = [
        (name, data_type) for name, data_type in df.dtypes if name in measures
    ]
    profile = (
        create_local_relation(
            df.sparkSession, measure_types, "column_name string, data_type string"
        )
        .join(
            ranks.describe(unpivoted, ["column_name"], "value", *extra_aggs),
            "column_name",
            "left",
        )
        .withColumnRenamed("n", "non_null")
        .fillna(0, ["non_null", "distinct_values", "zeros"])
        .withColumn("missing", df.agg(F.count("*")).scalar() - F.col("non_null"))
        .withColumns(
            dict.fromkeys(("first_date", "last_date"), F.lit(None).cast("date"))
        )
    )
    for name, data_type in df.drop(*measures).dtypes:
        profile = profile.unionByName(
            profile_column(name, data_type), allowMissingColumns=True
        )
    return profile.select(
        *_PROFILE_COUNT_COLUMNS, *_PROFILE_STAT_COLUMNS, "first_date", "last_date"
    )


def frequent_values(df: DataFrame, columns: Sequence[str], top: int) -> DataFrame:
    """Return each column's ``top`` most frequent non-null values as strings, breaking ties lexicographically."""
    order = [F.desc("row_count"), "value"]

    def get_top_values(name: str) -> DataFrame:
        counts = ranks.value_counts(df, [], name).select(
            F.lit(name).alias("column_name"),
            F.col("value").cast("string"),
            F.col("n").alias("row_count"),
        )
        return counts.orderBy(*order).limit(top)

    return union_all(map(get_top_values, columns)).select(
        "column_name",
        F.row_number()
        .over(Window.partitionBy("column_name").orderBy(*order))
        .alias("position"),
        "value",
        "row_count",
        (F.col("row_count") / df.count()).alias("share"),
    )


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count rows in equal-width bins between the min and max of a decimal or integer column.

    Binning uses exact arithmetic, the maximum falls in the last bin, and empty bins are
    included. A constant column has one bin, and an empty or all-null column has none.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    edges = []
    if low is not None:
        num_bins = 1 if low == high else num_bins
        edges = [
            Fraction(low) + Fraction(high - low) * index / num_bins
            for index in range(num_bins + 1)
        ]
    all_bins = create_local_relation(
        df.sparkSession,
        [(index, *map(float, bounds)) for index, bounds in enumerate(pairwise(edges))],
        "bin int, lower_edge double, upper_edge double",
    )
    scale = getattr(df.schema[column].dataType, "scale", 0)
    lower_bounds = [
        Decimal(math.ceil(edge * 10**scale)).scaleb(-scale) for edge in edges[:-1]
    ]
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(F.expr(_bin_index_sql(column, lower_bounds)).alias("bin"))
        .agg(F.count("*").alias("row_count"))
    )
    return all_bins.join(counts, "bin", "left").fillna({"row_count": 0})


def _bin_index_sql(
    column: str, lower_bounds: Sequence[Decimal], offset: int = 0
) -> str:
    """Return SQL that finds a value's bin by binary search on the lower bounds, avoiding per-row division."""
    middle = len(lower_bounds) // 2
    if not middle:
        return str(offset)
    left_sql = _bin_index_sql(column, lower_bounds[:middle], offset)
    right_sql = _bin_index_sql(column, lower_bounds[middle:], offset + middle)
    return f"if({column} < {lower_bounds[middle]:f}BD, {left_sql}, {right_sql})"
