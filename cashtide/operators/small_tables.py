"""Helpers that centralize all collects and broadcasts and enforce row limits on them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtide.execution import checkpoint
from cashtide.operators.rows import union_all

MAX_COLLECT_ROWS = 200_000


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{description}: expected at most {max_rows} rows")
    return rows


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a local relation from rows and a DDL schema, so the optimizer knows its size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_COLLECT_ROWS,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a narrow lookup table with unique join keys.

    The lookup is evaluated eagerly and broadcast to avoid shuffling ``rows``. If it exceeds
    ``max_broadcast_rows``, it is checkpointed and split into buckets by key hash, and ``rows`` is
    scanned once per bucket. When the key is a file path, files outside the bucket are pruned.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    lookup_head = lookup.limit(max_broadcast_rows + 1).toArrow()
    if lookup_head.num_rows <= max_broadcast_rows:
        local_lookup = rows.sparkSession.createDataFrame(lookup_head, lookup.schema)
        return rows.join(F.broadcast(local_lookup), list(keys), how)
    lookup = checkpoint(lookup)

    def join_bucket(bucket: int, num_buckets: int) -> DataFrame:
        in_bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)) == bucket
        if lookup.where(in_bucket).count() <= max_broadcast_rows:
            return rows.where(in_bucket).join(
                F.broadcast(lookup.where(in_bucket)), list(keys), how
            )
        return union_all(
            join_bucket(bucket + offset, 2 * num_buckets) for offset in (0, num_buckets)
        )

    return join_bucket(0, 1)
