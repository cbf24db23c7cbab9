"""Fixed-size Bloom filter for pruning the large side of a join before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is broadcast as at most 2**20 longs, regardless of the key count. More keys only
# increase the number of false positives that reach the join.
FILTER_BITS = 20


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, join_key: str, bits: int = FILTER_BITS
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``."""
    key_hash = f"xxhash64({join_key})"
    block_index = F.expr(f"shiftrightunsigned({key_hash}, {64 - bits})")
    bitmask = F.expr(
        f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63))"
    )
    bloom_filter = keys_df.groupBy(block_index.alias("filter_cell")).agg(
        F.bit_or(bitmask).alias("filter_marks")
    )
    might_contain = (block_index == F.col("filter_cell")) & (
        F.col("filter_marks").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain).drop(*bloom_filter.columns)
