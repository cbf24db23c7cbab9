"""Benchmark contamination detection, using spaced seeds to tolerate word substitutions.

A seed hashes the words at a mask's match positions and skips its gaps (Ma, Tromp and Li,
"PatternHunter", 2002). The masks are lossless: wherever the allowed substitutions fall in a
window, at least one mask placement avoids them all. Training documents and benchmark items are
joined on seed, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtide.llm.documents import (
    document_key,
    or_empty,
    unpack_row,
    text_or_empty,
    join_doc_attributes,
)

# The benchmark seeds are broadcast as a Bloom filter of at most 2**20 longs, regardless of their
# count. A saturated filter only increases the number of false positives that reach the join.
FILTER_BITS = 20


def _hashed_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SeedRule:
    """Overlap criteria and the spaced seed masks used for matching; ``#`` marks a hashed position.

    A document overlaps a benchmark item if they share ``window`` consecutive words with at most
    ``substitutions`` mismatches. Items shorter than the window must match exactly and in full.
    Items with fewer than ``min_words`` words are ignored as too generic.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.min_words <= self.window:
            raise ValueError(
                "min_words must lie between the shortest mask and the window"
            )
        placements = [
            {offset + position for position in _hashed_positions(mask)}
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"no mask survives substitutions at {mismatch_positions}"
                )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: SeedRule = SeedRule(),
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Return one row per verified match between a document and a benchmark window.

    The output columns are ``doc``, ``first_word``, ``n_words``, ``substitutions`` and ``item_id``.
    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are case-insensitive runs of
    letters and digits, so punctuation and whitespace differences are ignored. A window shared by
    several items is attributed to the smallest id. The documents are scanned once, and only the
    context around each seed hit is shuffled.
    """
    windows = _benchmark_windows(benchmark, rule)
    bloom_filter = windows.groupBy(_filter_cell(filter_bits)).agg(
        F.bit_or(_filter_mask()).alias("set")
    )
    max_seed_offset = rule.window - min(map(len, rule.masks))
    context_start = F.greatest(F.col("position") - max_seed_offset, F.lit(0))
    hits = (
        _explode_seeds(docs.select(document_key(), _hashed_words()), rule)
        .withColumn("cell", _filter_cell(filter_bits))
        .join(F.broadcast(bloom_filter), "cell")
        .filter(F.col("set").bitwiseAND(_filter_mask()) == _filter_mask())
        .select(
            "doc",
            "seed",
            F.col("position").alias("hit"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, rule.window + max_seed_offset).alias(
                "context"
            ),
        )
    )
    # Both join sides are plain shuffles, so AQE can split partitions skewed by common passages.
    aligned = hits.join(windows.hint("merge"), "seed").withColumns(
        {"first_word": F.col("hit") - F.col("position"), "n_words": F.size("words")}
    )
    offset = F.col("first_word") - F.col("context_start")
    mismatches = sum(
        F.when(F.get("words", i) != F.get("context", offset + i), 1).otherwise(0)
        for i in range(rule.window)
    )
    max_mismatches = F.when(
        F.col("n_words") == rule.window, rule.substitutions
    ).otherwise(0)
    return (
        aligned.filter((offset >= 0) & (offset + F.col("n_words") <= F.size("context")))
        .filter(mismatches <= max_mismatches)
        .select(
            "doc", "first_word", "n_words", mismatches.alias("substitutions"), "item_id"
        )
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_overlap_words`` and sorted ``item_ids`` columns to the documents.

    Null and empty texts are never flagged, and an empty benchmark flags no documents.
    """
    word_positions = F.sequence(
        "first_word", F.col("first_word") + F.col("n_words") - 1
    )
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .select("doc", "item_id", F.explode(word_positions).alias("word_no"))
        .groupBy("doc")
        .agg(
            F.size(F.collect_set("word_no")).alias("n"),
            F.collect_set("item_id").alias("items"),
        )
    )
    return unpack_row(
        join_doc_attributes(docs, overlap_stats),
        contaminated=F.col("n").isNotNull(),
        n_overlap_words=F.zeroifnull("n").cast("long"),
        item_ids=F.sort_array(or_empty("items")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, leaving the rest unchanged."""
    contaminated = find_overlaps(docs, benchmark, rule).select("doc").distinct()
    return unpack_row(join_doc_attributes(docs, contaminated, "left_anti"))


def _hashed_words() -> Column:
    hashes = F.transform(
        F.split(F.upper(text_or_empty()), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w)
    )
    return F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("words")


def _explode_seeds(df: DataFrame, rule: SeedRule) -> DataFrame:
    """Explode ``words`` into one ``seed`` row per ``position`` and mask that fits there."""
    position = F.col("position")
    seeds = (
        F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(
                F.lit(mask_idx),
                *(F.get("words", position + i) for i in _hashed_positions(mask)),
            ),
        )
        for mask_idx, mask in enumerate(rule.masks)
    )
    return (
        df.select("*", F.posexplode_outer("words").alias("position", "word"))
        .select(
            *df.columns,
            "position",
            F.stack(F.lit(len(rule.masks)), *seeds).alias("seed"),
        )
        .filter(F.col("seed").isNotNull())
    )


def _benchmark_windows(benchmark: DataFrame, rule: SeedRule) -> DataFrame:
    """Generate the seeds for each distinct sliding window of words in the benchmark."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - rule.window + 1, F.lit(1))
    )
    windows = (
        benchmark.select("item_id", _hashed_words())
        .filter(F.size("words") >= rule.min_words)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), rule.window).alias("words"))
        .agg(F.min("item_id").alias("item_id"))
    )
    return _explode_seeds(windows, rule)


def _filter_cell(bits: int) -> Column:
    return F.shiftrightunsigned("seed", 64 - bits).alias("cell")


def _filter_mask() -> Column:
    return F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
