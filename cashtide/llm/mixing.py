"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
The van der Corput sequence, mapped through the cumulative weights, assigns each slot of the mix to
a source, and a source's n-th slot holds its n-th block. As a result, sources stay close to their
target proportions in any contiguous range of the mix, not just overall.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.llm.documents import document_key, keyed_texts, text_or_empty, split_words

# The sources table is sorted in a single task and broadcast, so its size must be bounded.
MAX_SOURCES = 1_000_000

_LOOKUP_CELLS = 4096


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. Sources are keyed by ``origin``, a non-null struct."""

    sizes: DataFrame
    """One row per input row: ``row_id``, ``doc``, ``origin`` and ``size`` in words."""
    sources: DataFrame
    """One row per ``origin``: ``source_size``, ``weight`` and ``target``."""
    pieces: DataFrame
    """One row per document segment in a block: ``slot``, ``offset`` within the slot, ``row_id``,
    ``doc``, ``origin``, ``epoch``, ``first_word`` and ``n_words``."""


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.5,
    max_repeats: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a sequence cycled over the sources
    in code-point order. A null source is treated as a separate source and sorts last. Sources
    without a positive weight are not sampled. Each source is capped at ``max_repeats`` times its
    size, and any shortfall is redistributed to the others by weight. A source's last block is
    truncated to meet its target to the nearest word. No document repeats until every document in
    its source has been sampled once. Duplicate rows are counted separately, and texts with no
    words are never sampled.
    """
    sizes = checkpoint(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            document_key(),
            _origin(),
            F.size(split_words(text_or_empty())).cast("long").alias("size"),
        )
    )
    totals = checkpoint(sizes.groupBy("origin").agg(F.sum("size").alias("source_size")))
    if totals.count() > MAX_SOURCES:
        raise ValueError(f"expected at most {MAX_SOURCES} sources")
    sources = checkpoint(_targets(_with_weights(totals, weights), budget, max_repeats))
    quotas = sources.select("origin", F.round("target").cast("long").alias("quota"))
    streams = _shuffled_streams(sizes, math.ceil(max_repeats), seed)
    blocks = _split_into_blocks(
        streams.join(F.broadcast(quotas), "origin"), block_words
    )
    slots = schedule_blocks(
        quotas.select("origin", F.ceil(F.col("quota") / block_words).alias("blocks"))
    )
    return MixPlan(
        sizes, sources, blocks.join(slots, ["origin", "block"]).drop("block")
    )


def sampled_word_counts(plan: MixPlan) -> DataFrame:
    """Return the number of words sampled from each input row as ``taken``.

    Output columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
    """
    sampled_counts = plan.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return (
        plan.sizes.join(sampled_counts, "row_id", "left")
        .join(F.broadcast(plan.sources), "origin")
        .select(
            F.col("doc.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "origin.source",
        )
    )


def mixed_texts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mixed corpus, one row per segment, to be read in ``slot``, ``offset`` order.

    Whole documents keep their original text; partial ones have their words joined with spaces.
    """
    fields = ["slot", "offset", "origin.source", "epoch", "first_word", "n_words"]
    segments = plan.pieces.groupBy("doc", "row_id").agg(
        F.collect_list(F.struct(*fields)).alias("own")
    )
    row_num = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    unique_texts = keyed_texts(docs).withColumn("copy", row_num).filter("copy = 1")
    segment_text = F.array_join(
        F.slice("words", F.col("first_word") + 1, F.col("n_words")), " "
    )
    text = F.when(F.col("n_words") == F.size("words"), F.col("text")).otherwise(
        segment_text
    )
    return (
        unique_texts.join(segments, "doc")
        .withColumn("words", split_words("text"))
        .select(F.col("doc.id").alias("doc_id"), "text", "words", F.inline("own"))
        .withColumn("text", text)
        .drop("words")
    )


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each of the ``blocks`` of every ``origin``, indexed by ``block``.

    The first 2**bits van der Corput points, scaled by 2**bits, are the integers in bit-reversed
    order. Each source is assigned an interval whose length is its block count, so it gets exactly
    that many slots. Points beyond the last interval are skipped.
    """
    total = sources.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    cell_width = max(1, total // _LOOKUP_CELLS)
    intervals = (
        sources.filter("blocks > 0")
        .withColumn("high", F.sum("blocks").over(Window.orderBy("origin")))
        .withColumn("low", F.col("high") - F.col("blocks"))
        .withColumn("cell", F.explode(_overlapping_cells("low", "high", cell_width)))
    )
    rank = _earlier_points_below("high", bits) - _earlier_points_below("low", bits)
    points = sources.sparkSession.range(total).toDF("point")
    return (
        points.withColumn("cell", F.expr(f"point div {cell_width}"))
        .join(F.broadcast(intervals), "cell")
        .filter("low <= point AND point < high")
        .select(
            "origin",
            _earlier_points_below(str(total), bits).alias("slot"),
            rank.alias("block"),
        )
    )


def _earlier_points_below(bound: str, bits: int) -> Column:
    """Count the points that precede ``point`` in the sequence and are less than ``bound``.

    For each set bit of the point, the earlier points that first differ at that bit form an
    arithmetic progression. Counting them ranks a source's slots without a sort or shuffle.
    """
    terms = (
        f"getbit(point, {bit}) * shiftright({bound} - point % {1 << bit} + {(2 << bit) - 1}, "
        f"{bit + 1})"
        for bit in range(bits)
    )
    return F.expr(" + ".join(terms))


def _overlapping_cells(start: str, end: str, width: int) -> Column:
    """Return the indices of the fixed-width cells that overlap the range ``[start, end)``."""
    return F.expr(f"sequence({start} div {width}, ({end} - 1) div {width})")


def _origin() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _with_weights(totals: DataFrame, weights: DataFrame | Sequence[float]) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_origin()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = totals.join(source_weights, "origin", "left")
    else:
        rank = (
            F.row_number().over(Window.orderBy(F.col("origin.source").asc_nulls_last()))
            - 1
        )
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        weighted = totals.withColumn("weight", F.get(weight_array, rank % len(weights)))
    return weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap (water-filling).

    Sources saturate in order of cap-to-weight ratio. Treating each prefix as saturated gives a
    candidate level (words per unit weight) for the rest; the true level is the largest candidate.
    """
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_repeats)
    ).otherwise(0.0)
    saturation_order = Window.orderBy(F.try_divide(cap, "weight"), "origin")
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()
    budget_words = F.sum("source_size").over(global_window) * budget
    remaining_words = budget_words - F.zeroifnull(F.sum(cap).over(preceding))
    remaining_weight = F.sum("weight").over(global_window) - F.zeroifnull(
        F.sum("weight").over(preceding)
    )
    allocation = F.col("weight") * F.zeroifnull(F.max("level").over(global_window))
    return (
        sources.withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn("target", F.least(cap, allocation))
        .drop("level")
    )


def _shuffled_streams(sizes: DataFrame, epochs: int, seed: int) -> DataFrame:
    """Return each row once per epoch, with its ``start`` word offset in its source's stream.

    Rows are bucketed into slices by the leading bits of their sort hash, so only slice subtotals
    are combined in a single task. The slice count affects load balancing but never the ordering.
    """
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = (
        sizes.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc"))
        .withColumn("slice", F.shiftright("draw", 63 - num_partitions.bit_length()))
    )
    keys = ["origin", "epoch", "slice"]

    def sum_preceding(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    slice_offset = sum_preceding(Window.partitionBy("origin").orderBy("epoch", "slice"))
    offset_in_slice = sum_preceding(
        Window.partitionBy(*keys).orderBy("draw", "doc", "row_id")
    )
    slices = hashed.groupBy(*keys).agg(F.sum("size").alias("size"))
    return (
        hashed.withColumn("start", offset_in_slice)
        .join(slices.select(*keys, slice_offset.alias("slice_start")), keys)
        .withColumn("start", F.col("slice_start") + F.col("start"))
    )


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    """Split documents into segments at block boundaries, truncating at the source's quota."""
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    return (
        streams.filter("start < quota")
        .withColumn("end", F.least(F.col("start") + F.col("size"), "quota"))
        .withColumn("block", F.explode(_overlapping_cells("start", "end", block_words)))
        .select(
            "origin",
            "block",
            "row_id",
            "doc",
            "epoch",
            (segment_start - block_start).cast("int").alias("offset"),
            (segment_start - F.col("start")).cast("int").alias("first_word"),
            (F.least("end", block_start + block_words) - segment_start)
            .cast("int")
            .alias("n_words"),
        )
    )
