"""Deduplicate substrings by compacting a word-level De Bruijn graph of the corpus.

Each window of ``k`` words is an edge from the node for its first ``k - 1`` words to the node for
its last ``k - 1``. A duplicated passage forms a chain of repeated edges. Joins compact each chain
that no occurrence enters or leaves partway into a single path. The path's occurrences are then
mapped back to their words, which are compared before anything is removed.

Most windows are unique and would only inflate the graph. A minimizer prefilter (Roberts et al.,
2004) drops most of them at a seventh of the cost and never drops a repeated window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.llm.batches import DOC, WordSpans, ngram_hashes, map_chunks
from cashtide.llm.documents import (
    keyed_texts,
    or_empty,
    unpack_row,
    join_doc_attributes,
    split_words,
)
from cashtide.llm.scratch import ScratchSpace

WINDOW_WORDS = 20

# A window's coordinate packs its offset into these low bits and its excerpt id into the high bits.
_OFFSET_BITS = 10
_EXCERPT_WINDOWS = (1 << _OFFSET_BITS) // 2


def repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Find duplicate spans of at least ``k`` words and the first occurrence of each.

    Returns the columns ``doc``, ``first_word``, ``n_words``, ``source_doc`` and ``source_word``.
    The spans contain exactly the windows that duplicate an earlier one; adjacent spans overlap.
    """
    if not 2 <= k <= _EXCERPT_WINDOWS:
        raise ValueError(f"k must lie between 2 and {_EXCERPT_WINDOWS}")
    texts = keyed_texts(docs)
    with ScratchSpace(docs.sparkSession, "substring-dedup") as scratch:
        with ScratchSpace(docs.sparkSession, "minimizers") as minimizer_scratch:
            excerpts = scratch.table(
                _extract_excerpts(
                    texts, _candidate_windows(texts, k, minimizer_scratch), k
                )
            )
        edges = _window_edges(excerpts, k)
        paths = scratch.table(compact(scratch.table(_repeated_edges(edges))))
        spans = scratch.table(
            _resolve_occurrence_spans(
                edges.join(paths, ["source", "target"]), excerpts, k
            )
        )
        position = F.struct("doc", "first_word")
        first_seen = scratch.table(
            spans.groupBy("digest").agg(F.min(position).alias("origin"))
        )
        duplicates = spans.join(first_seen, "digest").filter(position > F.col("origin"))
        source_exprs = "origin.doc AS source_doc", "origin.first_word AS source_word"
        return checkpoint(
            duplicates.selectExpr("doc", "first_word", "n_words", *source_exprs)
        )


def dedup_substrings(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages from the documents and add ``n_words`` and ``n_removed``.

    A word is removed if it lies in a ``k``-word window that also occurs earlier in the input, in
    the same document or an earlier one. The remaining words are joined with single spaces, and
    null text becomes an empty string. Duplicate rows count as one document and are not
    deduplicated against each other.
    """
    end = F.col("first_word") + F.col("n_words")
    spans_by_doc = (
        repeated_spans(docs, k)
        .groupBy("doc")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("first_word", end.alias("end")))
            ).alias("cuts")
        )
    )
    # Spans never share a window, so sorting by start also sorts by end. Keep the words between
    # the end of one span and the start of the next.
    gap_starts = F.array_prepend(or_empty("cuts.end"), 0)
    gap_ends = F.array_append(or_empty("cuts.first_word"), F.size("words"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda a, b: F.slice("words", a + 1, F.greatest(b - a, F.lit(0))),
    )
    rows = (
        join_doc_attributes(docs, spans_by_doc)
        .withColumn("words", or_empty(split_words("row.text")))
        .withColumn("kept", F.flatten(gaps))
    )
    return unpack_row(
        rows,
        text=F.array_join("kept", " "),
        n_words=F.size("words").cast("long"),
        n_removed=(F.size("words") - F.size("kept")).cast("long"),
    )


def compact(edges: DataFrame) -> DataFrame:
    """Return each maximal non-branching path as its first edge and its length in ``windows``.

    A path continues through a node if an incoming and an outgoing edge have exactly the same
    occurrences. Joining edges on that condition finds the path endpoints. A path's first
    occurrence is contiguous, so one window function pairs each start with its end, regardless of
    path length.
    """
    incoming = edges.selectExpr("target node", "arrivals visits", "anchor AS last")
    outgoing = edges.selectExpr(
        "source node", "departures visits", "anchor AS first", "target"
    )
    endpoints = (
        incoming.join(outgoing, ["node", "visits"], "full")
        .filter("first IS NULL OR last IS NULL")
        .withColumn("anchor", F.coalesce("first", "last"))
    )
    window_spec = Window.partitionBy(F.shiftright("anchor", _OFFSET_BITS)).orderBy(
        "anchor", "last"
    )
    return (
        endpoints.withColumn(
            "windows",
            (F.lead("anchor").over(window_spec) - F.col("anchor") + 1).cast("int"),
        )
        .filter("first IS NOT NULL")
        .selectExpr("node AS source", "target", "windows")
    )


def _window_starts(words: WordSpans, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and text index of each ``k``-word window within a text."""
    text_indices = words.owners()
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + k <= words.first[1:][text_indices]
    )
    return starts, text_indices[starts]


def _candidate_windows(texts: DataFrame, k: int, scratch: ScratchSpace) -> DataFrame:
    """Find runs of ``n`` windows from ``start`` whose minimizer (minimum n-gram hash) repeats."""
    ngram_size = max(1, 2 * k // 5)

    def compute_minimizers(chunk: pa.RecordBatch) -> tuple:
        words = WordSpans(chunk["text"])
        starts, text_indices = _window_starts(words, k)
        hashes = np.pad(ngram_hashes(words.hashes(), ngram_size), (0, k))
        hash_windows = np.lib.stride_tricks.sliding_window_view(
            hashes, k - ngram_size + 1
        )
        minimizer_indices = starts + hash_windows.argmin(axis=1)[starts]
        run_starts = np.flatnonzero(np.diff(minimizer_indices, prepend=-1))
        return (
            chunk["doc"].take(text_indices[run_starts]),
            hashes[minimizer_indices[run_starts]].view(np.int64),
            starts[run_starts] - words.first[text_indices[run_starts]],
            np.diff(run_starts, append=len(starts)),
        )

    runs = scratch.table(
        map_chunks(
            texts, compute_minimizers, f"{DOC}, minimizer long, start int, n int"
        )
    )
    repeated = scratch.table(
        runs.groupBy("minimizer").count().filter("count > 1").drop("count")
    )
    return runs.join(repeated, "minimizer", "left_semi")


def _extract_excerpts(texts: DataFrame, runs: DataFrame, k: int) -> DataFrame:
    """Merge adjacent runs into text excerpts, each with a unique id and a bounded window count."""
    group_keys = ["doc", F.floor(F.col("start") / _EXCERPT_WINDOWS)]
    starts = F.collect_set("start")
    ends = F.collect_set(F.col("start") + F.col("n"))
    merged_ranges = F.arrays_zip(
        F.sort_array(F.array_except(starts, ends)).alias("first_word"),
        F.sort_array(F.array_except(ends, starts)).alias("end"),
    )
    ranges_by_doc = (
        runs.repartition("doc")
        .groupBy(*group_keys)
        .agg(merged_ranges.alias("stretches"))
        .groupBy("doc")
        .agg(F.flatten(F.collect_list("stretches")).alias("stretches"))
    )
    excerpt_words = F.expr(
        f"slice(words, first_word + 1, `end` - first_word + {k - 1})"
    )
    return (
        texts.join(ranges_by_doc, "doc")
        .dropDuplicates(["doc"])
        .select("doc", "stretches", split_words("text").alias("words"))
        .select("doc", "words", F.inline("stretches"))
        .select("doc", "first_word", F.array_join(excerpt_words, " ").alias("text"))
        .withColumn("excerpt", F.monotonically_increasing_id())
    )


def _window_edges(excerpts: DataFrame, k: int) -> DataFrame:
    """Return one edge per window, with coordinate ``at`` and nodes ``source`` and ``target``."""

    def build_edges(chunk: pa.RecordBatch) -> tuple:
        words = WordSpans(chunk["text"])
        starts, text_indices = _window_starts(words, k)
        nodes = ngram_hashes(words.hashes(), k - 1).view(np.int64)
        base_offsets = (chunk["excerpt"].to_numpy() << _OFFSET_BITS) - words.first[:-1]
        return base_offsets[text_indices] + starts, nodes[starts], nodes[starts + 1]

    return map_chunks(
        excerpts.select("excerpt", "text"),
        build_edges,
        "at long, source long, target long",
    )


def _repeated_edges(edges: DataFrame) -> DataFrame:
    """Return repeated edges with their minimum coordinate and checksums of all coordinates."""
    return (
        edges.groupBy("source", "target")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("at").alias("anchor"),
            F.bit_xor(F.xxhash64("at")).alias("departures"),
            F.bit_xor(F.xxhash64(F.col("at") + 1)).alias("arrivals"),
        )
        .filter("occurrences > 1")
    )


def _resolve_occurrence_spans(
    occurrences: DataFrame, excerpts: DataFrame, k: int
) -> DataFrame:
    """Map each path occurrence to its document span and a SHA-256 digest of its actual words."""
    offset = (F.col("at") % (1 << _OFFSET_BITS)).cast("int").alias("offset")
    span = F.struct(offset, (F.col("windows") + k - 1).alias("n_words"))
    by_excerpt = occurrences.groupBy(F.shiftright("at", _OFFSET_BITS).alias("excerpt"))
    span_text = F.array_join(
        F.slice("words", F.col("offset") + 1, F.col("n_words")), " "
    )
    return (
        excerpts.join(by_excerpt.agg(F.collect_list(span).alias("spans")), "excerpt")
        .withColumn("words", F.split("text", " "))
        .select("doc", "first_word", "words", F.inline("spans"))
        .select(
            "doc",
            (F.col("first_word") + F.col("offset")).alias("first_word"),
            "n_words",
            F.unhex(F.sha2(span_text, 256)).alias("digest"),
        )
    )
