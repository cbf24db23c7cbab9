"""Remove near-duplicates of earlier lines using an exact set-similarity join.

Each line is represented as a set of words sorted by ascending frequency. Two similar sets must
share one of their first few words (prefix filter), early enough to still reach the required overlap
(positional filter), and be of similar size (length filter); see Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008. The filters have no false negatives, and every
match is verified against the actual words.

A line is dropped as soon as *one* earlier match is found. The joins are therefore semi joins, which
stop at the first match and never expand a group of similar lines into all its pairs. Templated
lines that differ too much to match share only trailing prefix entries, which are never compared
with each other.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.llm.bloom import apply_bloom_filter
from cashtide.llm.documents import (
    keyed_texts,
    or_empty,
    unpack_row,
    join_doc_attributes,
)
from cashtide.llm.scratch import ScratchSpace, session_settings

# Word frequencies are counted in 2**20 hash buckets, capping the table sent to every task at 8 MB.
# Any consistent word order gives the same result; more accurate frequencies give fewer candidates.
RARITY_BITS = 20

# Up to this many words, a 64-bit bitmap is selective enough, so the upper half is not computed.
_SMALL_SET_SIZE = 64

_SKETCH_COLUMNS = ("size", "parity", "parity_high")

# Hashes compress poorly, and all frequency buckets fit in Spark's fast aggregation hash map.
_HASH_TABLE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(RARITY_BITS),
}


def dedup_lines(
    docs: DataFrame, percent: int = 80, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Remove near-duplicate lines and add ``n_lines`` and ``n_removed_lines`` columns.

    A line is removed if its word set has a Jaccard similarity of at least ``percent`` with any
    earlier input line, including removed ones. Lines are ordered by document, then by line number.
    Text is split on line feeds, and words are compared exactly. Blank lines are kept, null text
    stays null, and a document whose lines are all removed gets an empty text. Duplicate rows count
    as one document and are not deduplicated against each other.
    """
    deduplicated = _rebuild_texts(
        docs, _first_occurrence_lines(docs, percent, rarity_bits)
    )
    return unpack_row(
        deduplicated,
        **{name: F.col(name) for name in ("text", "n_lines", "n_removed_lines")},
    )


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop documents whose words were all removed."""
    deduplicated = _rebuild_texts(
        docs, _first_occurrence_lines(docs, percent, RARITY_BITS)
    )
    should_keep = F.col("kept").isNotNull() | ~F.coalesce(
        F.col("row.text").rlike(r"\S"), F.lit(False)
    )
    return unpack_row(deduplicated.filter(should_keep), text=F.col("text"))


def _first_occurrence_lines(
    docs: DataFrame, percent: int, rarity_bits: int
) -> DataFrame:
    """Collect the numbers of non-blank lines with no earlier match, per ``doc`` that has any."""
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    with ScratchSpace(spark, "line-dedup") as scratch:
        with ScratchSpace(spark, "line-hashes") as hash_scratch, session_settings(
            spark, _HASH_TABLE_SETTINGS
        ):
            lines = hash_scratch.table(_hashed_lines(texts))
            sets = scratch.table(_distinct_sets(lines, rarity_bits, percent))
        candidates = scratch.table(_sets_with_candidates(scratch, sets, percent))
        candidate_lines = scratch.table(_with_lines(texts, candidates))
        head_matches = scratch.table(
            _matching_list_heads(scratch, candidate_lines, percent)
        )
        remaining_matches = _matching_any_earlier(
            scratch, candidates, head_matches, candidate_lines, percent
        )
        return checkpoint(
            _unmatched_line_numbers(sets, head_matches.union(remaining_matches))
        )


def _unmatched_line_numbers(sets: DataFrame, matched: DataFrame) -> DataFrame:
    """Collect the line numbers of unmatched sets per ``doc``, omitting documents with none."""
    all_lines = sets.select("place.doc.*", "place.line_no")
    duplicate_lines = matched.select(
        "place.doc.*", F.col("place.line_no").alias("gone")
    )
    return (
        all_lines.unionByName(duplicate_lines, allowMissingColumns=True)
        # A document's sets are spread across tasks, so map-side aggregation would not reduce them.
        .repartition("text_hash", "id")
        .groupBy("text_hash", "id")
        .agg(
            F.array_except(F.collect_list("line_no"), F.collect_list("gone")).alias(
                "kept"
            )
        )
        .filter(F.size("kept") > 0)
        .select(F.struct("id", "text_hash").alias("doc"), "kept")
    )


def _split_line(line: Column) -> Column:
    """Split on whitespace, keeping empty strings. Most lines use only spaces and skip the regex."""
    has_other_whitespace = reduce(operator.or_, map(line.contains, "\t\x0b\x0c\r"))
    return F.when(has_other_whitespace, F.split(line, r"\s")).otherwise(
        F.split(line, " ")
    )


def _word_set(line: Column) -> Column:
    return F.array_except(_split_line(line), F.array(F.lit("")))


def _hashed_lines(texts: DataFrame) -> DataFrame:
    """Return each line's location (``place``), ``digest`` and a 32-bit hash per distinct word.

    Words whose 32-bit hashes collide remain separate entries, so collisions only add candidates.
    """
    word_hashes = F.transform(_split_line(F.col("line")), lambda word: F.xxhash64(word))
    hashes_64 = F.array_except(word_hashes, F.array(F.xxhash64(F.lit(""))))
    # Referencing ``wide`` twice keeps it in its own codegen projection; inlined, it is interpreted.
    hashes_32 = F.when(F.size("wide") > 0, F.transform("wide", lambda h: F.hash(h)))
    location = F.struct("doc", "line_no")
    digest = F.xxhash64("line")
    return (
        texts.select(
            "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .select(
            location.alias("place"), digest.alias("digest"), hashes_64.alias("wide")
        )
        .select("place", "digest", hashes_32.alias("hashes"))
    )


def _rarity_levels(lines: DataFrame, rarity_bits: int) -> Column:
    """Build an array of log-scaled line counts per hash bucket, in the upper 32 bits of a long."""
    buckets = lines.select(F.explode("hashes").alias("h")).groupBy(
        F.expr(f"h & {2**rarity_bits - 1} AS id")
    )
    counts = lines.sparkSession.range(2**rarity_bits).join(
        buckets.count(), "id", "left"
    )
    packed = F.col("id") * 256 + F.floor(F.log1p(F.zeroifnull("count")) * 4)
    sorted_buckets = counts.agg(F.sort_array(F.collect_list(packed)).alias("packed"))
    return sorted_buckets.select(
        F.transform("packed", lambda x: F.shiftleft(x % 256, 32))
    ).scalar()


def _distinct_sets(lines: DataFrame, rarity_bits: int, percent: int) -> DataFrame:
    """Return one set per distinct line, with its first ``place``, sketch and prefix tokens.

    A token packs a word's frequency level (high bits) with its hash (low bits), so tokens sort by
    ascending frequency. Identical lines are deduplicated before the shuffle, however frequent.

    Each word also toggles one bit of a 128-bit bitmap. The Hamming distance between two bitmaps is
    a lower bound on the size of the sets' symmetric difference. The same holds for ``parity``, the
    XOR of the two halves. Only large sets also store the upper half, ``parity_high``.
    """
    # Spark interprets lambdas without codegen, so keep them short. The coalesce marks the elements
    # as non-nullable, which lets Spark sort primitives.
    tokens = f"sort_array(transform(hashes, h -> coalesce(get(levels, h & {2**rarity_bits - 1}) + h, 0L)))"
    parity = "aggregate(hashes, 0L, (bits, h) -> bits ^ shiftleft(1L, h))"
    upper_bits = (
        "aggregate(hashes, 0L, (bits, h) -> if(h < 0, bits ^ shiftleft(1L, h), bits))"
    )
    parity_high = f"if(size(hashes) > {_SMALL_SET_SIZE}, {upper_bits}, NULL)"
    prefix = f"slice(tokens, 1, int(size(tokens) * {100 - percent}L div 100) + 1)"
    return (
        lines.filter("size(hashes) > 0")
        # Spark collapses these two projections, so the levels array is not copied into each row.
        .withColumn("levels", _rarity_levels(lines, rarity_bits))
        .selectExpr(
            "place",
            "digest",
            f"{tokens} tokens",
            f"{parity} flipped",
            f"{parity_high} high",
        )
        .groupBy(
            "digest",
            F.size("tokens").alias("size"),
            F.col("flipped").alias("parity"),
            F.col("high").alias("parity_high"),
            F.expr(prefix).alias("prefix"),
        )
        .agg(F.min("place").alias("place"))
        .select(
            F.monotonically_increasing_id().alias("set_id"),
            "place",
            *_SKETCH_COLUMNS,
            "prefix",
        )
    )


def _passes_candidate_filters(percent: int) -> Column:
    """Check whether prefix entries ``a`` and ``b`` pass all filters, most selective first."""
    total_size = "bigint(a.size + b.size)"
    max_overlap = "least(a.size - a.position, b.size - b.position)"
    parity_xor = "a.parity ^ b.parity"
    high_xor = "a.parity_high ^ b.parity_high"
    hamming_distance = (
        f"coalesce(bit_count({high_xor}) + bit_count({parity_xor} ^ {high_xor}), 0)"
    )
    prefix_filter = "a.token = b.token"
    parity_filter = (
        f"{100 + percent}L * bit_count({parity_xor}) <= {100 - percent} * {total_size}"
    )
    wide_parity_filter = (
        f"{100 + percent}L * {hamming_distance} <= {100 - percent} * {total_size}"
    )
    length_filter = (
        f"100L * least(a.size, b.size) >= {percent}L * greatest(a.size, b.size)"
    )
    positional_filter = f"{100 + percent}L * {max_overlap} >= {percent} * {total_size}"
    return F.expr(
        " AND ".join(
            [
                prefix_filter,
                parity_filter,
                wide_parity_filter,
                length_filter,
                positional_filter,
            ]
        )
    )


def _meets_jaccard_threshold(percent: int) -> Column:
    """Check whether the word arrays of ``a`` and ``b`` meet the Jaccard similarity threshold."""
    overlap = F.size(F.array_intersect("a.words", "b.words")).cast("long")
    total_size = F.size("a.words").cast("long") + F.size("b.words")
    return overlap * (100 + percent) >= total_size * percent


def _is_leading_entry(percent: int) -> Column:
    """Check whether an entry is leading: early enough to match a set of the same size.

    All other entries are trailing. When two entries pass the positional filter, the one from the
    smaller set is always leading.
    """
    return F.expr(f"{100 + percent}L * (size - position) >= {2 * percent}L * size")


def _semi_join(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Semi join ``left`` (aliased ``a``) with ``right`` (aliased ``b``) on the condition."""
    return left.alias("a").join(right.alias("b"), condition, "left_semi")


def _filter_matching_entries(
    entries: DataFrame, other_entries: DataFrame, condition: Column, percent: int
) -> DataFrame:
    """Keep entries that pass the filters and the condition with any of ``other_entries``.

    Leading entries are compared with all of them, and trailing entries only with the leading ones.
    """
    join_keys = F.when(_is_leading_entry(percent), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    return _semi_join(
        entries.withColumn("lane", _is_leading_entry(percent)),
        other_entries.withColumn("lane", F.explode(join_keys)),
        F.expr("a.lane = b.lane") & _passes_candidate_filters(percent) & condition,
    ).drop("lane")


def _explode_prefixes(sets: DataFrame, *columns: str) -> DataFrame:
    """Explode each set's prefix into one row per token."""
    return sets.select(
        *columns, *_SKETCH_COLUMNS, F.posexplode("prefix").alias("position", "token")
    )


def _size_class(size: str) -> Column:
    return F.expr(f"floor(8 * ln({size}))")


def _prefilter_leading_entries(
    sets: DataFrame, probes: DataFrame, percent: int
) -> DataFrame:
    """Keep leading entries whose token and size could match a probe, allowing false positives."""
    min_size_class = _size_class(f"({percent}L * size + 99) div 100")
    max_size_class = _size_class(
        f"{100 + percent}L * (size - position) div {percent} - size"
    )
    probe_keys = probes.select(
        "token",
        F.explode(F.sequence(min_size_class, max_size_class)).alias("size_class"),
    )
    entries = _explode_prefixes(
        sets.withColumn("size_class", _size_class("size")), "set_id", "size_class"
    )
    leading = entries.filter(_is_leading_entry(percent))
    key = F.xxhash64("token", "size_class")
    filtered = apply_bloom_filter(
        leading.withColumn("key", key), probe_keys.withColumn("key", key), "key"
    )
    return filtered.drop("key", "size_class")


def _sets_with_candidates(
    scratch: ScratchSpace, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the sets that have a candidate match, each with the rarest ``token`` that yields one.

    ``positions`` is a bitmask of the prefix positions (modulo 64) that have a candidate.

    This is equivalent to ``_filter_matching_entries`` but avoids duplicating the largest table. All
    entries are semi joined with the leading entries, which are then semi joined with the few
    trailing entries that matched.
    """
    entries = _explode_prefixes(sets, "set_id")
    leading = entries.filter(_is_leading_entry(percent))
    trailing = entries.filter(~_is_leading_entry(percent))
    join_condition = _passes_candidate_filters(percent) & F.expr("a.set_id != b.set_id")
    matches = scratch.table(
        _semi_join(leading, leading, join_condition)
        .union(_semi_join(trailing, leading, join_condition))
        .repartition("set_id")
    )
    probes = matches.filter(~_is_leading_entry(percent))
    # Materialise first, or Spark would push the semi join below the filter and shuffle all entries.
    reverse_matches = _semi_join(
        scratch.table(_prefilter_leading_entries(sets, probes, percent)),
        probes,
        join_condition,
    )
    candidates = scratch.table(
        matches.unionByName(reverse_matches)
        .groupBy("set_id")
        .agg(
            F.min("token").alias("token"),
            F.expr("bit_or(shiftleft(1L, position)) AS positions"),
        )
    )
    return apply_bloom_filter(sets, candidates, "set_id").join(candidates, "set_id")


def _entries_with_candidates(candidates: DataFrame) -> DataFrame:
    entries = _explode_prefixes(candidates, "set_id", "place", "positions")
    return entries.filter("shiftright(positions, position) & 1 = 1").drop("positions")


def _with_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each set's ``line``, location and token, prefiltering texts to reduce the shuffle."""
    candidates_by_doc = candidates.groupBy("place.doc").agg(
        F.collect_list(F.struct("set_id", "place", "token")).alias("wanted")
    )
    return (
        apply_bloom_filter(texts, candidates.select("place.doc"), "doc")
        .join(candidates_by_doc, "doc")
        .select("wanted", F.split("text", "\n").alias("lines"))
        .select("lines", F.inline("wanted"))
        .select(
            "set_id", "place", "token", F.get("lines", "place.line_no").alias("line")
        )
    )


def _with_words(entries: DataFrame, suspects: DataFrame) -> DataFrame:
    with_lines = entries.join(suspects.select("set_id", "line"), "set_id")
    return with_lines.withColumn("words", _word_set(F.col("line"))).drop("line")


def _matching_list_heads(
    scratch: ScratchSpace, suspects: DataFrame, percent: int
) -> DataFrame:
    """Return the ids and locations of sets that match the earliest set with the same ``token``.

    This fast path resolves most lines in a near-duplicate group with one comparison per set.
    """
    earliest = F.min(F.struct("place", "line")).alias("head")
    heads = scratch.table(suspects.groupBy("token").agg(earliest))
    pairs = suspects.join(heads, "token").filter("head.place < place")
    word_structs = (
        F.struct(_word_set(F.col(line_col)).alias("words")).alias(side)
        for side, line_col in (("a", "line"), ("b", "head.line"))
    )
    tokenised_pairs = pairs.select(
        "set_id", "place", F.inline(F.array(F.struct(*word_structs)))
    )
    return tokenised_pairs.filter(_meets_jaccard_threshold(percent)).select(
        "set_id", "place"
    )


def _matching_any_earlier(
    scratch: ScratchSpace,
    candidates: DataFrame,
    known_matches: DataFrame,
    suspects: DataFrame,
    percent: int,
) -> DataFrame:
    """Find sets not in ``known_matches`` that match any earlier set. May return duplicate rows."""
    is_earlier = F.expr("b.place < a.place")
    is_later = F.expr("b.place > a.place")
    entries = _entries_with_candidates(candidates)
    unresolved = _entries_with_candidates(
        candidates.join(known_matches, "set_id", "left_anti")
    )
    probes = scratch.table(
        _filter_matching_entries(unresolved, entries, is_earlier, percent)
    )
    earlier_entries = _with_words(
        _filter_matching_entries(entries, probes, is_later, percent), suspects
    )
    matched = _filter_matching_entries(
        _with_words(probes, suspects),
        earlier_entries,
        is_earlier & _meets_jaccard_threshold(percent),
        percent,
    )
    return matched.select("set_id", "place")


def _rebuild_texts(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Rebuild each row's text from its kept lines and its blank lines.

    Texts that keep all their lines are not split.
    """
    text = F.col("row.text").cast("string")
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    is_unchanged = F.size(or_empty("kept")) == F.col("n_lines")
    blank_indices = F.transform(
        "lines", lambda line, line_no: F.when(~line.rlike(r"\S"), line_no)
    )
    retained_indices = F.concat(
        or_empty("kept"), or_empty(F.array_compact(blank_indices))
    )
    rebuilt_text = F.array_join(
        F.transform("staying", lambda line_no: F.get("lines", line_no)), "\n"
    )
    return (
        join_doc_attributes(docs, kept_lines)
        .withColumn("n_lines", F.coalesce(n_newlines + 1, F.lit(0)).cast("long"))
        .withColumn("lines", F.when(~is_unchanged, F.split(text, "\n")))
        .withColumn("staying", F.sort_array(retained_indices))
        .withColumn(
            "text",
            F.when(is_unchanged, F.make_valid_utf8(text)).otherwise(rebuilt_text),
        )
        .withColumn("n_removed_lines", F.col("n_lines") - F.size("staying"))
    )
