"""Exact Jaccard self-join of documents on word shingles, using dual traversal of signature trees.

A single tree over the corpus would prune nothing, because unrelated sets quickly saturate its
bitmaps. Spark therefore first partitions the corpus into families that each get their own trees,
without losing any matches:

1. Deduplicate identical shingle sets.
2. Prune sets that have too many unique shingles to match any other set.
3. Sort the shingles of each remaining set by ascending frequency. Matching sets must share a prefix
   shingle, and sets that are connected through prefix shingles form a family.
4. Split each family into tiles of bounded size and traverse their trees within tasks.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.llm.batches import DOC, WordSpans, ngram_hashes, to_list_array, map_chunks
from cashtide.llm.bloom import apply_bloom_filter
from cashtide.llm.components import connected_components
from cashtide.llm.documents import keyed_texts, unpack_row, join_doc_attributes
from cashtide.llm.scratch import ScratchSpace
from cashtide.llm.signature_tree import similar_sets

# Minimum weight of a set, in shingles, when sizing tiles. This also bounds the sets per tile.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class JoinRule:
    """Join settings: two shingle sets match if ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words produces a single shingle, and a text without words never matches.
    ``tile_shingles`` controls the amount of work per task and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )


def near_duplicate_groups(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_representative`` per input row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in the component are null. The representative is the first document in its component.
    """
    groups = _find_components(docs, rule)
    return groups.select(F.col("doc.id").alias("doc_id"), *groups.drop("doc").columns)


def drop_near_duplicates(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Keep each component's first document unchanged, deduplicating repeated rows."""
    representatives = (
        _find_components(docs, rule).filter("is_representative").select("doc")
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return unpack_row(
        join_doc_attributes(docs, representatives, "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )


def similar_pairs(
    docs: DataFrame, rule: JoinRule = JoinRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    Each set is identified by the id of its first document. The first DataFrame has ``left_id``,
    ``right_id`` and ``jaccard``; the second has ``doc_id`` and ``class_id`` for each input row.
    The number of pairs is quadratic in the size of a near-duplicate group;
    ``near_duplicate_groups`` avoids enumerating them.
    """
    with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
        members, sets, edges = _similarity_join(docs, rule, scratch, spanning=False)
        set_doc_ids = sets.select("set_id", "doc.id")
        pairs = (
            edges.distinct()
            .join(set_doc_ids.toDF("a", "a_id"), "a")
            .join(set_doc_ids.toDF("b", "b_id"), "b")
            .selectExpr(
                "least(a_id, b_id) left_id", "greatest(a_id, b_id) right_id", "jaccard"
            )
        )
        classes = members.join(set_doc_ids, "set_id", "left").selectExpr(
            "doc.id AS doc_id", "if(n_shingles > 0, id, doc.id) AS class_id"
        )
        return checkpoint(pairs), checkpoint(classes)


def _find_components(docs: DataFrame, rule: JoinRule) -> DataFrame:
    with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
        members, _, edges = _similarity_join(docs, rule, scratch, spanning=True)
        roots = connected_components(edges.select("a", "b"), scratch)
        assignments = scratch.table(_with_component_root(members, roots, "component"))
        representatives = assignments.groupBy("component").agg(
            F.min("doc.id").alias("component_id"), F.min("doc").alias("leader")
        )
        return checkpoint(
            assignments.join(scratch.table(representatives), "component").selectExpr(
                "doc", "n_shingles", "component_id", "doc = leader AS is_representative"
            )
        )


def _with_component_root(df: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    """Add each row's component root as column ``name``, defaulting to its own ``set_id``."""
    joined = df.join(roots.toDF("set_id", name), "set_id", "left")
    return joined.withColumn(name, F.coalesce(name, "set_id"))


def _similarity_join(
    docs: DataFrame, rule: JoinRule, scratch: ScratchSpace, spanning: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``set_id``, each distinct set's first ``doc``, and the similarity edges."""
    texts = keyed_texts(docs)
    summaries = scratch.table(
        _summarise_sets(texts, rule).withColumn("row", F.monotonically_increasing_id())
    )
    sets = scratch.table(
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("set_id"), F.min("doc").alias("doc"))
    )
    members = summaries.join(sets.drop("doc"), "digest", "left").select(
        "doc", "n_shingles", F.coalesce("set_id", "row").alias("set_id")
    )
    candidates = sets.join(
        _find_isolated_sets(summaries, rule), "set_id", "left_anti"
    ).select("set_id", "doc")
    shared_shingles = _shared_shingles(texts, scratch.table(candidates), rule, scratch)
    return members, sets, _find_links(shared_shingles, rule, scratch, spanning)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordSpans(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, shingle_words).view(np.int64)
    sets = []
    for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
        if n_words >= shingle_words:
            shingles = np.sort(ngrams[start : start + n_words - shingle_words + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        elif n_words > 0:
            sets.append(
                ngram_hashes(word_hashes[start : start + n_words], n_words).view(
                    np.int64
                )
            )
        else:
            sets.append(ngrams[:0])
    return sets


def _max_missing_shingles(size: str, rule: JoinRule) -> Column:
    """Return how many of a set's shingles a match may lack, given its size as a SQL expression."""
    return F.expr(f"{size} * {100 - rule.percent} div 100")


def _summarise_sets(texts: DataFrame, rule: JoinRule) -> DataFrame:
    """Compute each row's set size and digest, and its lowest hashes for ``_find_isolated_sets``."""

    def summarise_chunk(chunk: pa.RecordBatch) -> tuple:
        sets = _shingle_sets(chunk["text"], rule.shingle_words)
        slacks = [len(shingles) * (100 - rule.percent) // 100 for shingles in sets]
        prefixes = [
            shingles[: slack + slack // 2 + 1]
            for shingles, slack in zip(sets, slacks, strict=True)
        ]
        return (
            chunk["doc"],
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            to_list_array(
                np.concatenate(prefixes), [len(prefix) for prefix in prefixes]
            ),
        )

    schema = f"{DOC}, n_shingles long, digest binary, lowest array<long>"
    return map_chunks(texts, summarise_chunk, schema)


def _find_isolated_sets(summaries: DataFrame, rule: JoinRule) -> DataFrame:
    """Find sets that cannot match any other set, using the extended prefix filter.

    Two matching sets share at least ``m`` of their ``slack + m`` lowest hashes (Wang, Li and Feng,
    "Can We Beat the Prefix Filtering?", 2012), where ``slack`` is ``_max_missing_shingles``. Each
    set's prefix uses ``m = slack / 2 + 1``, so the ``m`` of its smallest possible match is a lower
    bound on the required overlap.
    """
    min_match_size = f"((n_shingles * {rule.percent} + 99) div 100)"
    min_overlap = F.least(
        F.floor(_max_missing_shingles(min_match_size, rule) / 2) + 1,
        F.expr(min_match_size),
    )
    slack = _max_missing_shingles("n_shingles", rule)
    prefix_length = F.least(slack + F.floor(slack / 2) + 1, "n_shingles")
    unique_counts = (
        summaries.groupBy("digest")
        .agg(F.min("row").alias("set_id"), F.first("lowest").alias("lowest"))
        .select("set_id", F.explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_sets"), F.min("set_id").alias("set_id"))
        .filter("n_sets = 1")
        .groupBy("set_id")
        .count()
    )
    set_stats = unique_counts.join(
        summaries.selectExpr("row AS set_id", "n_shingles"), "set_id"
    )
    return set_stats.filter(prefix_length - F.col("count") < min_overlap).select(
        "set_id"
    )


def _shared_shingles(
    texts: DataFrame, candidates: DataFrame, rule: JoinRule, scratch: ScratchSpace
) -> DataFrame:
    """Return the sets that can still match, each with its shared ``shingles``, rarest first.

    ``prefix`` is the number of shared shingles among the rarest ``slack + 1`` of the full set.
    """

    def shingle_chunk(chunk: pa.RecordBatch) -> tuple:
        sets = _shingle_sets(chunk["text"], rule.shingle_words)
        return chunk["set_id"], to_list_array(
            np.concatenate(sets), [len(shingles) for shingles in sets]
        )

    candidate_texts = (
        apply_bloom_filter(texts, candidates, "doc")
        .join(candidates, "doc")
        .dropDuplicates(["doc"])
    )
    full_sets = scratch.table(
        map_chunks(candidate_texts, shingle_chunk, "set_id long, shingles array<long>")
    )
    postings = full_sets.select(
        "set_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("hash"),
    )
    frequencies = scratch.table(postings.groupBy("hash").count().filter("count > 1"))
    n_unique = F.col("size") - F.size("shingles")
    return scratch.table(
        postings.join(frequencies, "hash")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "hash")))["hash"].alias(
                "shingles"
            )
        )
        .withColumn(
            "prefix", (_max_missing_shingles("size", rule) + 1 - n_unique).cast("int")
        )
        .filter("prefix > 0")
    )


def _find_links(
    shared_shingles: DataFrame, rule: JoinRule, scratch: ScratchSpace, spanning: bool
) -> DataFrame:
    """Find edges (``a``, ``b``, ``jaccard``): all, or enough for connectivity if ``spanning``."""
    postings = shared_shingles.select(
        "set_id", F.explode(F.slice("shingles", 1, "prefix")).alias("block")
    )
    hubs = scratch.table(postings.groupBy("block").agg(F.min("set_id").alias("hub")))
    family_roots = connected_components(
        postings.join(hubs, "block").drop("block"), scratch
    )
    weight = F.greatest(F.size("shingles"), F.lit(_MIN_WEIGHT))
    sets = _with_component_root(
        shared_shingles.withColumn("weight", weight), family_roots, "family"
    )
    pivot_score = F.struct(F.size("shingles") / F.col("size"), -F.col("set_id"))
    families = scratch.table(
        sets.groupBy("family").agg(
            _tile_count(F.sum("weight"), rule).alias("tiles"),
            F.max_by("set_id", pivot_score).alias("pivot"),
        )
    )
    sets = sets.join(families, "family")
    # Replicate each family's pivot to all of its tiles so near-duplicates connect across tiles.
    pivot_tiles = F.when(F.col("set_id") == F.col("pivot"), _below("tiles"))
    tiled = sets.withColumn(
        "tile", F.explode(pivot_tiles.otherwise(F.array(_tile_id("tiles"))))
    )
    intra_tile_edges = scratch.table(
        _traverse(tiled, ["family", "tile"], F.lit(0), rule, spanning)
    )
    if families.filter("tiles > 1").isEmpty():
        return intra_tile_edges
    known_roots = connected_components(
        intra_tile_edges.select("a", "b").filter(F.lit(spanning)), scratch
    )
    large_family_sets = scratch.table(
        _with_component_root(sets.filter("tiles > 1"), known_roots, "component")
    )
    return intra_tile_edges.union(
        _find_cross_tile_links(large_family_sets, rule, scratch, spanning)
    )


def _find_cross_tile_links(
    sets: DataFrame, rule: JoinRule, scratch: ScratchSpace, spanning: bool
) -> DataFrame:
    """Find the edges missed by splitting large families into tiles.

    A block contains the sets that share a prefix shingle. Each non-core tile is compared with every
    tile in the block; core sets need not be compared with each other. The core is the block's
    largest known component or, if their total weight is greater, its trailing sets: those with too
    few shingles after this one to match a set of the same size. The smaller of two matching sets is
    never trailing at their first shared shingle, so templated pages that fall just below the
    threshold are not compared.
    """
    postings = sets.select(
        "*", F.posexplode(F.slice("shingles", 1, "prefix")).alias("at", "block")
    )
    is_trailing = f"{100 + rule.percent}L * (size(shingles) - at) < {2 * rule.percent} * size AS trails"
    postings = postings.selectExpr(
        "set_id", "component", "weight", "block", is_trailing
    )
    component_weights = postings.groupBy("block", "component").agg(
        F.sum("weight").alias("weight"),
        F.expr("sum(if(trails, weight, 0)) AS trailing_weight"),
    )
    core_weight = F.greatest(F.max("weight"), F.sum("trailing_weight"))
    largest_component = F.max_by("component", F.struct("weight", "component"))
    blocks = component_weights.groupBy("block").agg(
        F.when(F.max("weight") == core_weight, largest_component).alias("core"),
        _tile_count(core_weight, rule).alias("core_tiles"),
        _tile_count(F.sum("weight") - core_weight, rule).alias("rest_tiles"),
    )
    in_core = F.coalesce(F.col("component") == F.col("core"), "trails")
    core_tile = F.col("rest_tiles") + _tile_id("core_tiles")
    partner_tiles = F.when(in_core, _below("rest_tiles")).otherwise(
        _below("rest_tiles + core_tiles")
    )
    tile_pair_sets = (
        postings.join(scratch.table(blocks.filter("rest_tiles > 0")), "block")
        .withColumn(
            "tile", F.when(in_core, core_tile).otherwise(_tile_id("rest_tiles"))
        )
        .withColumn("partner", F.explode(partner_tiles))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .join(sets.select("set_id", "size", "shingles"), "set_id")
    )
    side = F.sign(F.col("tile") - F.col("partner")).cast("int")
    return _traverse(tile_pair_sets, ["block", "low", "high"], side, rule, spanning)


def _tile_count(weight: Column, rule: JoinRule) -> Column:
    return F.ceil(weight / rule.tile_shingles)


def _tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(tile_count_col))


def _below(count_expr: str) -> Column:
    return F.expr(f"sequence(0L, {count_expr} - 1)")


def _traverse(
    sets: DataFrame, keys: list[str], side: Column, rule: JoinRule, spanning: bool
) -> DataFrame:
    """Run a similarity join within each group: side -1 with side 1, or side 0 with itself."""

    def join_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("side", "ascending"), ("set_id", "ascending")])
        ids, sizes, sides = (
            group[name].to_numpy() for name in ("set_id", "size", "side")
        )
        matches = []
        if len(ids) > 1 and sides[0] == -sides[-1]:
            tokens = [
                np.sort(shingles.values.to_numpy()) for shingles in group["shingles"]
            ]
            split_idx = np.count_nonzero(sides <= 0)
            matches = list(
                similar_sets(tokens, sizes, split_idx, rule.percent, spanning)
            )
        left, right, overlap = np.array(matches, dtype=int).reshape(-1, 3).T
        a = np.minimum(ids[left], ids[right])
        b = np.maximum(ids[left], ids[right])
        return pa.table(
            {
                "a": a,
                "b": b,
                "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
            }
        )

    projected = sets.select(*keys, "set_id", "size", "shingles", side.alias("side"))
    return projected.groupBy(*keys).applyInArrow(
        join_group, "a long, b long, jaccard double"
    )
