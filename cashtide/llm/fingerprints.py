"""Document fingerprints that can be subtracted to identify which paragraphs changed.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the
text's paragraphs. Shared paragraphs cancel when two tables are subtracted, and the rest are decoded
by peeling. Table size therefore scales with the *difference* between versions, not document size.
Pairs whose difference fails to decode are retried with larger tables.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.llm.batches import chunk_ranges, map_chunks, mix64
from cashtide.llm.documents import text_or_empty

CELLS = 24
SUBTABLES = 3

# Each cell stores the sums of these fields over its paragraphs, wrapping on overflow.
_COUNT, _DIGEST, _OUTLINE, _CHECK = range(4)
# An outline packs a paragraph's prefix and suffix hashes (high bits) with its length (low bits).
_LENGTH_BITS, _EDGE_BITS, _EDGE_CHARS = 24, 20, 16

_VERSION_SCHEMA = (
    "struct<fingerprint: string, likeness: double, removed: array<long>, added: array<long>, "
    "cells: long>"
)

Entries = list[list[int]]


def add_fingerprints(docs: DataFrame, cells: int = CELLS) -> DataFrame:
    """Add a fixed-length ``fingerprint`` column to the documents, without a shuffle.

    Paragraphs are the non-blank lines, stripped of surrounding whitespace. Their order is ignored,
    but duplicates are counted. Null text is treated as empty.
    """
    width = _subtable_width(cells)

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        chunks = (texts[start:end] for start, end in chunk_ranges(texts))
        table_batches = (
            build_sketches(*paragraph_entries(chunk.to_pylist()), len(chunk), width)
            for chunk in chunks
        )
        return pa.array(
            [encode(table) for batch in table_batches for table in batch], pa.string()
        )

    return docs.withColumn("fingerprint", fingerprint_udf(text_or_empty()))


def compare_fingerprints(pairs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add a ``likeness`` similarity score computed from two fingerprint columns alone.

    The score is null if either fingerprint is null, or if the difference is too large to decode.
    """

    @F.arrow_udf("double")
    def similarity_udf(before: pa.Array, after: pa.Array) -> pa.Array:
        fingerprint_pairs = zip(before.to_pylist(), after.to_pylist(), strict=True)
        return pa.array(
            [likeness(a, b) if a and b else None for a, b in fingerprint_pairs],
            pa.float64(),
        )

    return pairs.withColumn("likeness", similarity_udf(old_col, new_col))


def compare_versions(
    df: DataFrame,
    base_col: str,
    version_cols: Sequence[str],
    keep_cols: Sequence[str] = ("doc_id",),
    cells: int = CELLS,
) -> DataFrame:
    """Return ``keep_cols``, the ``fingerprint`` of ``base_col``, and a diff for each version.

    Each column in ``version_cols`` becomes a struct with its own ``fingerprint``, the digests of
    the ``removed`` and ``added`` paragraphs, and the number of ``cells`` used to decode them.
    ``likeness`` is the fraction of all characters that belong to shared paragraphs; a paragraph
    that matches only on its prefix or suffix gets up to half weight. The score is 1 for identical
    texts and for two texts without paragraphs. Null text is treated as empty.
    """
    width = _subtable_width(cells)

    def compare_chunk(chunk: pa.RecordBatch) -> Iterator:
        old_entries, *version_entries = (
            paragraph_entries(texts.to_pylist()) for texts in chunk.columns[1:]
        )
        before = build_sketches(*old_entries, len(chunk), width)
        yield from (chunk["kept"], list(map(encode, before)))
        for new_entries in version_entries:
            after = build_sketches(*new_entries, len(chunk), width)
            changes, widths = _reconcile(old_entries, new_entries, len(chunk), width)
            yield list(map(_summarise_version, before, after, changes, widths.tolist()))

    text_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in (base_col, *version_cols)
    )
    aliases = [f"version_{i}" for i in range(len(version_cols))]
    projected = df.select(F.struct(*keep_cols), *text_cols).toDF(
        "kept", "base", *aliases
    )
    schema_fields = [projected.select("kept").schema.toDDL(), "fingerprint string"]
    schema_fields += [f"{name} {_VERSION_SCHEMA}" for name in aliases]
    compared = map_chunks(projected, compare_chunk, ", ".join(schema_fields))
    return compared.select("kept.*", "fingerprint", *aliases).toDF(
        *keep_cols, "fingerprint", *version_cols
    )


def paragraph_entries(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the source text index and the IBLT entry for each paragraph."""
    records = []
    for text_idx, text in enumerate(texts):
        for paragraph, count in Counter(
            filter(None, map(str.strip, text.split("\n")))
        ).items():
            outline = 0
            for affix in paragraph[:_EDGE_CHARS], paragraph[-_EDGE_CHARS:]:
                affix_hash = xxhash.xxh32_intdigest(affix.encode()) % (1 << _EDGE_BITS)
                outline = outline << _EDGE_BITS | affix_hash
            outline = outline << _LENGTH_BITS | min(
                len(paragraph), (1 << _LENGTH_BITS) - 1
            )
            for occurrence in range(count):
                records.append(
                    (
                        text_idx,
                        xxhash.xxh64_intdigest(paragraph.encode(), occurrence),
                        outline,
                    )
                )
    text_indices, digests, outlines = (
        np.array(records, dtype=np.uint64).reshape(-1, 3).T
    )
    entries = np.column_stack(
        [np.ones_like(digests), digests, outlines, mix64(digests ^ outlines)]
    )
    return text_indices.astype(int), entries.view(np.int64)


def build_sketches(
    text_indices: np.ndarray, entries: np.ndarray, n_texts: int, width: int
) -> np.ndarray:
    """Build one IBLT per text, with an extra final cell storing the total paragraph length."""
    tables = np.zeros((n_texts, SUBTABLES * width + 1, 4), dtype=np.int64)
    _insert_entries(tables, text_indices, entries, entries[:, _DIGEST])
    tables[:, -1, _OUTLINE] = np.bincount(
        text_indices, entries[:, _OUTLINE] % (1 << _LENGTH_BITS), n_texts
    )
    return tables


def peel_sketches(differences: np.ndarray) -> list[Entries | None]:
    """Decode each difference table into entries with counts of 1 or -1, or None on failure."""
    differences = differences.copy()
    decoded = [[] for _ in differences]
    active = np.arange(len(differences))
    while len(active):
        table_indices, cell_indices = np.nonzero(
            np.abs(differences[active, :-1, _COUNT]) == 1
        )
        table_indices, signed_entries = (
            active[table_indices],
            differences[active[table_indices], cell_indices],
        )
        entries = signed_entries * signed_entries[:, [_COUNT]]
        unsigned = entries.view(np.uint64)
        pure = np.flatnonzero(
            mix64(unsigned[:, _DIGEST] ^ unsigned[:, _OUTLINE]) == unsigned[:, _CHECK]
        )
        # Deduplicate so that an entry found in several pure cells is removed only once.
        pure = pure[
            np.unique(entries[pure, _CHECK] + table_indices[pure], return_index=True)[1]
        ]
        _insert_entries(
            differences,
            table_indices[pure],
            -signed_entries[pure],
            entries[pure, _DIGEST],
        )
        entries[:, _COUNT] = signed_entries[:, _COUNT]
        for table_idx, entry in zip(
            table_indices[pure].tolist(), entries[pure].tolist(), strict=True
        ):
            decoded[table_idx].append(entry)
        active = np.unique(table_indices[pure])
    failed_mask = differences[:, :-1].any(axis=(1, 2))
    return [
        None if failed else changes
        for changes, failed in zip(decoded, failed_mask, strict=True)
    ]


def encode(table: np.ndarray) -> str:
    """Serialise a table to a base64 string."""
    return base64.b64encode(table.astype("<i8").tobytes()).decode()


def likeness(old: str, new: str) -> float | None:
    """Return the similarity of two equal-sized fingerprints, or None if decoding fails."""
    before, after = (
        np.frombuffer(base64.b64decode(x), "<i8").reshape(-1, 4) for x in (old, new)
    )
    (changes,) = peel_sketches((before - after)[None])
    return None if changes is None else _weighted_jaccard(before, after, changes)


def _subtable_width(cells: int) -> int:
    if cells <= 0 or cells % SUBTABLES:
        raise ValueError(f"cells must be a positive multiple of {SUBTABLES}")
    return cells // SUBTABLES


def _insert_entries(
    tables: np.ndarray,
    table_indices: np.ndarray,
    entries: np.ndarray,
    digests: np.ndarray,
) -> None:
    """Add each entry, in place, to one cell in every subtable of its target table."""
    width = tables.shape[1] // SUBTABLES
    for subtable in range(SUBTABLES):
        cell_indices = mix64(digests.view(np.uint64) + np.uint64(subtable)) % np.uint64(
            width
        )
        np.add.at(
            tables,
            (table_indices, subtable * width + cell_indices.astype(int)),
            entries,
        )


def _reconcile(
    old_entries: tuple[np.ndarray, np.ndarray],
    new_entries: tuple[np.ndarray, np.ndarray],
    n_pairs: int,
    width: int,
) -> tuple[list[Entries], np.ndarray]:
    """Return each text pair's differing entries and the subtable width needed to decode them."""
    changes, widths, pending = (
        [None] * n_pairs,
        np.zeros(n_pairs, dtype=int),
        np.arange(n_pairs),
    )

    def build_pending_sketches(
        text_indices: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        mask = np.isin(text_indices, pending)
        return build_sketches(
            pending.searchsorted(text_indices[mask]), entries[mask], len(pending), width
        )

    while len(pending):
        widths[pending] = width
        decoded = peel_sketches(
            build_pending_sketches(*old_entries) - build_pending_sketches(*new_entries)
        )
        for pair_idx, pair_changes in zip(pending, decoded, strict=True):
            changes[pair_idx] = pair_changes
        pending, width = (
            pending[[changes[pair_idx] is None for pair_idx in pending]],
            width * 2,
        )
    return changes, widths


def _summarise_version(
    before: np.ndarray, after: np.ndarray, changes: Entries, width: int
) -> tuple:
    removed, added = (
        sorted(x[_DIGEST] for x in changes if x[_COUNT] == sign) for sign in (1, -1)
    )
    return (
        encode(after),
        _weighted_jaccard(before, after, changes),
        removed,
        added,
        width * SUBTABLES,
    )


def _weighted_jaccard(before: np.ndarray, after: np.ndarray, changes: Entries) -> float:
    """Compute weighted Jaccard similarity over paragraph halves, keyed by prefix or suffix hash."""
    if not changes:
        return 1.0
    weights = {1: Counter(), -1: Counter()}
    for sign, _, outline, _ in changes:
        affix_hashes, length = divmod(outline, 1 << _LENGTH_BITS)
        for key in enumerate(divmod(affix_hashes, 1 << _EDGE_BITS)):
            weights[sign][key] += length / 2
    removed = weights[1].total()
    added = weights[-1].total()
    partial_overlap = min((weights[1] & weights[-1]).total(), removed / 2, added / 2)
    overlap = before[-1, _OUTLINE] - removed + partial_overlap
    return float(overlap / (before[-1, _OUTLINE] + after[-1, _OUTLINE] - overlap))
