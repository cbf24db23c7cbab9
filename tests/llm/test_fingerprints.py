"""Test diffs decoded from fingerprints against exact paragraph multiset differences."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from cashtide.llm.fingerprints import (
    CELLS,
    add_fingerprints,
    compare_fingerprints,
    compare_versions,
)
from cashtide.operators.small_tables import create_local_relation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)


def hash_paragraphs(text: str | None) -> set[int]:
    paragraph_counts = Counter(
        line.strip() for line in (text or "").split("\n") if line.strip()
    )
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), occurrence), signed=True)
        for paragraph, count in paragraph_counts.items()
        for occurrence in range(count)
    }


def compare_text_pairs(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    versions_df = create_local_relation(
        spark, rows, "doc_id long, old string, new string"
    )
    return compare_versions(versions_df, "old", ["new"])


def test_recovers_all_diffs_and_grows_table_only_for_large_diffs(spark):
    rng = random.Random(7)
    paragraphs = [generate_text(rng, 12) for _ in range(3000)]
    pairs = [
        ("\n".join(paragraphs), "\n".join([*paragraphs[n_removed:], "new"]))
        for n_removed in (0, 2, 40, 3000)
    ]
    pairs += [
        tuple("\n".join(rng.choices(paragraphs[:9], k=12)) for _ in "ab")
        for _ in range(50)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    diffs = collect_by_doc_id(compare_text_pairs(spark, pairs), "new")
    for doc_id, (old, new) in enumerate(pairs):
        assert diffs[doc_id].removed == sorted(
            hash_paragraphs(old) - hash_paragraphs(new)
        )
        assert diffs[doc_id].added == sorted(
            hash_paragraphs(new) - hash_paragraphs(old)
        )
        assert 0 <= diffs[doc_id].likeness <= 1
        assert (diffs[doc_id].likeness == 1) == (
            hash_paragraphs(old) == hash_paragraphs(new)
        )
    assert [diffs[doc_id].cells > CELLS for doc_id in range(4)] == [
        False,
        False,
        True,
        True,
    ]


def test_similarity_matches_hand_computed_values(spark):
    a, b, c = "a" * 60, "b" * 20, "c" * 20
    pairs = [(f"{a}\n{b}", f"{c}\n\n {a}"), (a + b, a + c), (a, b), (None, " ")]
    similarities = collect_by_doc_id(compare_text_pairs(spark, pairs), "new.likeness")
    assert similarities == pytest.approx({0: 60 / 100, 1: 40 / 120, 2: 0, 3: 1})


def test_compares_stored_fingerprints_without_source_text(spark):
    lines = [f"paragraph number {i}" for i in range(200)]
    texts = ["\n".join(lines), "\n".join(lines[1:]), "other", None]
    fingerprints = collect_by_doc_id(
        add_fingerprints(make_documents(spark, texts)), "fingerprint"
    )
    text_diffs = collect_by_doc_id(
        compare_text_pairs(spark, [(texts[0], text) for text in texts]), "new"
    )
    assert fingerprints == {
        doc_id: diff.fingerprint for doc_id, diff in text_diffs.items()
    }
    rows = [
        (i, fingerprints[0], other) for i, other in (fingerprints | {3: None}).items()
    ]
    pairs_df = create_local_relation(spark, rows, "doc_id long, a string, b string")
    expected = {0: 1, 1: text_diffs[1].likeness, 2: None, 3: None}
    assert (
        collect_by_doc_id(compare_fingerprints(pairs_df, "a", "b"), "likeness")
        == expected
    )
