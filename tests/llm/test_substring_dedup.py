"""Test substring deduplication against a brute-force sliding-window implementation."""

from __future__ import annotations

import random

import pytest

from cashtide.llm.substring_dedup import dedup_substrings, repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    apply_random_edits,
    generate_text,
    make_documents_from_rows,
    split,
)


def brute_force_substring_dedup(texts: list[str | None], k: int) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        words, removed_indices = split(text), set()
        for start in range(len(words) - k + 1):
            window = tuple(words[start : start + k])
            if window in seen:
                removed_indices.update(range(start, start + k))
            seen.add(window)
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        expected[doc_id] = deduplicated_text, len(words), len(removed_indices)
    return expected


@pytest.mark.parametrize(("k", "vocabulary"), [(20, 5000), (5, 4), (2, 200)])
def test_matches_brute_force_with_branches_and_cycles(
    spark, many_partitions, k, vocabulary
):
    rng = random.Random(k)
    passages = [
        generate_text(rng, length, vocabulary) for length in (19, 20, 21, 45, 200, 1500)
    ]
    passages += ["ha " * 70, "tic tac toe\n" * 30]

    def combine_random_passages() -> str:
        parts = (
            apply_random_edits(rng, rng.choice(passages), rng.choice([0, 1, 5]))
            for _ in range(3)
        )
        return f" {generate_text(rng, rng.randint(0, 30), vocabulary)}\t".join(parts)

    texts = (
        [combine_random_passages() for _ in range(40)] + passages + EDGE_CASE_TEXTS * 2
    )
    result = dedup_substrings(make_documents(spark, texts), k)
    assert collect_by_doc_id(
        result, "text", "n_words", "n_removed"
    ) == brute_force_substring_dedup(texts, k)


def test_repeated_passage_yields_one_span_with_source_position(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [
        (7, f"x y {passage} z"),
        (7, f"x y {passage} z"),
        (9, f"q {passage}"),
        (8, "ha " * 19),
    ]
    spans = repeated_spans(make_documents_from_rows(spark, rows))
    actual = spans.select(
        "doc.id", "first_word", "n_words", "source_doc.id", "source_word"
    )
    assert [tuple(row) for row in actual.collect()] == [(9, 1, 60, 7, 2)]
