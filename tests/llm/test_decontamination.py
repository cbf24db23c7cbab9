"""Test spaced-seed decontamination against a brute-force comparison of all window pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from cashtide.llm.decontamination import (
    SeedRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from cashtide.operators.small_tables import create_local_relation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    apply_random_edits,
    get_executed_plan,
    generate_text,
)


def make_benchmark(spark, items):
    return create_local_relation(spark, enumerate(items), "item_id long, text string")


def count_covered_words(text: str | None, items: list[str | None]) -> int:
    words = re.findall(r"[^\W_]+", (text or "").upper())
    covered = set()
    for item_words in (re.findall(r"[^\W_]+", (item or "").upper()) for item in items):
        width, max_mismatches = (
            (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
        )
        for item_pos in range(len(item_words) - width + 1 if width >= 8 else 0):
            for doc_pos in range(len(words) - width + 1):
                if (
                    sum(
                        words[doc_pos + i] != item_words[item_pos + i]
                        for i in range(width)
                    )
                    <= max_mismatches
                ):
                    covered.update(range(doc_pos, doc_pos + width))
    return len(covered)


def test_matches_brute_force(spark, many_partitions):
    rng = random.Random(3)
    items = [generate_text(rng, length, 60) for length in (3, 7, 8, 12, 13, 14, 30, 50)]
    texts = EDGE_CASE_TEXTS + [
        " ".join(
            [
                generate_text(rng, prefix_len, 60),
                apply_random_edits(rng, item, n_edits),
                generate_text(rng, suffix_len, 60),
            ]
        )
        for item in items
        for n_edits in (0, 2, 5, 12)
        for prefix_len, suffix_len in ((0, 0), (2, 30), (30, 1))
    ]
    items += [None, "", items[-1]]
    flagged_df = flag_contaminated(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    expected_counts = [count_covered_words(text, items) for text in texts]
    assert collect_by_doc_id(flagged_df, "n_overlap_words", "contaminated") == {
        doc_id: (count, count > 0) for doc_id, count in enumerate(expected_counts)
    }
    assert "Python" not in get_executed_plan(
        flagged_df
    ) and "Arrow" not in get_executed_plan(flagged_df)


@pytest.mark.parametrize(("changes", "found"), [(2, True), (3, False)])
def test_substitution_limit_holds_at_all_positions(spark, changes, found):
    item_words = [f"q{i}" for i in range(13)]
    texts = [
        " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )
        for positions in combinations(range(13), changes)
    ]
    benchmark_df = make_benchmark(spark, [" ".join(item_words)])
    overlaps = find_overlaps(
        make_documents(spark, texts), benchmark_df, filter_bits=1
    ).collect()
    assert [row.substitutions for row in overlaps] == [changes] * len(texts) * found


def test_matching_ignores_case_and_punctuation(spark):
    item = "Größe one two three four five six seven eight."
    docs = make_documents(
        spark, ["!! ".join(item.upper().split()), "one two three", None]
    )
    benchmark_df = make_benchmark(spark, ["unrelated", item])
    assert collect_by_doc_id(flag_contaminated(docs, benchmark_df), "item_ids") == {
        0: [1],
        1: [],
        2: [],
    }
    assert set(collect_by_doc_id(drop_contaminated(docs, benchmark_df), "text")) == {
        1,
        2,
    }
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 3


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedRule(masks=("######",))
