"""Test the signature-tree Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm import jaccard_join
from cashtide.llm.components import connected_components
from cashtide.llm.jaccard_join import (
    JoinRule,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from cashtide.llm.scratch import ScratchSpace
from cashtide.llm.signature_tree import similar_sets
from cashtide.operators.small_tables import create_local_relation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    apply_random_edits,
    lower_ascii,
    generate_text,
    make_documents_from_rows,
    split,
)


def get_shingles(text: str | None) -> frozenset:
    words = split(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def meets_jaccard_threshold(
    a: frozenset, b: frozenset, threshold_pct: int = 80
) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b)


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    base_texts = [
        generate_text(rng, length) for length in (3, 5, 8, 9, 14, 30, 60, 120, 120, 400)
    ]
    corpus = [
        apply_random_edits(rng, rng.choice(base_texts), rng.choice([0, 1, 1, 2, 4, 8]))
        for _ in range(250)
    ]
    passage = generate_text(rng, 300).split()
    sliding_windows = [
        " ".join(passage[start : start + 60]) for start in range(0, 200, 5)
    ]
    suffixed_texts = [
        f"{base_texts[6]} {generate_text(rng, suffix_len)}"
        for suffix_len in range(0, 30, 2)
    ]
    corpus += [
        *sliding_windows,
        *suffixed_texts,
        base_texts[5].upper(),
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    rng.shuffle(corpus)
    return corpus + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "rule", [JoinRule(), JoinRule(tile_shingles=1024), JoinRule(percent=30)]
)
def test_groups_match_brute_force(spark, many_partitions, texts, rule):
    sets = [get_shingles(text) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(sets[a], sets[b], rule.percent)
    ]
    expected = zip(
        map(len, sets), label_connected_components(len(sets), edges), strict=True
    )
    groups_df = near_duplicate_groups(make_documents(spark, texts), rule)
    assert collect_by_doc_id(groups_df, "n_shingles", "component_id") == dict(
        enumerate(expected)
    )


def test_finds_all_similar_pairs_of_distinct_sets_across_tiles(spark, texts):
    sets = [get_shingles(text) for text in texts]
    class_ids = {
        i: sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    }
    pairs_df, members_df = similar_pairs(
        make_documents(spark, texts), JoinRule(tile_shingles=2048)
    )
    assert collect_by_doc_id(members_df, "class_id") == class_ids
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(class_ids.values())), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]


def test_prunes_templated_pages_without_losing_matches(spark, monkeypatch):
    traversed_counts = []
    original_traverse = jaccard_join._traverse

    def traverse_spy(sets_df, *args):
        traversed_counts.append(sets_df.count())
        return original_traverse(sets_df, *args)

    monkeypatch.setattr(jaccard_join, "_traverse", traverse_spy)
    # Any two pages share 100 of 130 shingles, and each shares 100 of 115 with the template itself.
    template = " ".join(f"t{i}" for i in range(104))
    rule = JoinRule(tile_shingles=2048)
    pages = [
        " ".join([template, *(f"p{page}.{i}" for i in range(15))]) for page in range(80)
    ]
    groups_df = near_duplicate_groups(make_documents(spark, pages), rule)
    assert collect_by_doc_id(groups_df, "component_id") == {
        page: page for page in range(80)
    }
    assert sum(traversed_counts) < 2 * len(pages)
    pairs_df, _ = similar_pairs(make_documents(spark, [*pages, template]), rule)
    assert sorted(map(tuple, pairs_df.collect())) == [
        (page, 80, 100 / 115) for page in range(80)
    ]


def test_keeps_one_row_per_group(spark):
    rows = [
        (4, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (2, "other"),
        (7, None),
        (8, ""),
        (None, "z"),
    ]
    actual = (
        drop_near_duplicates(make_documents_from_rows(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(rows[2:], key=str)


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.data(),
)
def test_traversal_finds_exactly_the_similar_pairs(sets, data):
    # Multiples of 64 collide on the same signature bits.
    step = data.draw(st.sampled_from([1, 64]))
    tokens = [np.array(sorted(token_set)) * step for token_set in sets]
    split_at = data.draw(st.integers(1, len(sets)))
    actual = similar_sets(
        tokens, np.array([len(token_set) for token_set in sets]), split_at, 60, False
    )
    assert sorted(tuple(sorted(pair[:2])) for pair in actual) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 60)
        and (split_at == len(sets) or a < split_at <= b)
    ]


def test_emits_one_edge_per_near_duplicate():
    tokens = [np.append(np.arange(100), 1000 + i) for i in range(2000)]
    assert len(list(similar_sets(tokens, np.full(2000, 101), 2000, 80, True))) == 1999


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], x) for x in nodes[200:390]),
    ]
    with ScratchSpace(spark, "test") as scratch:
        roots_df = connected_components(
            create_local_relation(spark, edges, "a long, b long"), scratch
        )
        actual = sorted(map(tuple, roots_df.collect()))
    assert actual == [
        (a, b) for a, b in enumerate(label_connected_components(400, edges)) if a != b
    ]
