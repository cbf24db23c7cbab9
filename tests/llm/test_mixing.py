"""Test source mixing against hand-computed targets, a reference schedule and the input texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cashtide.llm import mixing
from cashtide.operators.small_tables import create_local_relation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    make_documents_from_rows,
    split,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 500, "é": 150, None: 340}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    result = mixing.sampled_word_counts(
        mixing.plan_mix(make_documents_from_rows(spark, rows), (3, 1, 2))
    )
    # With a 1500-word budget, B, é and then null are capped at twice their size, leaving 500 for a.
    expected = {"B": 20, "a": 500, "é": 300, None: 680}
    actual = result.collect()
    assert {row.source: row.target for row in actual} == pytest.approx(expected)
    assert {row.source: row.taken for row in actual} == expected
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    rows = [(i, "w " * 100, source) for i, source in enumerate(["a", "b", "c", None])]
    weights = create_local_relation(
        spark, [("a", 1), ("b", 0), (None, 3)], "source string, weight int"
    )
    result = mixing.sampled_word_counts(
        mixing.plan_mix(make_documents_from_rows(spark, rows), weights, budget=0.5)
    )
    assert dict(result.select("source", "taken").collect()) == {
        "a": 50,
        "b": 0,
        "c": 0,
        None: 150,
    }


def test_schedule_follows_van_der_corput_sequence(spark):
    block_counts = {"a": 300, "b": 0, "c": 1, "d": 77, "e": 222}
    block_sources = [
        source for source, count in block_counts.items() for _ in range(count)
    ]
    points = (int(f"{index:010b}"[::-1], 2) for index in range(1024))
    expected, assigned_counts = [], Counter()
    for slot, source in enumerate(
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((source, slot, assigned_counts[source]))
        assigned_counts[source] += 1
        assert (
            abs(
                assigned_counts[source]
                - (slot + 1) * block_counts[source] / len(block_sources)
            )
            < 4
        )
    slots = mixing.schedule_blocks(
        create_local_relation(spark, block_counts.items(), "origin string, blocks long")
    )
    assert [tuple(row) for row in slots.orderBy("slot").collect()] == expected


def test_blocks_are_fully_packed_and_match_source_text(spark, configure):
    rng = random.Random(5)
    texts = [
        generate_text(rng, rng.choice([3, 40, 700])) for _ in range(90)
    ] + EDGE_CASE_TEXTS
    rows = [
        (i, text, rng.choice(["hot"] * 5 + ["a", "b", None]))
        for i, text in enumerate(texts)
    ]
    docs = make_documents_from_rows(spark, [*rows, rows[0]])
    mix = mixing.plan_mix(docs, (3, 1, 2), block_words=64)
    chunks = mixing.mixed_texts(docs, mix).orderBy("slot", "offset").collect()
    words_by_slot = defaultdict(list)
    for chunk in chunks:
        assert chunk.offset == len(words_by_slot[chunk.slot, chunk.source])
        assert (
            split(chunk.text)
            == split(texts[chunk.doc_id])[chunk.first_word :][: chunk.n_words]
        )
        words_by_slot[chunk.slot, chunk.source] += split(chunk.text)
    assert [slot for slot, _ in words_by_slot] == list(range(len(words_by_slot)))
    assert sum(len(words) != 64 for words in words_by_slot.values()) <= 4

    sampled_df = mixing.sampled_word_counts(mix)
    assert sampled_df.filter("taken > 2 * size").isEmpty()
    for _, target, word_count in (
        sampled_df.groupBy("source", "target").agg(F.sum("taken")).collect()
    ):
        assert abs(word_count - target) <= 0.5

    configure("spark.sql.shuffle.partitions", "3")
    repartitioned_mix = mixing.plan_mix(docs.repartition(2), (3, 1, 2), block_words=64)
    assert (
        mixing.mixed_texts(docs, repartitioned_mix).orderBy("slot", "offset").collect()
        == chunks
    )
