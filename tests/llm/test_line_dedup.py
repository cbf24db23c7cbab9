"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
import re

import pytest

from cashtide.llm import line_dedup
from cashtide.llm.line_dedup import dedup_lines, drop_repeated_lines
from cashtide.llm.scratch import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    apply_random_edits,
    get_executed_plan,
    generate_text,
    make_documents_from_rows,
    split,
)


def brute_force_line_dedup(
    texts: list[str | None], threshold_pct: int
) -> dict[int, tuple]:
    seen, expected = [], {}
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = set(split(line))
            if not words or all(
                100 * len(words & x) < threshold_pct * len(words | x) for x in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        deduped_text = None if text is None else "\n".join(retained_lines)
        expected[doc_id] = deduped_text, len(lines), len(lines) - len(retained_lines)
    return expected


@pytest.mark.parametrize(("percent", "bits"), [(80, 12), (50, 0), (100, 6)])
def test_matches_brute_force_regardless_of_rarity_order(
    spark, many_partitions, percent, bits
):
    rng = random.Random(percent)
    base_lines = [
        generate_text(rng, length, 300)
        for length in (1, 2, 4, 5, 9, 10, 20, 40, 300) * 3
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.choice([0, 1, 2, 4, 9, 60]))
        for _ in range(900)
    ]
    texts = [
        "\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)
    ] + EDGE_CASE_TEXTS * 2
    result_df = dedup_lines(make_documents(spark, texts), percent, bits)
    assert collect_by_doc_id(
        result_df, "text", "n_lines", "n_removed_lines"
    ) == brute_force_line_dedup(texts, percent)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = ["a b c d\n\nb a\td  c c", "a b c d e\nA B C D", "b c d e\nb c d"]
    assert collect_by_doc_id(dedup_lines(make_documents(spark, texts)), "text") == {
        0: "a b c d\n",
        1: "A B C D",
        2: "b c d",
    }


def test_avoids_pairwise_comparison_of_templated_lines(spark):
    # Populated lines match only the unfilled template. Comparing all 9e10 pairs would take many minutes.
    fields_expr = "if(id = 1000, '', concat(' x', id, ' y', id))"
    docs = spark.range(300_000).selectExpr(
        "id doc_id", f"'a b c d e f g h' || {fields_expr} AS text"
    )
    assert sorted(collect_by_doc_id(drop_repeated_lines(docs), "text")) == list(
        range(1000)
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [
        (1, "a b\nc"),
        (1, "a b\nc"),
        (2, "c\n\na b"),
        (3, None),
        (4, " "),
        (5, "c\nd"),
    ]
    actual = (
        drop_repeated_lines(make_documents_from_rows(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [*rows[:2], (3, None), (4, " "), (5, "d")]


def test_plans_avoid_python_udfs_cross_joins_and_per_row_rarity_levels(
    spark, monkeypatch
):
    plans, original_table = [], ScratchSpace.table

    def table_spy(scratch, df):
        plans.append(get_executed_plan(df))
        return original_table(scratch, df)

    monkeypatch.setattr(ScratchSpace, "table", table_spy)
    plans.append(
        get_executed_plan(
            dedup_lines(make_documents(spark, ["a b", "a b"]), rarity_bits=4)
        )
    )
    assert not re.search("Python|Arrow|AS levels|Cartesian|NestedLoop", "".join(plans))


def test_matches_lines_across_both_parity_bitmap_sizes(spark):
    texts = []
    for size in range(52, 84):
        for subset_size in (size - 1, -(-size * 4 // 5), -(-size * 4 // 5) - 1):
            words = [f"w{size}-{subset_size}-{i}" for i in range(size)]
            texts += [" ".join(words), " ".join(words[:subset_size])][
                :: 1 if size % 2 else -1
            ]
    result_df = dedup_lines(make_documents(spark, texts), rarity_bits=16)
    assert collect_by_doc_id(
        result_df, "text", "n_lines", "n_removed_lines"
    ) == brute_force_line_dedup(texts, 80)


def test_resolves_near_duplicates_with_one_row_per_line(spark, monkeypatch):
    row_counts = []
    original_match_heads = line_dedup._matching_list_heads

    def match_heads_spy(scratch, df, *args):
        matched_df = original_match_heads(scratch, df, *args)
        row_counts.append((df.count(), matched_df.count()))
        return matched_df

    monkeypatch.setattr(line_dedup, "_matching_list_heads", match_heads_spy)
    line = " ".join(f"w{i}" for i in range(100))
    docs = make_documents(spark, [f"{line} x{i}" for i in range(30)])
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert list(collect_by_doc_id(drop_repeated_lines(docs), "text")) == [0]
    assert row_counts == [(30, 29)]
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
