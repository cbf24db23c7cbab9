"""Test exact queries against reference SQL, and every operator and stage on edge-case inputs."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from cashtide.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    line_dedup,
    lm_scoring,
    mixing,
    personal_data,
    queries,
    queries_sql,
    secret_scan,
    substring_dedup,
    toxicity,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_from_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
}

LONG_TEXT = "\n".join(
    f"line {i} of a long made-up text with {i % 7} words" for i in range(3000)
)
EDGE_CASE_ROWS = [
    (None, LONG_TEXT, None),
    (None, None, None),
    (5, LONG_TEXT, "a"),
    (5, "other", "a"),
]
EDGE_CASE_ROWS += [(6, "said twice", "b")] * 2 + [
    (*row, "b") for row in enumerate(EDGE_CASE_TEXTS, start=7)
]


def toxicity_of(docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    model = toxicity.fit_toxicity(docs, labels, toxicity.TrainingSettings(steps=5))
    return toxicity.score_toxicity(docs, model)


OPERATORS = {
    "substrings": substring_dedup.dedup_substrings,
    "personal data": lambda docs: personal_data.redact_personal_data(docs, None),
    "decontamination": lambda docs: decontamination.flag_contaminated(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    ),
    "likelihood": lambda docs: lm_scoring.score_documents(
        docs, lm_scoring.PieceModel.from_scores({b" a": -1.0}, -2.0), refits=1
    ),
    "mixing": lambda docs: mixing.sampled_word_counts(
        mixing.plan_mix(docs, [1, 2])
    ).drop("taken"),
    "secrets": lambda docs: secret_scan.redact_secrets(docs, None),
    "fingerprints": fingerprints.add_fingerprints,
    "jaccard join": jaccard_join.near_duplicate_groups,
    "toxicity": toxicity_of,
    "lines": lambda docs: line_dedup.dedup_lines(docs, rarity_bits=12),
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        assert_same_rows(
            query(spark, small_dir), connection.sql(SQL_BY_QUERY[query]).fetchall()
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name):
    result = OPERATORS[name](
        with_clashing_columns(make_documents_from_rows(spark, EDGE_CASE_ROWS))
    )
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    )
    first, second = (row for row in rows if row.doc_id == 6)
    assert first == second
    if "lang" in result.columns:
        assert all(row[column] == column for row in rows for column in CLASHING_COLUMNS)

    empty_result = OPERATORS[name](
        with_clashing_columns(make_documents_from_rows(spark, []))
    )
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_inputs(spark, small_dir, rows):
    docs = with_clashing_columns(make_documents_from_rows(spark, rows))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        assert bool(result.collect()) == bool(rows)
        assert name == "source_mixing" or result.dtypes == docs.dtypes
