"""Test the factorization machine toxicity classifier on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cashtide.llm import queries
from cashtide.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from cashtide.operators.small_tables import create_local_relation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)


def make_labels(spark, rows):
    return create_local_relation(spark, rows, "doc_id long, toxic int")


def test_learns_pairwise_feature_interactions(spark):
    rng = random.Random(9)
    # Synthetic XOR data: no single word predicts the label, so a linear model cannot fit it.
    cases = [("filthy", "martians", 1), ("filthy", "socks", 0), ("dear", "martians", 0)]
    cases = [rng.choice([*cases, ("dear", "socks", 1)]) for _ in range(1200)]
    texts = [
        f"{generate_text(rng, 30)} {a} {generate_text(rng, 30)} {b} {generate_text(rng, 30)}"
        for a, b, _ in cases
    ]
    labels = np.array([label for *_, label in cases])
    train_labels = make_labels(spark, enumerate(labels[:1000].tolist()))
    scores = fit_toxicity(make_documents(spark, texts), train_labels).scores(
        pa.array(texts[1000:])
    )
    assert np.mean((scores >= 0.5) == labels[1000:]) > 0.95


def test_held_out_accuracy(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02


def test_handles_edge_case_labels_and_texts(spark):
    texts = [
        f"{word} text {i}"
        for i in range(20)
        for word in ("nasty", "nice", "calm", "mild")
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(len(texts))] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    docs = make_documents(spark, texts + EDGE_CASE_TEXTS)
    model = fit_toxicity(
        docs,
        make_labels(spark, label_rows),
        TrainingSettings(max_documents=60, steps=300),
    )
    scores = collect_by_doc_id(score_toxicity(docs, model), "score")
    assert all(0 <= score <= 1 for score in scores.values())
    assert {i for i in range(len(texts)) if scores[i] >= 0.5} == set(
        range(0, len(texts), 4)
    )
    assert set(collect_by_doc_id(drop_toxic(docs, model), "text")) == {
        i for i in scores if scores[i] < 0.5
    }


def test_keeps_all_documents_when_trained_without_labels(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    assert drop_toxic(docs, fit_toxicity(docs, make_labels(spark, []))).count() == len(
        EDGE_CASE_TEXTS
    )
