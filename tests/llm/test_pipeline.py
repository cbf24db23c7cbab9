"""Test that each pipeline stage removes the content it targets and clean documents are retained."""

from __future__ import annotations

import random

import corpus_pipeline
from cashtide.operators.small_tables import create_local_relation
from tests.llm.corpora import generate_text, make_documents_from_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(10)
    clean_texts = [
        f"{generate_text(rng, 40)}\n{generate_text(rng, 40)}" for _ in range(80)
    ]
    benchmark_text = generate_text(rng, 20)
    unique_line = generate_text(rng, 30)
    # The insults are synthetic test data.
    toxic_texts = [
        f"{generate_text(rng, 40)} you nitwit {generate_text(rng, 40)} nitwit"
        for _ in range(20)
    ]
    near_duplicate = clean_texts[1].replace("\n", " ")
    contaminated = f"{generate_text(rng, 30)} {benchmark_text}"
    texts = [
        *clean_texts,
        f"{clean_texts[0]}\n{unique_line}",
        near_duplicate,
        contaminated,
        *toxic_texts,
    ]
    labels = [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)]
    tables = {
        "documents": make_documents_from_rows(spark, enumerate(texts)),
        "labels": create_local_relation(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_relation(
            spark, [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("first_word").collect()
    first_epoch_words = {}
    for chunk in (chunk for chunk in chunks if chunk.epoch == 0):
        first_epoch_words.setdefault(chunk.doc_id, []).extend(chunk.text.split())
    assert first_epoch_words == {
        doc_id: text.split() for doc_id, text in enumerate([*clean_texts, unique_line])
    }
    assert sum(chunk.n_words for chunk in chunks) == 1.5 * (80 * 80 + 30)
