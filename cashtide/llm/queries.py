"""Queries that run each operator on a corpus folder with production settings.

The folder contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    lm_scoring,
    mixing,
    substring_dedup,
    toxicity,
)
from cashtide.llm.documents import in_fold, read_table

SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY_FILE = "piece_bpe_32k.model"
TOXICITY_TEST_FOLD = 0
LIKELIHOOD_TEST_FOLD = 1


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and retained text hash."""
    deduped = substring_dedup.dedup_substrings(_read_texts(spark, folder))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, overlap word count and matched benchmark items."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contaminated(
        _read_texts(spark, folder), benchmark
    ).drop("text")


def document_likelihoods(
    spark: SparkSession, folder: str, vocab_path: str | None = None
) -> DataFrame:
    """Return each document's subword-lattice likelihood, with one fold held out from training.

    ``vocab_path`` is a SentencePiece model file, loaded from ``TOKENIZER_DIR`` by default.
    """
    path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = lm_scoring.PieceModel.from_sentencepiece(path)
    return lm_scoring.score_documents(
        _read_texts(spark, folder), model, in_fold(LIKELIHOOD_TEST_FOLD)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and the target word count of its source."""
    docs = read_table(spark, folder, "documents")
    return mixing.sampled_word_counts(mixing.plan_mix(docs, SOURCE_WEIGHTS))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate group."""
    return jaccard_join.near_duplicate_groups(_read_texts(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, folder), toxicity_model(spark, folder)
    )
    held_out = in_fold(TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """Fit the factorization machine on the labelled documents outside the test fold."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))
    return toxicity.fit_toxicity(_read_texts(spark, folder), labels)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(_read_texts(spark, folder))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
