"""Test lattice likelihoods against a brute-force enumeration of all segmentations."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cashtide.llm import queries
from cashtide.llm.lattice import Lattice
from cashtide.llm.lm_scoring import PieceModel, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    lower_ascii,
    split,
)

SCORES = {
    b" a": -1.0,
    b"a": -2.0,
    b"b": -1.5,
    b"ab": -1.2,
    b" ab": -3.0,
    b"bab": -2.5,
    b" ": -4.0,
}
MODEL = PieceModel.from_scores(SCORES, end_score=-3.0)
PIECES = list({bytes([byte]): 0 for byte in range(256)} | SCORES)


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    ]
    return [
        [head, *rest]
        for head in prefix_ids
        for rest in enumerate_segmentations(data[len(PIECES[head]) :])
    ]


def probability(pieces: list[int]) -> float:
    return math.exp(MODEL.log_probabilities[pieces].sum())


def compute_marginal_probability(word: str) -> float:
    return sum(map(probability, enumerate_segmentations(f" {word}".encode())))


def test_marginals_and_expected_counts_match_brute_force():
    words = ["a", "abab", "bababb", "é😀", "abxab"]
    counts = np.array([3, 1, 2, 1, 5])
    lattice = Lattice(pa.array(words), MODEL.trie)
    marginals = [compute_marginal_probability(word) for word in words]
    assert lattice.log_marginals(MODEL.log_probabilities) == pytest.approx(
        np.log(marginals)
    )
    expected = np.zeros(len(PIECES) + 1)
    for word, count in zip(words, counts, strict=True):
        for pieces in enumerate_segmentations(f" {word}".encode()):
            np.add.at(
                expected,
                pieces,
                count * probability(pieces) / compute_marginal_probability(word),
            )
    assert lattice.expected_counts(MODEL.log_probabilities, counts) == pytest.approx(
        expected
    )


def test_very_long_word_does_not_underflow():
    (actual,) = Lattice(pa.array(["x" * 70_000]), MODEL.trie).log_marginals(
        MODEL.log_probabilities
    )
    log_probs = MODEL.log_probabilities
    assert actual == pytest.approx(log_probs[ord(" ")] + 70_000 * log_probs[ord("x")])


def test_loading_unigram_model_preserves_scores(tmp_path):
    def encode_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        """Encode one piece in the SentencePiece model protobuf format."""
        piece_bytes = piece.encode()
        fields = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    pieces = (
        encode_piece(piece.decode().replace(" ", "▁"), score)
        for piece, score in SCORES.items()
    )
    (tmp_path / "unigram.model").write_bytes(
        b"".join([encode_piece("<unk>", 0, piece_type=2), *pieces])
    )
    model = PieceModel.from_sentencepiece(str(tmp_path / "unigram.model"))
    expected = PieceModel.from_scores(
        SCORES, end_score=np.median(list(SCORES.values()))
    )
    assert model.log_probabilities == pytest.approx(expected.log_probabilities)


@pytest.mark.parametrize("broadcast_words", [0, 5, 1000])
def test_scores_are_independent_of_broadcast_size(spark, broadcast_words):
    rng = random.Random(4)
    words = ["".join(rng.choices("abAB", k=rng.randint(1, 6))) for _ in range(60)]
    texts = [
        " ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(20)
    ] + EDGE_CASE_TEXTS[:-1]
    tokens = [[*split(lower_ascii(text)), None] for text in texts]
    counts = Counter(
        token
        for doc_id, doc_tokens in enumerate(tokens)
        if doc_id % 3
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    held_out = F.col("doc_id") % 3 == 0
    scored_df = score_documents(
        make_documents(spark, texts), MODEL, held_out, 0, broadcast_words
    )
    actual = collect_by_doc_id(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    for doc_id, doc_tokens in enumerate(tokens):
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        score = sum(
            math.log10(compute_marginal_probability(x) if x else probability([-1]))
            for x in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert actual[doc_id] == pytest.approx(
            (len(doc_tokens), n_known, counts.total(), base_score, score)
        )


def test_refitting_improves_held_out_likelihood_without_leakage(spark):
    def score_held_out(refits: int, other_held_out: str) -> float:
        docs = make_documents(
            spark, ["bab babbab", other_held_out, *["babbab bab bab " * 40] * 9]
        )
        return collect_by_doc_id(
            score_documents(docs, MODEL, F.col("doc_id") < 2, refits), "score"
        )[0]

    refitted_score = score_held_out(2, "a")
    assert refitted_score > score_held_out(0, "a")
    assert refitted_score == pytest.approx(score_held_out(2, "ab " * 500))


def test_prose_scores_higher_than_reversed_text_with_public_vocabulary(
    spark, small_dir, tmp_path
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    scored_df = queries.document_likelihoods(spark, small_dir).filter(
        "held_out AND n_tokens > 20"
    )
    original_scores = collect_by_doc_id(scored_df, "score")
    reversed_text = F.when(
        F.col("doc_id").isin(*original_scores), F.reverse("text")
    ).otherwise(F.col("text"))
    docs.withColumn("text", reversed_text).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    reversed_scores = collect_by_doc_id(
        queries.document_likelihoods(spark, str(tmp_path)), "score"
    )
    assert all(
        reversed_scores[doc_id] < score < 0 for doc_id, score in original_scores.items()
    )
