"""Score documents by their marginal likelihood under a unigram subword language model.

A text's probability is the sum over all of its segmentations into pieces of an existing vocabulary
(Kudo, "Subword Regularization", 2018). Pieces never cross word boundaries, so the sum factorises
over words: each distinct word's lattice is scored once, and Spark sums the word scores per text.

Tokenisation lower-cases A to Z, splits on ASCII whitespace and appends an end token.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.llm.batches import WordSpans, to_list_array, map_chunks
from cashtide.llm.documents import text_or_empty
from cashtide.llm.lattice import Lattice, PieceTrie
from cashtide.llm.scratch import ScratchSpace

# Limits on the number and byte length of the frequent words to broadcast. All other words go
# through a join, where they are too rare to cause skew.
BROADCAST_WORDS = 1 << 17
_BROADCAST_WORD_BYTES = 64

_LATTICE_CHUNK_BYTES = 1 << 19
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class PieceModel:
    """Unigram model holding the natural log-probability of each piece, with the end token last."""

    trie: PieceTrie
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float], end_score: float) -> PieceModel:
        """Build a model by normalising piece log-scores. A leading space marks the start of a word.

        Missing single bytes are added with the lowest score, so no text has zero probability.
        """
        min_score = min(scores.values(), default=end_score)
        all_scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        log_scores = np.array([*all_scores.values(), end_score])
        return cls(
            PieceTrie.of(list(all_scores)), log_scores - np.logaddexp.reduce(log_scores)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram models store log-probabilities. BPE models store integer merge ranks instead,
        which are converted to probabilities using Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in special_checks)
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        if np.array_equal(scores, np.rint(scores)):
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 100.0)
        pieces = (sp.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls.from_scores(
            dict(zip(pieces, scores, strict=True)), float(np.median(scores))
        )


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column | None = None,
    refits: int = 2,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return each input row's log10 text probability as ``score``, with a word-level baseline.

    The vocabulary is fixed. Its scores are fitted to the rows that are not ``held_out`` with
    ``refits`` expectation-maximisation steps; 0 leaves them unchanged. ``base_score`` sums
    ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over tokens, where ``c`` is the token's training
    count, ``N`` is the number of training tokens (``train_tokens``) and ``V`` is the number of
    distinct ones. ``n_known`` counts how many of the row's ``n_tokens`` have ``c > 0``.

    A null or empty text contains only the end token. Duplicate rows are counted separately, and a
    null ``held_out`` is treated as false. With no training rows, the original scores are used.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )
    n_end_tokens = texts.filter(~F.col("held_out")).count()
    with ScratchSpace(docs.sparkSession, "lm-scoring") as scratch:
        counts = scratch.table(_word_counts(texts))
        train_counts = counts.filter("count > 0")
        n_words, n_distinct = train_counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        for _ in range(refits):
            model = refit(model, train_counts, n_end_tokens)
        n_tokens = n_words + n_end_tokens
        denom = n_tokens + 0.5 * (n_distinct + (n_end_tokens > 0) + 1)
        lexicon = scratch.table(
            _word_scores(counts, model)
            .withColumn("n_known", (F.col("count") > 0).cast("double"))
            .withColumn("base_score", F.log10((F.col("count") + 0.5) / denom))
        )
        sums = _sum_over_words(texts, lexicon, broadcast_words, scratch)
        return checkpoint(
            sums.select(
                "doc_id",
                "held_out",
                (F.col("n_words") + 1).alias("n_tokens"),
                (F.col("n_known") + int(n_end_tokens > 0))
                .cast("long")
                .alias("n_known"),
                F.lit(n_tokens).cast("long").alias("train_tokens"),
                (F.col("base_score") + math.log10((n_end_tokens + 0.5) / denom)).alias(
                    "base_score"
                ),
                (F.col("score") + model.log_probabilities[-1] / math.log(10)).alias(
                    "score"
                ),
            )
        )


def refit(model: PieceModel, counts: DataFrame, n_end_tokens: int) -> PieceModel:
    """Run one expectation-maximisation step on a DataFrame of ``word`` and ``count``.

    The current probabilities act as a prior with a total pseudo-count equal to the vocabulary
    size, so no probability drops to zero.
    """

    def e_step(chunk: pa.RecordBatch) -> tuple:
        lattice = Lattice(chunk["word"], model.trie)
        piece_counts = lattice.expected_counts(
            model.log_probabilities, chunk["count"].to_numpy()
        )
        return np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]

    partial_counts = map_chunks(
        counts, e_step, "piece long, uses double", _LATTICE_CHUNK_BYTES
    )
    piece_totals = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    piece_counts = np.exp(model.log_probabilities) * len(model.log_probabilities)
    piece_counts[piece_totals["piece"].to_numpy()] += piece_totals["uses"].to_numpy()
    piece_counts[-1] += n_end_tokens
    return replace(model, log_probabilities=np.log(piece_counts / piece_counts.sum()))


def _word_counts(texts: DataFrame) -> DataFrame:
    """Return every distinct ``word`` in the corpus with its ``count`` in the training rows."""

    def count_words(chunk: pa.RecordBatch) -> tuple:
        words = WordSpans(pc.ascii_lower(chunk["text"]))
        encoded = words.strings().dictionary_encode()
        train_mask = np.repeat(
            ~chunk["held_out"].to_numpy(zero_copy_only=False), words.counts
        )
        word_ids = encoded.indices.to_numpy()[train_mask]
        return encoded.dictionary, np.bincount(
            word_ids, minlength=len(encoded.dictionary)
        )

    partial_counts = map_chunks(
        texts.drop("doc_id"), count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _word_scores(counts: DataFrame, model: PieceModel) -> DataFrame:
    def score_words(chunk: pa.RecordBatch) -> tuple:
        marginals = Lattice(chunk["word"], model.trie).log_marginals(
            model.log_probabilities
        )
        return chunk["word"], chunk["count"], marginals / math.log(10)

    schema = "word string, count long, score double"
    return map_chunks(counts, score_words, schema, _LATTICE_CHUNK_BYTES)


def _sum_over_words(
    texts: DataFrame, lexicon: DataFrame, broadcast_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's ``n_words`` and the lexicon values summed over its words."""
    short_words = lexicon.filter(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        short_words.filter(
            F.col("count") > _frequency_cutoff(short_words, broadcast_words)
        )
        .drop("count")
        .toArrow()
    )

    def sum_frequent(chunk: pa.RecordBatch) -> tuple:
        words = WordSpans(pc.ascii_lower(chunk["text"]))
        tokens, row_idx = words.strings(), words.owners()
        lookup_idx = (
            pc.index_in(tokens, frequent_bc.value["word"]).fill_null(-1).to_numpy()
        )
        is_rare = lookup_idx < 0
        sums = (
            np.bincount(
                row_idx, np.append(frequent_bc.value[name], 0.0)[lookup_idx], len(chunk)
            )
            for name in _SUM_COLUMNS
        )
        rare_words = to_list_array(
            tokens.filter(is_rare), np.bincount(row_idx[is_rare], minlength=len(chunk))
        )
        return chunk["doc_id"], chunk["held_out"], words.counts, rare_words, *sums

    schema = "doc_id long, held_out boolean, n_words long, rare array<string>, "
    partial_sums = map_chunks(
        texts, sum_frequent, schema + ", ".join(f"{x} double" for x in _SUM_COLUMNS)
    )
    rows = scratch.table(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(lexicon, "word")
        .groupBy("row")
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("rest")
        )
    )
    return rows.join(rare_sums, "row", "left").withColumns(
        {name: F.col(name) + F.zeroifnull(f"rest.{name}") for name in _SUM_COLUMNS}
    )


def _frequency_cutoff(lexicon: DataFrame, max_words: int) -> int:
    """Return the lowest count exceeded by at most ``max_words`` words, or -1 if all words fit."""
    histogram = lexicon.groupBy("count").agg(F.count("*").alias("words"))
    running_total = 0
    for count, n_words in (
        histogram.orderBy(F.desc("count")).limit(max_words + 1).collect()
    ):
        running_total += n_words
        if running_total > max_words:
            return count
    return -1
