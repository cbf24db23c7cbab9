"""Score toxicity with a factorization machine over hashed terms.

Each term has a weight and a latent vector, and every pair of terms in a text contributes the dot
product of their vectors (Rendle, "Factorization Machines", 2010). This captures words that are
harmless on their own but toxic together, such as a negative word and the name of a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.llm.batches import (
    WordSpans,
    byte_class,
    chunk_ranges,
    to_list_array,
    map_chunks,
    mix64,
    concat_ranges,
)
from cashtide.llm.documents import keyed_texts, unpack_row, text_or_empty
from cashtide.llm.scratch import ScratchSpace

THRESHOLD = 0.5

_TERM_BITS = 40
_STEM_BYTES = (4, 6)
_SEPARATORS = byte_class(bytes(code for code in range(128) if not chr(code).isalnum()))
# Length normalisation: a term that occurs once in a text of this many words has feature value 1.
_UNIT_WORDS = 200


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training the factorization machine.

    Feature selection uses at most ``max_labels`` labelled documents. It keeps the
    ``telling_terms`` terms most strongly associated with the toxic label and the ``common_terms``
    most frequent terms, which may matter only in interactions. The model is then fitted on the
    driver using the selected terms and at most ``max_documents`` of those documents. Both samples
    are hash-based.
    """

    max_labels: int = 500_000
    max_documents: int = 30_000
    telling_terms: int = 2048
    common_terms: int = 512
    factors: int = 8
    steps: int = 2000
    batch_size: int = 128
    weight_rate: float = 0.7
    factor_rate: float = 0.05
    weight_penalty: float = 3e-5
    factor_penalty: float = 2e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: sorted term hashes, each with a weight and a row of latent factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _features(texts, self.terms)

        def sum_by_text(contributions: np.ndarray) -> np.ndarray:
            return np.bincount(rows, contributions, len(texts))

        logits = self.bias + sum_by_text(self.weights[columns] * values)
        for factor in self.factors.T:
            products = factor[columns] * values
            logits += (sum_by_text(products) ** 2 - sum_by_text(products**2)) / 2
        return _sigmoid(logits)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> FactorizationMachine:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. If there are no
    labels, the model scores every text as non-toxic.
    """
    labels_by_id = labels.filter("toxic IN (0, 1)").groupBy(F.col("doc_id").alias("id"))
    doc_labels = labels_by_id.agg(F.max("toxic").cast("int").alias("toxic"))
    # The label sample is bounded, so broadcast it to avoid shuffling the texts.
    label_sample = doc_labels.orderBy(F.xxhash64(F.lit(settings.seed), "id")).limit(
        settings.max_labels
    )
    texts = keyed_texts(docs).join(
        F.broadcast(label_sample), F.col("doc.id") == F.col("id")
    )
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        labelled = scratch.table(texts)
        terms, llr_scores = _choose_terms(
            scratch.table(_term_counts(labelled)), settings
        )
        return _fit_proximal_adagrad(
            terms,
            llr_scores,
            _collect_training_sample(labelled, terms, settings),
            settings,
        )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, computed from the text alone without a shuffle.

    Null or empty text is scored using only the bias term.
    """
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return unpack_row(
        _score_rows(docs, model), score=F.col("score"), predicted=predicted
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return unpack_row(_score_rows(docs, model).filter(F.col("score") < threshold))


def _score_rows(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunk_scores = (
            model.scores(texts[start:end]) for start, end in chunk_ranges(texts)
        )
        return pa.array(np.concatenate([[], *chunk_scores]))

    return docs.select(
        F.struct("*").alias("row"), score(text_or_empty()).alias("score")
    )


def _term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (text index, hash) key per word and stem, and each text's word count."""
    words = WordSpans(pc.utf8_lower(texts), _SEPARATORS)
    row_prefixes = words.owners() << _TERM_BITS
    lengths = words.ends - words.starts

    def pack_keys(hashes: np.ndarray) -> np.ndarray:
        return row_prefixes | (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64)

    stem_keys = (
        pack_keys(mix64(words.hashes(size)))[lengths >= size] for size in _STEM_BYTES
    )
    return np.concatenate([pack_keys(words.hashes()), *stem_keys]), words.counts


def _features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document-term matrix over the sorted ``terms`` as COO rows, columns and values.

    Values are the square root of the length-normalised term frequency, so that chance matches do
    not inflate the scores of long texts.
    """
    occurrences, n_words = _term_occurrences(texts)
    prefilter = np.zeros(1 << 16, dtype=bool)
    prefilter[terms & 0xFFFF] = True
    keys, counts = np.unique(
        occurrences[prefilter[occurrences & 0xFFFF]], return_counts=True
    )
    rows, hashes = np.divmod(keys, 1 << _TERM_BITS)
    columns = terms.searchsorted(hashes)
    in_vocab = np.append(terms, -1)[columns] == hashes
    values = np.sqrt(counts * 2 * _UNIT_WORDS / (n_words[rows] + _UNIT_WORDS))
    return rows[in_vocab], columns[in_vocab], values[in_vocab]


def _term_counts(labelled: DataFrame) -> DataFrame:
    """Count total (``n``) and ``toxic`` documents for each term found in multiple documents."""

    def count_terms(chunk: pa.RecordBatch) -> tuple:
        keys, _ = np.unique(_term_occurrences(chunk["text"])[0], return_counts=True)
        rows, hashes = np.divmod(keys, 1 << _TERM_BITS)
        terms, term_idx = np.unique(hashes, return_inverse=True)
        return (
            terms,
            np.bincount(term_idx),
            np.bincount(term_idx, chunk["toxic"].to_numpy()[rows]),
        )

    partial_counts = map_chunks(
        labelled.select("text", "toxic"), count_terms, "term long, n long, toxic double"
    )
    sums = F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    return partial_counts.groupBy("term").agg(*sums).filter("n > 1")


def _choose_terms(
    counts: DataFrame, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and each term's log-likelihood ratio (LLR) for toxicity."""
    base_rate = counts.agg(F.try_divide(F.sum("toxic"), F.sum("n"))).first()[0] or 0.0
    toxic = F.col("toxic")
    non_toxic = F.col("n") - F.col("toxic")
    llr = sum(
        F.zeroifnull(observed * F.log(F.try_divide(observed, F.col("n") * prior)))
        for observed, prior in ((toxic, base_rate), (non_toxic, 1 - base_rate))
    )
    scored = counts.withColumn(
        "evidence", F.when(toxic > F.col("n") * base_rate, llr).otherwise(0.0)
    )
    predictive = scored.orderBy(F.desc("evidence"), "term").limit(
        settings.telling_terms
    )
    frequent = scored.orderBy(F.desc("n"), "term").limit(settings.common_terms)
    llr_by_term = dict(
        sorted(predictive.union(frequent).select("term", "evidence").collect())
    )
    return np.array(list(llr_by_term), dtype=np.int64), np.abs(
        list(llr_by_term.values())
    )


def _collect_training_sample(
    labelled: DataFrame, terms: np.ndarray, settings: TrainingSettings
) -> pa.Table:
    """Collect labels and sparse features for the lowest-hash documents, sorted by hash."""

    def vectorize(chunk: pa.RecordBatch) -> tuple:
        rows, columns, values = _features(chunk["text"], terms)
        lengths = np.bincount(rows, minlength=len(chunk))
        features = to_list_array(columns.astype(np.int32), lengths), to_list_array(
            values.astype(np.float32), lengths
        )
        return chunk["draw"], chunk["toxic"], *features

    hashed = labelled.select(
        F.xxhash64(F.lit(settings.seed), "doc").alias("draw"), "toxic", "text"
    )
    sample_keys = (
        hashed.select("draw").distinct().orderBy("draw").limit(settings.max_documents)
    )
    sample = hashed.join(F.broadcast(sample_keys), "draw")
    schema = "draw long, toxic int, columns array<int>, values array<float>"
    return map_chunks(sample, vectorize, schema).distinct().toArrow().sort_by("draw")


def _fit_proximal_adagrad(
    terms: np.ndarray,
    llr_scores: np.ndarray,
    sample: pa.Table,
    settings: TrainingSettings,
) -> FactorizationMachine:
    """Minimise the regularised logistic loss with proximal AdaGrad.

    Both penalties shrink uninformative terms to zero. Terms with a higher log-likelihood ratio get
    larger weight updates and weaker effective regularisation, which limits overfitting to rare
    words.
    """
    labels = sample["toxic"].to_numpy()
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(sample["columns"]).to_numpy())
    )
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    rng = np.random.default_rng(settings.seed)
    gradient_scale = 0.1 + np.sqrt(llr_scores / max(llr_scores.max(initial=0), 1))
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 9))
    weights = np.zeros(len(terms), dtype=np.float32)
    factors = rng.normal(0, 0.03, (len(terms), settings.factors)).astype(np.float32)
    weight_accum = np.full_like(weights, 1e-4)
    factor_accum = np.full_like(weights, 1e-4)
    for _ in range(settings.steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=settings.batch_size)
        lengths = offsets[batch + 1] - offsets[batch]
        entry_idx = concat_ranges(offsets[batch], lengths)
        x = np.zeros((len(batch), len(terms)), dtype=np.float32)
        x[np.repeat(np.arange(len(batch)), lengths), columns[entry_idx]] = values[
            entry_idx
        ]
        factor_sums, x_squared = x @ factors, x * x
        interactions = (
            (factor_sums**2).sum(axis=1) - x_squared @ (factors**2).sum(axis=1)
        ) / 2
        predicted = _sigmoid(bias + x @ weights + interactions)
        errors = ((predicted - labels[batch]) / len(batch)).astype(np.float32)
        bias -= 2 * errors.sum()

        gradient = errors @ x
        weight_accum += gradient**2
        step_size = settings.weight_rate / np.sqrt(weight_accum)
        weights -= step_size * gradient_scale * gradient
        weights *= _shrinkage(np.abs(weights), step_size * settings.weight_penalty)

        gradient = (
            x.T @ (errors[:, None] * factor_sums)
            - (errors @ x_squared)[:, None] * factors
        )
        factor_accum += (gradient**2).mean(axis=1)
        step_size = settings.factor_rate / np.sqrt(factor_accum)
        factors -= step_size[:, None] * gradient
        norms = np.linalg.norm(factors, axis=1)
        factors *= _shrinkage(norms, step_size * settings.factor_penalty)[:, None]
    nonzero = (weights != 0) | factors.any(axis=1)
    return FactorizationMachine(
        terms[nonzero], float(bias), weights[nonzero], factors[nonzero]
    )


def _shrinkage(norms: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the multipliers that soft-threshold each norm by its threshold."""
    return np.maximum(norms - thresholds, 0) / np.maximum(norms, 1e-12)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
