"""Detect credentials in text, using a random forest to filter out false positives.

Regexes generate candidate secrets: values assigned to sensitive names, tokens with well-known
prefixes, passwords in URLs and long contiguous strings. Most are placeholders, identifiers or
checksums. A random forest trained on labelled findings classifies them by length, character class
transitions, dictionary coverage, path and surrounding words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.llm import spans
from cashtide.llm.documents import (
    document_key,
    or_empty,
    unpack_row,
    text_or_empty,
    join_doc_attributes,
)
from cashtide.llm.spans import CandidateGenerator

THRESHOLD = 0.5

_SECRET_KEYWORDS = "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
# Prefixes that issuers add to their tokens so that secret scanners can recognise them.
_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|eyJ"

GENERATORS = {
    "private_key": CandidateGenerator(
        "secret", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++", "-"
    ),
    "prefixed": CandidateGenerator(
        "secret",
        rf"(?<![A-Za-z0-9])(?:{_PREFIXES})[\w-]{{12,}}+(?:\.[\w-]{{8,}}+)*+",
        "[_-]|[KS]IA|Iza|yJ",
    ),
    "url_password": CandidateGenerator(
        "secret", r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]++(?=@)", "[:=]"
    ),
    "assigned": CandidateGenerator(
        "secret",
        rf"""(?<=[:=] ?["']?)(?<=(?i:{_SECRET_KEYWORDS})["']? ?[:=] ?["']?)[^\s"',;]{{6,}}+""",
        "[:=]",
    ),
    "long_run": CandidateGenerator(
        "secret",
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}*?[0-9]){_TOKEN_CHAR}{{20,}}+={{0,2}}",
        "[0-9]",
    ),
}

# Substrings common in identifiers, placeholders and English words but rare in random strings.
DICTIONARY = (
    "access account admin and api app auth base build cache change class client code com config "
    "content data default demo dev dummy env example fake false file for from get handler here "
    "home http index info ing insert item key lib list local main manager model name new none not "
    "null object page pass path placeholder private prod project public read release replace "
    "request required sample secret server service session set settings src store string system "
    "temp test the this time tion todo token true type update user util value version view with "
    "word xxx your"
).split()

_PATH_CUES = (
    r"test|spec|fixture|mock",
    r"example|sample|demo|docs?\b|readme|\.md$",
    r"env|conf|settings|secret|deploy|\.(ya?ml|ini|properties|toml)$",
    r"lock|vendor|\.(sum|svg|min\.js)$",
)
_WORD_CUES = (
    rf"({_SECRET_KEYWORDS}|bearer)\W*$",
    rf"{_SECRET_KEYWORDS}|bearer",
    r"sha\d*\b|md5|hash|checksum|digest|commit|integrity|etag|revision|uuid|id\b|base64",
    r"example|sample|dummy|placeholder|e\.g\.|public",
    r"""["']$""",
    r"[:=]\W*$",
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest classifier and the dictionary used to build its features."""

    forest: RandomForestClassificationModel
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return candidate secrets with their ``doc``, ``path``, ``value`` and context.

    ``path_col`` names the column holding each text's source path; null is treated as empty. For
    nested candidates only the widest is kept, with ties going to the most specific generator.
    """
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path")
    texts = docs.select(document_key(), path, text_or_empty().alias("text"))
    specificity = F.array_position(F.lit(list(GENERATORS)), F.col("generator"))
    window = Window.partitionBy("doc", "path").orderBy(
        "start", F.desc("end"), specificity
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.find_candidates(texts, GENERATORS)
        .withColumn("adds", F.col("end") > F.zeroifnull(prev_max_end))
        .filter("adds")
        .drop("adds")
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 100_000,
    seed: int = 0,
) -> SecretModel | None:
    """Train on ``find_candidates`` rows with a ``label``: 1 for a secret, 0 for a false positive.

    Samples up to ``max_findings`` rows by hash, ignoring other labels. Returns None unless the
    sample contains both classes.
    """
    sample = checkpoint(
        findings.filter("label IN (0, 1)")
        .orderBy(F.xxhash64(F.lit(seed), "doc", "path", "start"))
        .limit(max_findings)
        .select(_features(dictionary), F.col("label").cast("double"))
    )
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=9, seed=seed).fit(sample)
    return SecretModel(forest, dictionary)


def scan_secrets(
    docs: DataFrame, model: SecretModel | None, path_col: str = "source"
) -> DataFrame:
    """Score each candidate secret.

    Returns ``doc``, ``path``, ``generator``, ``kind``, offsets, ``score`` and ``is_secret``, but
    not the matched values. Without a model, every candidate scores 1 and is flagged as a secret.
    """
    scored = find_candidates(docs, path_col).withColumn("score", F.lit(1.0))
    if model:
        predictions = model.forest.transform(
            scored.select("*", _features(model.dictionary))
        )
        scored = predictions.withColumn("score", vector_to_array("probability")[1])
    is_secret = (F.col("score") >= THRESHOLD).alias("is_secret")
    return scored.select(
        "doc", "path", "generator", "kind", "start", "end", "score", is_secret
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel | None, path_col: str = "source"
) -> DataFrame:
    """Replace detected secrets with ``[SECRET]``. Null texts stay null."""
    rows = join_doc_attributes(
        docs,
        spans.merge_redaction_spans(
            scan_secrets(docs, model, path_col).filter("is_secret")
        ),
    )
    return unpack_row(
        rows, text=spans.apply_redactions(F.col("row.text"), F.col("cuts"))
    )


def secret_report(
    docs: DataFrame, model: SecretModel | None, path_col: str = "source"
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_candidates``, ``n_secrets`` and sorted ``secrets``.

    Null texts have no candidates. If a document appears under multiple paths, each candidate gets
    its highest score across them.
    """
    secret = F.when(
        F.col("score") >= THRESHOLD, F.struct("start", "end", "generator", "score")
    )
    findings = (
        scan_secrets(docs, model, path_col)
        .groupBy("doc", "start", "end", "generator")
        .agg(F.max("score").alias("score"))
        .groupBy("doc")
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list(secret)).alias("secrets"),
        )
    )
    return join_doc_attributes(docs, findings).select(
        F.col("doc.id").alias("doc_id"),
        F.zeroifnull("n").alias("n_candidates"),
        F.size(or_empty("secrets")).cast("long").alias("n_secrets"),
        or_empty("secrets").alias("secrets"),
    )


def _features(dictionary: Sequence[str]) -> Column:
    value, length = F.col("value"), F.length("value")
    word_patterns = sorted(map(re.escape, dictionary), key=len, reverse=True)
    char_class_runs = F.regexp_count(
        value, F.lit("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++")
    )
    line_prefix = F.lower(F.substring_index("before", "\n", -1))
    features = [
        *(F.col("generator") == name for name in GENERATORS),
        length,
        char_class_runs / length,
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(16)),
        *(
            spans.matched_char_ratio(pattern, value)
            for pattern in ("[a-z]", "[A-Z]", "[0-9]", "[0-9a-fA-F]")
        ),
        spans.matched_char_ratio(r"(.)(?=\1)", value),
        spans.matched_char_ratio("|".join(word_patterns), F.lower(value)),
        value.rlike(r"^[$<{%]|[(\[]"),
        *(F.lower("path").rlike(cue) for cue in _PATH_CUES),
        *(line_prefix.rlike(cue) for cue in _WORD_CUES),
        F.lower("after").rlike(r"^\.[a-z]{2,4}\b|example|placeholder|replace"),
    ]
    return spans.feature_vector(features).alias("features")
