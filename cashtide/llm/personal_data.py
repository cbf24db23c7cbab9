"""Finding and redacting personal data with strict rules and gradient-boosted trees.

Well-formed emails, IP addresses, card numbers and international phone numbers are always found.
Looser generators propose many more spans, which may overlap: spelled-out emails, national phone
numbers, IPv6 addresses, short card numbers. Boosted trees judge those by their format and context,
and a threshold calibrated per kind on held-out candidates decides.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.llm import spans
from cashtide.llm.documents import (
    NUM_FOLDS,
    keyed_texts,
    or_empty,
    unpack_row,
    join_doc_attributes,
)
from cashtide.llm.spans import CandidateGenerator

KINDS = ("email", "ip", "card", "phone")

_DIGIT = "[0-9]"
_LOCAL = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)"

STRICT_GENERATORS = {
    "email": CandidateGenerator(
        "email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}(?:\.{_HOST})++", "@"
    ),
    "ip": CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT),
    "card": CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _DIGIT),
    "phone": CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _DIGIT),
}
LOOSE_GENERATORS = {
    "spelled_email": CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_HOST}(?:{_DOT}{_HOST})++",
        r"[ \[(](?:at[\])]|AT[ \])]|@ |dot[ \])]|DOT[ \])])",
    ),
    "ipv6": CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", _DIGIT
    ),
    "defanged_ip": CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:[\[(]\.[\])][0-9]{1,3}){3}", _DIGIT
    ),
    "grouped_card": CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4,6}){2,3}(?![0-9])", _DIGIT
    ),
    "national_phone": CandidateGenerator(
        "phone",
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?![\w])",
        _DIGIT,
    ),
}

# Digit groups and separators, counted as features.
_COUNT_PATTERNS = ("[0-9]++", " ", r"\.", "-", ":", "::", r"[\[(]")

# Context keywords that indicate whether or not a nearby number is PII.
_CONTEXT_CUES = (
    r"\b(call|tel|phone|mobile|cell|fax|dial|reach|text|telefon|téléphone|teléfono)",
    r"\b(card|visa|mastercard|amex|credit|debit|charge|karte|carte|tarjeta)",
    r"(mail|contact|write|send|kontakt|courriel|correo)",
    r"\b(ip|address|host|client|login|connect|server)",
    r"\b(order|invoice|isbn|serial|sku|ref|item|part|ticket|tracking|version|build|id)\b",
    r"\b(date|on|since|year|pages?|time|price|total|sum|eur|usd|population)\b|[$€£%]",
)


@dataclass(frozen=True)
class SpanModel:
    """A GBT classifier and, for each kind, the minimum score to accept a loose candidate."""

    trees: GBTClassificationModel
    thresholds: Mapping[str, float]


def fit_span_model(
    annotated: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 100_000,
    seed: int = 0,
) -> SpanModel | None:
    """Learn from documents whose personal data is listed in ``spans``, by ``start`` and ``end``.

    At most ``max_candidates`` candidates are used, drawn by hash. Those of a fifth of the
    documents are held out, and each kind gets the lowest threshold of at least 0.5 that reaches
    the ``precision`` on them; a kind that never does adds nothing. Without both true and false
    candidates there is nothing to learn, and the result is None.
    """
    candidates = spans.find_candidates(keyed_texts(annotated), LOOSE_GENERATORS)
    sample = checkpoint(
        _with_features(spans.label_candidates(candidates, annotated))
        .orderBy(F.xxhash64(F.lit(seed), "doc", "generator", "start"))
        .limit(max_candidates)
    )
    held_out = F.pmod(F.xxhash64("doc"), F.lit(NUM_FOLDS)) == 0
    if sample.filter(~held_out).select("label").distinct().count() < 2:
        return None
    classifier = GBTClassifier(maxIter=12, maxDepth=6, stepSize=0.3, seed=seed)
    gbt_model = classifier.fit(sample.filter(~held_out))
    thresholds = (
        _score_candidates(sample.filter(held_out), gbt_model)
        .withColumn("level", F.explode(F.sequence(F.lit(50), F.lit(99))))
        .filter("score >= level / 100")
        .groupBy("kind", "level")
        .agg(F.avg("label").alias("precision"))
        .filter(F.col("precision") >= precision)
        .groupBy("kind")
        .agg(F.min("level") / 100)
    )
    return SpanModel(gbt_model, dict(thresholds.collect()))


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Return one row per PII span: ``doc``, ``kind``, ``start``, ``end``, ``strict``, ``score``.

    Strict spans score 1 and are the only ones returned without a model. Loose spans contained in
    another span are dropped as redundant.
    """
    generators = STRICT_GENERATORS | (LOOSE_GENERATORS if model else {})
    candidates = checkpoint(spans.find_candidates(keyed_texts(docs), generators))
    candidates = candidates.withColumn(
        "strict", F.col("generator").isin(*STRICT_GENERATORS)
    )
    columns = "doc", "kind", "start", "end", "strict"
    validated = candidates.filter(F.col("strict") & _is_well_formed())
    strict_spans = validated.select(*columns, F.lit(1.0).alias("score"))
    if model is None:
        return strict_spans
    threshold = F.coalesce(
        *(
            F.when(F.col("kind") == kind, min_score)
            for kind, min_score in model.thresholds.items()
        ),
        F.lit(float("inf")),
    )
    loose_spans = _score_candidates(
        _with_features(candidates.filter(~F.col("strict"))), model.trees
    )
    window = Window.partitionBy("doc").orderBy(
        "start", F.desc("end"), F.desc("strict"), "kind"
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        strict_spans.union(
            loose_spans.filter(F.col("score") >= threshold).select(*columns, "score")
        )
        .withColumn("adds", F.col("end") > F.zeroifnull(prev_max_end))
        .filter("strict OR adds")
        .drop("adds")
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Replace PII spans with placeholders such as ``[EMAIL]``. Null texts stay null."""
    rows = join_doc_attributes(
        docs, spans.merge_redaction_spans(find_personal_data(docs, model))
    )
    return unpack_row(
        rows, text=spans.apply_redactions(F.col("row.text"), F.col("cuts"))
    )


def personal_data_report(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Return each input row's strict span counts by kind, strict span hash and full span list.

    ``spans`` is a comma-separated list of ``kind:start:end``, ordered by kind and start.
    ``base_sha256`` hashes the same list restricted to strict spans. Null texts have no spans.
    """
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
    span = F.struct(rank, "start", "end", "kind", "strict")
    spans_by_doc = find_personal_data(docs, model).groupBy("doc")
    rows = join_doc_attributes(
        docs, spans_by_doc.agg(F.sort_array(F.collect_list(span)).alias("found"))
    )
    strict_spans = F.filter(or_empty("found"), lambda x: x["strict"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda x: x["kind"] == kind)).cast("long")

    def format_spans(doc_spans: Column) -> Column:
        parts = F.transform(
            doc_spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(parts, ",")

    return rows.select(
        F.col("doc.id").alias("doc_id"),
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(or_empty("found")).alias("spans"),
    )


def _digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _passes_luhn() -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse("value"), F.lit(_DIGIT), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def _octets_in_range() -> Column:
    return ~F.col("value").rlike(r"[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_well_formed() -> Column:
    kind = F.col("kind")
    n_digits = F.length(_digits())
    return (
        F.when(kind == "ip", _octets_in_range())
        .when(kind == "card", n_digits.between(16, 19) & _passes_luhn())
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise(True)
    )


def _with_features(candidates: DataFrame) -> DataFrame:
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")
    format_features = [
        *(F.col("generator") == name for name in LOOSE_GENERATORS),
        F.length(value),
        F.length(_digits()),
        F.length(F.regexp_extract(value, "[0-9]++", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]++", 0)),
        *(F.regexp_count(value, F.lit(x)) for x in _COUNT_PATTERNS),
        _passes_luhn(),
        _octets_in_range(),
        value.rlike(r"^\(?0"),
        value.rlike("^[3-6]"),
        value.rlike(r"^(19|20)\d\d\D|^\d\d\D\d\d\D(19|20)\d\d$"),
        value.rlike(r"(?i)\b(com|org|net|edu|gov|io|de|fr|es|uk)$"),
    ]
    context_features = [
        *(before.rlike(cue) for cue in _CONTEXT_CUES),
        after.rlike(r"^ ?([$€£%]|(eur|usd|km|kg|people|units|bytes)\b)"),
        before.rlike(r"[0-9]\W?$"),
        after.rlike(r"^\W?[0-9]"),
    ]
    return candidates.withColumn(
        "features", spans.feature_vector(format_features + context_features)
    )


def _score_candidates(
    candidates: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(candidates).withColumn(
        "score", vector_to_array("probability")[1]
    )
