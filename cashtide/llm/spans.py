"""Find, label and redact text spans using only built-in Spark functions.

Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.llm.documents import document_key

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that generates candidate spans, applied only to texts that match ``hint``.

    Patterns must not match the empty string. They use possessive quantifiers and do not retry
    inside a failed run, so long texts are matched in linear time without overflowing the stack.
    """

    kind: str
    pattern: str
    hint: str


def find_candidates(
    texts: DataFrame, generators: Mapping[str, CandidateGenerator]
) -> DataFrame:
    """Find each generator's leftmost non-overlapping matches in ``text``.

    Matches from different generators may overlap. The other input columns are preserved and form
    the key of a text, so candidates from duplicate rows are deduplicated. Adds ``generator``,
    ``kind``, ``start``, ``end``, ``value``, and the context columns ``before`` and ``after``,
    which never extend into the same generator's adjacent matches.
    """
    keys = texts.drop("text").columns
    hints = {
        hint: f"hint_{i}"
        for i, hint in enumerate({g.hint: 0 for g in generators.values()})
    }

    def extract_matches(name: str, generator: CandidateGenerator) -> Column:
        result = F.struct(
            F.lit(name).alias("generator"),
            F.lit(generator.kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(generator.pattern), 0).alias("values"),
            F.split("text", generator.pattern).alias("gaps"),
        )
        return F.when(
            F.col(hints[generator.hint]) & F.col("text").rlike(generator.pattern),
            result,
        )

    matches = F.array(
        *(extract_matches(name, generator) for name, generator in generators.items())
    )
    preceding_gap = F.get("gaps", "number")
    # Only matches are shuffled. Their offsets are cumulative sums of gap and match lengths.
    match_window = Window.partitionBy(*keys, "generator").orderBy("number")
    return (
        texts.withColumns(
            {name: F.col("text").rlike(hint) for hint, name in hints.items()}
        )
        .select(*keys, F.inline(matches))
        .select("*", F.posexplode("values").alias("number", "value"))
        .select(
            *keys,
            "generator",
            "kind",
            "number",
            "value",
            (F.length(preceding_gap) + F.length("value")).alias("step"),
            F.right(preceding_gap, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", F.col("number") + 1), F.lit(CONTEXT_CHARS)).alias(
                "after"
            ),
        )
        .repartition(*keys)
        .distinct()
        .withColumn("end", F.sum("step").over(match_window).cast("int"))
        .withColumn("start", F.col("end") - F.length("value"))
        .drop("number", "step")
    )


def label_candidates(candidates: DataFrame, annotated: DataFrame) -> DataFrame:
    """Add a binary ``label``: 1 if a candidate has IoU > 0.5 with any of its document's spans."""
    ground_truth = annotated.groupBy(document_key()).agg(
        F.flatten(F.collect_set("spans")).alias("truth")
    )

    def matches_span(span: Column) -> Column:
        overlap = F.least("end", span["end"]) - F.greatest("start", span["start"])
        return 2 * overlap > F.greatest("end", span["end"]) - F.least(
            "start", span["start"]
        )

    label = F.coalesce(F.exists("truth", matches_span), F.lit(False)).cast("double")
    return candidates.join(ground_truth, "doc").withColumn("label", label).drop("truth")


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a Spark ML vector, replacing nulls with 0."""
    return array_to_vector(F.array(*(F.zeroifnull(x.cast("double")) for x in features)))


def matched_char_ratio(pattern: str, text: Column | str) -> Column:
    """Return the fraction of characters in ``text`` matched by ``pattern``."""
    return 1 - F.try_divide(
        F.length(F.regexp_replace(text, pattern, "")), F.length(text)
    )


def merge_redaction_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans into sorted ``cuts`` per ``doc``, keeping the first span's kind."""
    doc_window = Window.partitionBy("doc").orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = F.coalesce(F.col("start") >= prev_max_end, F.lit(True))
    return (
        spans.withColumn("opens", is_group_start)
        .withColumn("cut", F.count_if("opens").over(doc_window))
        .groupBy("doc", "cut")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max(F.when(F.col("opens"), F.col("kind"))).alias("kind"),
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("cuts")
        )
    )


def apply_redactions(text: Column, spans: Column) -> Column:
    """Replace each span from ``merge_redaction_spans`` with a ``[KIND]`` placeholder."""

    def redact_segment(span: Column, index: Column) -> Column:
        prev_end = F.zeroifnull(F.get(spans, index - 1)["end"])
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.concat(
            F.substr(text, prev_end + 1, span["start"] - prev_end), placeholder
        )

    suffix = F.substr(text, F.element_at(spans, -1)["end"] + 1)
    return F.coalesce(
        F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix), text
    )
