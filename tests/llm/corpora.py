"""Small synthetic corpora and pure-Python reference versions of the operators' shared helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.operators.small_tables import create_local_relation

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "doc",
    "row",
    "words",
    "line",
    "size",
    "kept",
    "count",
    "start",
    "set_id",
    "id",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Ünï çode 😀 \x00 ẞ x",
    "x" * 5000,
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"e{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_documents_from_rows(spark, enumerate(texts))


def make_documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    records = [
        (i, text, None, (*source, "web")[0], len(text or ""))
        for i, text, *source in rows
    ]
    return create_local_relation(spark, records, COLUMNS).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.lit(name).alias(name) for name in CLASHING_COLUMNS), "*")


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id``, which must be unique, to a column's value or a tuple of several."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
