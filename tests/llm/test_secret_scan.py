"""Test secret patterns on handwritten examples, and the forest classifier on held-out findings.

All credentials here are synthetic test data.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from cashtide.llm import secret_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    make_documents_from_rows,
)


def generate_examples(rng: random.Random, count: int) -> list[tuple]:
    """Generate ``(doc_id, text, path)`` rows, with a secret in every fourth row."""

    def generate_token(alphabet: str = string.ascii_letters + string.digits) -> str:
        return "7" + "".join(rng.choices(alphabet, k=rng.randint(20, 40)))

    def generate_cases() -> list[tuple[str, str]]:
        placeholder = "_".join(
            rng.sample(["your", "api", "token", "here", "default", "value"], 4)
        )
        return [
            (f'token = "{generate_token()}"', "app/settings.py"),
            (f'token = "{generate_token()}"', "tests/fixtures.py"),
            (f'token = "{placeholder}"', "app/settings.py"),
            (f"commit {generate_token(string.hexdigits[:16])}", "app/settings.py"),
        ]

    return [(doc_id, *generate_cases()[doc_id % 4]) for doc_id in range(count)]


def test_model_ignores_placeholders_checksums_and_fixtures(spark):
    rng = random.Random(6)
    findings = secret_scan.find_candidates(
        make_documents_from_rows(spark, generate_examples(rng, 400))
    )
    labelled_df = findings.withColumn("label", (F.col("doc.id") % 4 == 0).cast("int"))
    model = secret_scan.fit_secret_model(labelled_df)
    held_out_rows = generate_examples(rng, 80)
    report = secret_scan.secret_report(
        make_documents_from_rows(spark, held_out_rows), model
    )
    assert collect_by_doc_id(report, "n_candidates", "n_secrets") == {
        i: (1, i % 4 == 0) for i in range(80)
    }
    assert "Python" not in get_executed_plan(
        report
    ) and "Arrow" not in get_executed_plan(report)
    assert collect_by_doc_id(
        secret_scan.redact_secrets(
            make_documents_from_rows(spark, held_out_rows), model
        ),
        "text",
    ) == {
        doc_id: text if doc_id % 4 else 'token = "[SECRET]"'
        for doc_id, text, _ in held_out_rows
    }
    assert secret_scan.fit_secret_model(labelled_df.filter("label = 0")) is None


def test_each_pattern_extracts_only_the_value_without_duplicates(spark):
    cases = {
        "assigned": ("😀 PASSWORD: '", "made-up!", "', next"),
        "prefixed": ('key="', "ghp_" + "madeUp1" * 4, '"'),
        "url_password": ("db://ann:", "made+up", "@host"),
        "long_run": ("see ", "madeUp123" * 3 + "==", "."),
        "private_key": (
            "",
            "-----BEGIN PRIVATE KEY-----\n" + "madeUp1" * 9 + "\n",
            "-----END",
        ),
    }
    findings = secret_scan.find_candidates(
        make_documents(spark, map("".join, cases.values()))
    )
    assert sorted(
        map(tuple, findings.select("generator", "start", "value").collect())
    ) == sorted(
        (name, len(prefix), value) for name, (prefix, value, _) in cases.items()
    )


def test_flags_all_candidates_without_model_including_in_long_texts(spark):
    texts = EDGE_CASE_TEXTS + [
        unit * 200_000 + " 1 pwd=madeup1" for unit in ("a", "-", ":", "a ")
    ]
    counts = collect_by_doc_id(
        secret_scan.secret_report(make_documents(spark, texts), None), "n_secrets"
    )
    assert counts == {
        doc_id: int(doc_id >= len(EDGE_CASE_TEXTS)) for doc_id in range(len(texts))
    }
