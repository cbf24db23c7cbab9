"""Test strict PII spans against reference regexes, and the tree model on held-out texts.

All names, addresses and numbers here are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re

from cashtide.llm.personal_data import (
    fit_span_model,
    personal_data_report,
    redact_personal_data,
)
from cashtide.operators.small_tables import create_local_relation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_well_formed(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def strict_spans(text: str | None) -> str:
    return ",".join(
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_well_formed(pii_type, match[0])
    )


def test_strict_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [
        "a@b.c",
        "_x@y.zz",
        "@",
        ".",
        "+",
        "-",
        " ",
        "(",
        "😀",
        "é",
        "\n",
        "1",
        "256",
        "0255",
    ]
    parts += [
        "1.2.3.4",
        "10.0.",
        "4111 1111 1111 1111",
        "+1 (555) 010-0000",
        "1000",
        "٣",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    report = personal_data_report(make_documents(spark, texts), None)
    actual = collect_by_doc_id(
        report, "spans", "base_sha256", "n_email", "n_ip", "n_card", "n_phone"
    )
    for doc_id, expected_spans in enumerate(map(strict_spans, texts)):
        digest = hashlib.sha256(expected_spans.encode()).hexdigest()
        assert actual[doc_id] == (
            expected_spans,
            digest,
            *map(expected_spans.count, PATTERNS),
        )


def generate_annotated_rows(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for doc_id in range(count):
        prefix = rng.choice(
            ["please call ", "my phone is ", "see invoice ", "your order "]
        )
        number = f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
        is_phone = "call" in prefix or "phone" in prefix
        span = {"start": len(prefix), "end": len(prefix + number)}
        rows.append((doc_id, f"{prefix}{number} today", [span] * is_phone))
    return rows


def test_span_model_uses_context_and_handles_long_repetitive_text(spark):
    rng = random.Random(3)
    schema = "doc_id long, text string, spans array<struct<start: int, end: int>>"
    model = fit_span_model(
        create_local_relation(spark, generate_annotated_rows(rng, 200), schema)
    )
    held_out_rows = generate_annotated_rows(rng, 40)
    runs = [unit * 200_000 for unit in ("a", "1", "1 ", "a.", "1.", "+1", "a:")]
    texts = [text for _, text, _ in held_out_rows] + [
        f"{run} é dot a@b.c" for run in runs
    ]
    report = personal_data_report(
        make_documents(spark, [*texts, "x@" + "a." * 200_000]), model
    )
    actual = collect_by_doc_id(report, "spans")
    for doc_id, _, expected_spans in held_out_rows:
        assert actual[doc_id] == "".join(
            f"phone:{x['start']}:{x['end']}" for x in expected_spans
        )
    assert all(
        actual[doc_id].startswith("email:")
        for doc_id in range(len(held_out_rows), len(actual))
    )
    assert "Python" not in get_executed_plan(
        report
    ) and "Arrow" not in get_executed_plan(report)
    assert (
        fit_span_model(create_local_relation(spark, [(1, None, None)], schema)) is None
    )


def test_overlapping_spans_are_redacted_once(spark):
    texts = ["😀 a@1.2.3.4 and +49 30 123456, 10.0.0.1", "nothing", "", None]
    assert collect_by_doc_id(
        redact_personal_data(make_documents(spark, texts), None), "text"
    ) == {
        **dict(enumerate(texts)),
        0: "😀 [EMAIL] and [PHONE], [IP]",
    }
