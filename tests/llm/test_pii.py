"""Tests for PII detection and redaction. All addresses, numbers and names are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from changeloom.llm import queries
from changeloom.llm.pii import LabelModel, PiiModel
from tests.llm.samples import documents, read_table_rows, collect_sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+ -_(é😀a1",
    "a@b.c",
    "1.2.3",
    "256",
    "0007",
    "+1 555 010",
    "4111 1111 1111 1111",
]
REDACTION_CASES = {
    "😀 Dear Mr John Smith, write to jo@example.org.": "😀 Dear Mr [name], write to [email].",
    "Call (212) 555-0142 or +1 (212) 555-0143 now": "Call [local_phone] or [phone] now",
    "she lives at 12 Maple Street today": "she lives at [address] today",
    "mail jo [at] example [dot] com, ssn 219-09-9999": "mail [spelled_email], ssn [ssn]",
    "account DE89 3704 0044 0532 0130 00 from 2001:db8::7": "account [iban] from [ipv6]",
}
NON_PII_TEXTS = [
    "Apache License, Version 2.0",
    "order 4111111111111112",
    "build 300.1.2.3",
    "Tra Tra Tra",
]


def is_valid_match(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return {
        "email": True,
        "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = (
        (k, m)
        for k, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=14)) for _ in range(3000)]
    docs = documents(spark, enumerate(texts))
    spans_by_doc = dict(PiiModel.fit(docs, max_spans=500).find(docs).collect())
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= set(
        PATTERNS
    )
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_doc[doc_id] if span.kind in PATTERNS
        ] == find_reference_spans(text)


def test_redacts_classifier_spans_and_leaves_non_pii_text_unchanged(spark):
    docs = documents(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS]))
    redacted_df = PiiModel.fit(docs).redact(docs).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliability = np.array([0.95, 0.9, 0.8, 0.7, 0.65])
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((20_000, 5)) < reliability, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(np.zeros(len(counts), int), vote_patterns, counts)
    assert model.reliability == pytest.approx(reliability, abs=0.02)
    assert model.prevalence[0] == pytest.approx(0.3, abs=0.02)


def test_model_fit_on_empty_input_handles_edge_cases(spark):
    model = PiiModel.fit(documents(spark, []))
    long_text = f"{'a' * 300_000} {'1' * 300_000}.2.3.4 a@b.co"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "1.2.3.4"),
        (4, "1.2.3.4"),
        (None, "Mary Smith"),
    ]
    actual = collect_sorted_tuples(model.find(documents(spark, rows)).fillna(0))
    email_spans = [("email", len(long_text) - 6, len(long_text))]
    ip_spans = [("ip", 0, 7)]
    assert actual == [
        (0, []),
        (1, []),
        (2, []),
        (3, email_spans),
        (4, ip_spans),
        (4, ip_spans),
    ]
    assert model.find(documents(spark, [])).isEmpty()


def test_query_reports_base_spans(spark, corpus_dir):
    findings_by_doc = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_dir).collect()
    }
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert findings_by_doc[doc_id][1:6] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
        )
        assert (
            findings_by_doc[doc_id].spans.startswith(formatted_spans)
            and "likely" not in findings_by_doc[doc_id].spans
        )
