"""Tests for secret scanning and the scan cache. All keys and passwords are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from changeloom.llm import queries
from changeloom.llm.secret_scan import BASE_RULES, BlobScanCache, Rule
from changeloom.llm.spans import redact_spans
from tests.llm.samples import documents, read_table_rows, collect_sorted_tuples

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": (
        SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *" =:'\"😀",
    "Token",
    "to\u212aen=",
    "API_KEY=",
    "AKIA",
    "0123456",
    "abcdef",
    "XYZ1234",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobScanCache(spark, str(tmp_path / "ledger"))


def test_base_spans_match_reference_regexes(spark, ledger):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=20))) for n in range(2000)]
    actual = collect_sorted_tuples(
        ledger.scan(documents(spark, rows)).findings.select("doc_id", "spans")
    )
    assert actual == [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    assert {span.kind for _, spans in actual for span in spans} == set(PATTERNS)


def test_scans_only_uncached_blobs_and_rule_versions(spark, ledger):
    def run_scan(rows, rules):
        versions_df = spark.createDataFrame(
            rows, "path string, commit int, text string"
        )
        result = ledger.scan(versions_df, ["path", "commit"], rules)
        return result.scanned_pairs, collect_sorted_tuples(
            result.findings.select("path", "commit", "spans.kind")
        )

    secret_text = "pin 1234 token=not-a-real-one"
    initial_rows = [("a", 1, secret_text), ("a", 2, "clean"), ("b", 2, secret_text)]
    expected = [("a", 1, ["assign"]), ("a", 2, []), ("b", 2, ["assign"])]
    assert run_scan(initial_rows, BASE_RULES) == (6, expected)
    assert run_scan(initial_rows, BASE_RULES) == (0, expected)
    new_rows = [("c", 3, secret_text), ("d", 3, "new")]
    rules_with_pin = [*BASE_RULES, Rule("pin", "pin [0-9]{4}")]
    assert run_scan(new_rows, rules_with_pin) == (
        5,
        [("c", 3, ["pin", "assign"]), ("d", 3, [])],
    )
    stricter_rules = [*BASE_RULES, Rule("pin", "pin [0-9]{6}")]
    assert run_scan(new_rows, stricter_rules) == (
        2,
        [("c", 3, ["assign"]), ("d", 3, [])],
    )


def test_scans_each_blob_once_when_rows_have_duplicate_keys(spark, ledger, tmp_path):
    documents(spark, [(None, "f" * 16)] * 50 + [(None, "clean")]).write.parquet(
        f"{tmp_path}/docs"
    )
    findings_df = ledger.scan(spark.read.parquet(f"{tmp_path}/docs")).findings
    assert (
        findings_df.filter("size(spans) = 1").count() == 50
        and ledger.entries().count() == 2
    )


def test_redacts_extended_rule_matches_and_overlapping_spans(spark, ledger):
    redaction_cases = {
        f"a secret={'ab' * 10} b {'0' * 16}": "a [assign] b [hex]",
        "-----BEGIN PRIVATE KEY-----\nbm9uZQ==\n-----END PRIVATE KEY----- x": "[private_key] x",
        f"db://user:made-up@host Bearer {'x' * 20}": "db[url_password]host [bearer]",
        f"ghp_{'X' * 36} eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}": "[service_token] [web_token]",
        "the token is secret: short": "the token is secret: short",
    }
    findings_df = ledger.scan(
        documents(spark, enumerate(redaction_cases)), ["text"]
    ).findings
    assert (
        dict(
            findings_df.select(
                "text", redact_spans(F.col("text"), F.col("spans"))
            ).collect()
        )
        == redaction_cases
    )


def test_scan_handles_edge_cases(spark, ledger):
    assert ledger.scan(documents(spark, [])).findings.isEmpty()
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 10**6 + "f" * 16),
        *[(4, "f" * 16)] * 2,
        (None, ""),
    ]
    findings_df = (
        ledger.scan(documents(spark, rows))
        .findings.fillna(0)
        .select("doc_id", "spans.start")
    )
    assert collect_sorted_tuples(findings_df) == [
        (0, []),
        (1, []),
        (2, []),
        (3, [10**6]),
        (4, [0]),
        (4, [0]),
    ]


def test_query_reports_base_spans(spark, corpus_dir):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert collect_sorted_tuples(queries.secret_findings(spark, corpus_dir)) == sorted(
        expected
    )
