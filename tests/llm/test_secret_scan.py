"""Tests for secret scanning and redaction. All credentials here are fake."""

import random
import re
from hashlib import sha256

from roadwatch.llm.queries import secret_report
from roadwatch.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_document,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset

HEX_SECRET = "9f3c1e7ab04d58f2c6e1a7b3"
AWS_ACCESS_KEY = "AKIA" + "Q7R2M4T9W1ZB6C3D"
OPAQUE_TOKEN = "Zk3vQ9mXw7Lp2RtY8hNs4JgU"

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def find_base_rule_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é\U0001f600",
        "abcde",
        "x",
    ]
    parts += [
        HEX_SECRET,
        HEX_SECRET[1:],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:-1],
        OPAQUE_TOKEN,
        "token=",
        "Secret = '",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(150)]
    texts += ["token=token = abcdefgh", "é token=abcdef " * 5000]
    rows = [
        *EDGE_CASE_DOCS,
        *(
            make_document(doc_id % 140, text)
            for doc_id, text in enumerate(texts + texts[:5])
        ),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text, *_):
        spans = find_base_rule_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_RULES
        )
        return doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()

    report = secret_report(spark, tmp_path).collect()
    assert to_multiset(row[:5] for row in report) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    for row in report:
        base_spans = [
            span
            for span in row.spans.split(",")
            if not span.startswith(("vendor", "opaque"))
        ]
        assert sha256(",".join(base_spans).encode()).hexdigest() == row.base_sha256


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs = documents(
        spark, [make_document(1, f'\U0001f600 Token = "{HEX_SECRET}" passwd=short')]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35"
    assert secret_report(spark, tmp_path).first()[:6] == (
        1,
        1,
        0,
        1,
        sha256(spans.encode()).hexdigest(),
        spans,
    )
    assert (
        redact_secrets(scan_secrets(docs)).first().text
        == '\U0001f600 Token = "[REDACTED]" passwd=short'
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    multi_owner_docs = [
        make_document(i, f"{i} {AWS_ACCESS_KEY} {OPAQUE_TOKEN}", source=f"owner{i}")
        for i in range(5)
    ]
    single_owner_docs = [
        make_document(10 + i, f"{HEX_SECRET} {OPAQUE_TOKEN[::-1]} {i}", source=None)
        for i in range(50)
    ]
    other_docs = [
        make_document(100, "password=changeme"),
        make_document(101, f"ghp_{OPAQUE_TOKEN}"),
        make_document(102, f"token: a{OPAQUE_TOKEN}"),
    ]
    findings = {
        row.doc_id: [
            (span.kind, span.repositories, span.owners, span.verdict)
            for span in row.secrets
        ]
        for row in scan_secrets(
            documents(
                spark,
                multi_owner_docs
                + single_owner_docs
                + single_owner_docs[:1]
                + other_docs,
            )
        ).collect()
    }
    assert findings[0] == [("access", 5, 5, "example")]
    assert findings[10] == [("hex", 50, 1, "live"), ("opaque", 50, 1, "live")]
    assert findings[100] == [("assign", 1, 1, "placeholder")]
    assert findings[101] == [("vendor", 1, 1, "live")]
    assert findings[102] == [("assign", 1, 1, "live")]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        f'é\U0001f600 token = "{HEX_SECRET}" and {AWS_ACCESS_KEY}': 'é\U0001f600 token = "[REDACTED]" and [REDACTED]',
        f"secret=x-{HEX_SECRET}-{HEX_SECRET}-y z": "secret=[REDACTED] z",
        f"{AWS_ACCESS_KEY}{HEX_SECRET}!": "[REDACTED]!",
    }
    rows = [*EDGE_CASE_DOCS, *(make_document(None, text) for text in cases)]
    docs = with_conflicting_columns(
        documents(spark, rows), "secrets", "text_key", "found", "data"
    )
    redacted = redact_secrets(scan_secrets(docs)).select(
        "doc_id", "text", "text_key", "found", "data"
    )
    assert to_multiset(redacted) == to_multiset(
        (row[0], cases.get(row[1], row[1]), *["carried"] * 3) for row in rows
    )


def test_empty_input(spark):
    assert redact_secrets(scan_secrets(documents(spark, []))).collect() == []
