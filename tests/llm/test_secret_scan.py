"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, read_sample_texts
from waybill.llm import queries
from waybill.llm.secret_scan import BASE_RULES, RULES, Rule, read_ledger, scan_secrets

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
HISTORY_SCHEMA = "path string, revision int, text string"


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def count_scanned_pairs(spark, ledger_path):
    return read_ledger(spark, ledger_path).select(F.explode("rules")).count()


def test_spans_match_brute_force(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "AKIA",
        "ABCDEF",
        "0a" * 8,
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=80)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["token=secret: abcdefghij", "token = 12345678 😀 " * 20_000]
    findings = collect_by_id(
        scan_secrets(documents(spark, texts), str(tmp_path / "ledger"), BASE_RULES),
        "secrets",
    )
    assert [list(map(tuple, spans)) for spans in findings] == list(
        map(brute_force, texts)
    )


def test_detects_additional_secret_formats(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "web_token": "eyJmadeupmadeup.eyJmadeupmadeup.madeup",
        "github_token": "ghp_" + "MadeUp" * 6,
        "url_password": "://nobody:madeup@",
    }
    docs = documents(spark, [f"é {secret}." for secret in secrets.values()])
    findings = collect_by_id(scan_secrets(docs, str(tmp_path / "ledger")), "secrets")
    assert [list(map(tuple, spans)) for spans in findings] == [
        [(k, 2, 2 + len(s))] for k, s in secrets.items()
    ]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    secret_text = "pin=1234 token=madeup-value"

    def scan(rows, rules):
        findings_df = scan_secrets(
            spark.createDataFrame(rows, HISTORY_SCHEMA),
            ledger_path,
            rules,
            keep=["path", "revision"],
        )
        return sorted(
            (row.revision, [span.kind for span in row.secrets])
            for row in findings_df.collect()
        )

    history = [
        ("a", 1, secret_text),
        ("a", 2, "fixed"),
        (None, 3, secret_text),
        (None, 3, secret_text),
    ]
    assert (
        scan(history, RULES)
        == scan(history, RULES)
        == [(1, ["assign"]), (2, []), *[(3, ["assign"])] * 2]
    )
    assert count_scanned_pairs(spark, ledger_path) == 2 * len(RULES)

    assert scan([("moved", 4, secret_text), ("new", 5, None)], RULES) == [
        (4, ["assign"]),
        (5, []),
    ]
    assert count_scanned_pairs(spark, ledger_path) == 3 * len(RULES)

    assert scan(history[:2], [Rule("pin", "pin=[0-9]+"), *RULES[1:]]) == [
        (1, ["pin"]),
        (2, []),
    ]
    assert count_scanned_pairs(spark, ledger_path) == 3 * len(RULES) + 2


def test_secret_findings_query_matches_brute_force_on_sample_corpus(spark, medium_feed):
    rows = sorted(queries.secret_findings(spark, medium_feed).collect())
    for row, spans in zip(
        rows, map(brute_force, read_sample_texts(medium_feed)), strict=True
    ):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
    assert any(row.n_assign for row in rows)
