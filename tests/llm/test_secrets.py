"""Tests for secret scanning. All credentials in this file are dummy values."""

import hashlib
import random
import re
from dataclasses import replace

from perkline.llm import queries
from perkline.llm.secret_ledger import SecretLedger
from perkline.llm.secret_rules import BASE_RULES
from tests.llm.corpus import make_documents_df, make_df, generate_text, stored
from tests.support import assert_same_rows, capture_executed_plans

HEX = "0123456789abcdef01234567"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def findings(text):
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda finding: finding[1])


def scan(ledger, versions_df, **options):
    rows = ledger.scan(versions_df, **options).collect()
    return sorted(
        ((*row[:-1], [tuple(finding) for finding in row.findings]) for row in rows),
        key=repr,
    )


def test_query_matches_brute_force_without_python_udfs(spark, medium_dir):
    expected = []
    for row in stored(medium_dir):
        doc_findings = findings(row["text"])
        spans = ",".join(":".join(map(str, finding)) for finding in doc_findings)
        counts = [
            sum(finding[0] == kind for finding in doc_findings)
            for kind, *_ in SECRET_RULES
        ]
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[1] for row in expected)

    def run_and_check_query():
        result = queries.secret_scan(spark, medium_dir)
        assert result.columns == [
            "doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
            "spans",
        ]
        assert_same_rows(result, expected)

    assert not re.search(
        "Python|Pandas|InArrow", capture_executed_plans(spark, run_and_check_query)
    )


def test_random_and_edge_case_rows_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        ": ",
        "=",
        "'",
        " ",
        "abc",
        "AKIA",
        "EXAMPLE0",
        HEX[:12],
        "😀",
        "é",
        "\n",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for doc_id in range(1500)
    ]
    rows += [
        (1, None),
        (None, HEX),
        *[(2, HEX)] * 2,
        (3, f"{generate_text(1, 100_000)} {HEX}"),
        (4, f"{HEX} " * 20_000),
    ]
    expected = sorted(((doc_id, findings(text)) for doc_id, text in rows), key=repr)
    assert {kind for _, doc_findings in expected for kind, *_ in doc_findings} == {
        "assign",
        "access",
        "hex",
    }
    assert (
        scan(SecretLedger(spark, str(tmp_path / "ledger")), make_df(spark, rows))
        == expected
    )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    rows = [(1, "😀 Token = 'abcdef'"), (2, "password=abcde"), (3, f"api_key:{HEX}")]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_without_hash = [
        (1, 1, 0, 0, "assign:2:17"),
        (2, 0, 0, 0, ""),
        (3, 1, 0, 1, "assign:0:32,hex:8:32"),
    ]
    expected = [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected_without_hash
    ]
    assert_same_rows(queries.secret_scan(spark, str(tmp_path)), expected)


def test_ledger_caches_whole_match_and_value_only_findings_separately(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    versions_df = make_df(spark, [(1, "token=abcdef")])
    assert scan(
        ledger, versions_df, rules=[replace(BASE_RULES[0], whole_match=False)]
    ) == [(1, [("assign", 6, 12)])]
    assert scan(ledger, versions_df) == [(1, [("assign", 0, 12)])]


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    keys = ["path", "commit"]

    def make_history_df(*rows):
        return make_df(spark, rows, "path string, commit int, text string")

    def count_scanned_pairs():
        return ledger.entries().selectExpr("sum(size(rules))").first()[0]

    initial_rows = [("a", 1, HEX), ("b", 1, HEX), ("a", 2, "removed")]
    scan(ledger, make_history_df(*initial_rows), keys=keys, rules=BASE_RULES)
    assert count_scanned_pairs() == 2 * 3

    updated_df = make_history_df(*initial_rows, ("moved", 3, HEX), ("a", 3, HEX * 2))
    assert ("moved", 3, [("hex", 0, 24)]) in scan(
        ledger, updated_df, keys=keys, rules=BASE_RULES
    )
    assert count_scanned_pairs() == 3 * 3

    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=30))
    assert [
        row
        for row in scan(ledger, updated_df, keys=keys, rules=stricter_rules)
        if row[2]
    ] == [("a", 3, [("hex", 0, 48)])]
    assert (
        sum(
            bool(row[2])
            for row in scan(ledger, updated_df, keys=keys, rules=BASE_RULES)
        )
        == 4
    )
    assert count_scanned_pairs() == 3 * 4


def test_known_credential_formats_are_reported_by_kind(spark, tmp_path):
    texts_by_kind = {
        "github": "ghp_" + "X" * 36,
        "jwt": ".".join(["eyJ" + "X" * 16] * 3),
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "slack": "xoxb-" + "X" * 10,
        "url_password": "db://someone:made-up@db.example/",
    }
    actual = scan(
        SecretLedger(spark, str(tmp_path / "ledger")),
        make_documents_df(spark, texts_by_kind.values()),
    )
    assert [kind for _, doc_findings in actual for kind, *_ in doc_findings] == list(
        texts_by_kind
    )
    assert texts_by_kind["url_password"][slice(*actual[-1][1][0][1:])] == "made-up"


def test_handles_empty_input(spark, tmp_path):
    assert (
        scan(
            SecretLedger(spark, str(tmp_path / "ledger")), make_documents_df(spark, [])
        )
        == []
    )
