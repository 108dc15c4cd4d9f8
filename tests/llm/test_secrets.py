"""Tests for secret spans against Python regexes and for ledger-based incremental scanning."""

import hashlib
import re
from dataclasses import replace

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tripmart.folders import Folder
from tripmart.llm import queries
from tripmart.llm.secrets import (
    DEFAULT_RULES,
    GENERIC_RULES,
    BlobLedger,
    Rule,
    scan_secrets,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
TEXTS_WITH_SECRETS = [
    f'\U0001f600 é TOKEN = "{HEX}" and {ACCESS}{HEX}',
    "password=short password=longer token:token:swallowed Api_Key':'abc.def=",
    f"{HEX[:23]} {HEX[:24]} {ACCESS[:19]} \u017fecret=unmatched",
    f"{HEX} " * 3000,
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY----- after",
    f"ghp_{'x' * 36} xoxb-{'0' * 12} sk_live_{'x' * 20} AIza{'x' * 35}",
    f"eyJ{'x' * 9}.eyJ{'x' * 9}.{'x' * 9} ftp://user:madeup@host.example",
]


def expected_spans(text, rules=DEFAULT_RULES, whole=()):
    spans = [
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def count_scanned_pairs(ledger):
    return sum(len(row.rules) for row in ledger.scans().collect())


def test_spans_use_code_point_offsets_and_break_ties_by_rule_order(
    spark, ledger, either_join
):
    texts = dict(enumerate(TEXTS_WITH_SECRETS * 2)) | EDGE_CASE_TEXTS
    rows = collect_by_doc_id(scan_secrets(make_documents_df(spark, texts), ledger))
    findings = {doc_id: row.findings for doc_id, row in rows.items()}
    assert findings == {doc_id: expected_spans(text) for doc_id, text in texts.items()}
    assert findings[0][:2] == [("assign", 13, 45), ("hex", 13, 45)]
    assert findings[1] == [("assign", 24, 30), ("assign", 63, 71)]
    assert {span.kind for spans in findings.values() for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan(rows, rules):
        history_df = spark.createDataFrame(rows, "path string, commit int, text string")
        result = scan_secrets(history_df, ledger, ["path", "commit"], rules).collect()
        return {
            (row.path, row.commit): [span.kind for span in row.findings]
            for row in result
        }

    initial_rows = [("a", 1, HEX), ("a", 2, "removed"), ("copy", 2, HEX)]
    assert scan(initial_rows, GENERIC_RULES) == {
        ("a", 1): ["hex"],
        ("a", 2): [],
        ("copy", 2): ["hex"],
    }
    assert count_scanned_pairs(ledger) == 2 * 3

    updated_rows = [*initial_rows, ("moved", 3, HEX), ("b", 3, ACCESS)]
    assert scan(updated_rows, GENERIC_RULES)["moved", 3] == ["hex"]
    assert count_scanned_pairs(ledger) == 3 * 3

    stricter_rules = [*GENERIC_RULES[:2], Rule("hex", "[0-9a-f]{40,}")]
    assert [
        kinds for kinds in scan(updated_rows, stricter_rules).values() if kinds
    ] == [["access"]]
    assert count_scanned_pairs(ledger) == 3 * 4


def test_whole_match_changes_rule_version_and_existing_version_is_stable():
    assign_rule = GENERIC_RULES[0]
    assert (
        replace(assign_rule, whole_match=True).version
        != assign_rule.version
        == 408232056344912369
    )


def test_scan_is_rerun_after_failure_before_commit_marker(spark, ledger, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    docs_df = make_documents_df(spark, [(1, HEX), (1, HEX), (None, HEX)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_write)
        scan_secrets(docs_df, ledger)
    assert count_scanned_pairs(ledger) == 0
    result = scan_secrets(docs_df, ledger).collect()
    assert [row.findings for row in result] == [[("hex", 0, 32)]] * 3


def test_empty_table(spark, ledger):
    assert scan_secrets(make_documents_df(spark, []), ledger).count() == 0


def test_query_on_typical_documents(spark, typical_data, typical_texts):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = {}
    for doc_id, text in typical_texts.items():
        generic_spans = expected_spans(text, GENERIC_RULES, whole=GENERIC_RULES)
        counts = [
            sum(span[0] == rule.kind for span in generic_spans)
            for rule in GENERIC_RULES
        ]
        digest = hashlib.sha256(format_spans(generic_spans).encode()).hexdigest()
        expected[doc_id] = (
            doc_id,
            *counts,
            digest,
            format_spans(expected_spans(text, whole=GENERIC_RULES)),
        )
    assert collect_by_doc_id(queries.secret_findings(spark, typical_data)) == expected


def test_query_starts_assignment_span_at_key_and_applies_min_length_to_value(
    spark, tmp_path
):
    texts = dict(enumerate(TEXTS_WITH_SECRETS[:2])) | {
        2: None,
        3: "ftp://user:madeup@host.example",
    }
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def hash_spans(spans):
        return hashlib.sha256(spans.encode()).hexdigest()

    mixed_spans = "assign:4:45,hex:13:45,access:51:81,hex:71:103"
    assign_spans = "assign:15:30,assign:53:71"
    assert collect_by_doc_id(queries.secret_findings(spark, str(tmp_path))) == {
        0: (0, 1, 1, 2, hash_spans(mixed_spans), mixed_spans),
        1: (1, 2, 0, 0, hash_spans(assign_spans), assign_spans),
        2: (2, 0, 0, 0, hash_spans(""), ""),
        3: (3, 0, 0, 0, hash_spans(""), "url_password:11:17"),
    }
