"""Tests for secret detection, redaction and scan ledger crash recovery."""

import pytest
from milepost.llm.secret_scan import SecretLedger
from tests.faults import crash_before_publishing
from tests.llm.texts import documents, make_edge_case_rows, table, normalise_rows

# All credentials here are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
SCAN_CASES = {
    f'😀 token = "{HEX}"': [("assign", 2, 43), ("hex", 11, 43)],
    f"{ACCESS} {ACCESS[:-1]} {HEX[:23]} {HEX[:24]}": [
        ("access", 0, 20),
        ("hex", 65, 89),
    ],
    "PassWord':'hunter2' apikey=short": [("assign", 0, 18)],
    "token=token: consumed": [],
    "toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh": [],
    "ghp_" + "Z" * 36: [("github", 0, 40)],
    "ftp://user:made-up@example.org": [("url_password", 11, 18)],
}
VERSION_SCHEMA = "file STRING, revision INT, text STRING"


def get_scanned_pairs(ledger, batch):
    entries = ledger.entries.read_parts([batch]).collect()
    return sorted(version.partition("@")[0] for row in entries for version in row.rules)


def test_scan_returns_expected_spans(spark, tmp_path):
    rows = [
        *enumerate(SCAN_CASES),
        *enumerate(SCAN_CASES),
        (None, ACCESS),
        *make_edge_case_rows(),
    ]
    result_df = SecretLedger(spark, str(tmp_path)).scan(documents(spark, rows))
    expected_spans = SCAN_CASES | {ACCESS: [("access", 0, 20)]}
    assert normalise_rows(result_df.collect()) == normalise_rows(
        (n, expected_spans.get(text, [])) for n, text in rows
    )


def test_crashed_scan_leaves_ledger_unchanged(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    docs_df = documents(spark, [(1, HEX)])
    with crash_before_publishing("batch=0"):
        ledger.scan(docs_df)
    assert normalise_rows(ledger.scan(docs_df).collect()) == [(1, (("hex", 0, 32),))]


def test_redaction_changes_only_secrets_and_lengths(spark, tmp_path):
    schema = "doc_id BIGINT, text STRING, n_chars BIGINT"
    clean_rows = [(*row, -1) for row in make_edge_case_rows()]
    secret_rows = [(n, f"é token={HEX}, {ACCESS}", -1) for n in (1, 1, None, 9007)]
    docs_df = table(spark, clean_rows + secret_rows, schema)
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(docs_df)
    expected_redacted = [
        (row[0], "é token=[REDACTED], [REDACTED]", 30) for row in secret_rows
    ]
    assert redacted_df.dtypes == docs_df.dtypes
    assert normalise_rows(row[:3] for row in redacted_df.collect()) == normalise_rows(
        clean_rows + expected_redacted
    )


def test_reports_full_assignment_but_redacts_only_value(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    docs_df = documents(spark, [(1, f"é {HEX}api_key: 'madeup123'")])
    expected_spans = (("hex", 2, 35), ("assign", 34, 53))
    assert normalise_rows(ledger.scan(docs_df).collect()) == [(1, expected_spans)]
    assert ledger.redact(docs_df).first().text == "é [REDACTED]pi_key: '[REDACTED]'"


def test_handles_empty_input_and_rejects_empty_rules(spark, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one rule"):
        SecretLedger(spark, str(tmp_path), [])
