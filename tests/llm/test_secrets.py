"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

from dataclasses import replace

from hypothesis import given
from hypothesis import strategies as st

from barwright.llm import secret_ledger
from barwright.llm.secret_ledger import BlobLedger
from barwright.llm.secret_rules import RULES, Rule
from barwright.operators.joins import possibly_having_key
from tests.compare import list_data_files
from tests.llm import plain
from tests.rows import values

HISTORY_SCHEMA = {"path": "string", "revision": "int", "text": "string"}
TEXT_WITH_SECRET = "é😀 Token = '" + "ab12" * 7 + "'"
FRAGMENTS = [
    *"token PassWd api_key ſecret AKIA : = ' é X1X1X1X1 0a0a0a0a0a0a f".split(),
    " ",
]


def scan(ledger, history, rules=RULES):
    findings_df = ledger.scan(
        values(ledger.spark, HISTORY_SCHEMA, history), ["path", "revision"], rules
    )
    return {(row.path, row.revision): row.spans for row in findings_df.collect()}


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_generic_rules_match_reference(text):
    spans = [(rule.kind, *span) for rule in RULES[:3] for span in rule.spans_in(text)]
    assert sorted(spans) == sorted(plain.base_secrets(text))


def test_detects_known_secret_formats():
    fake_secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "web_token": "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + "." + "z" * 20,
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 24,
        "url_password": "://someone:made-up@",
    }
    for kind, secret in fake_secrets.items():
        spans = [
            (rule.kind, *span)
            for rule in RULES
            for span in rule.spans_in(f"( {secret} )")
        ]
        assert spans == [(kind, 2, 2 + len(secret))]


def test_blob_is_scanned_once_and_reported_for_every_occurrence(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    history = [
        ("a", 1, TEXT_WITH_SECRET),
        ("a", 2, "clean"),
        ("b", 2, TEXT_WITH_SECRET),
    ]
    spans = [("assign", 3, 40), ("hex", 12, 40)]
    assert scan(ledger, history) == {("a", 1): spans, ("a", 2): [], ("b", 2): spans}
    assert ledger.entries().count() == 2

    files_before = list_data_files(tmp_path)
    assert scan(ledger, [("moved", 3, TEXT_WITH_SECRET)]) == {("moved", 3): spans}
    assert list_data_files(tmp_path) == files_before
    scan(ledger, [*history, ("a", 4, "new")])
    assert ledger.entries().count() == 3


def test_rescan_applies_only_changed_rule_and_drops_stale_findings(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    history = [("a", 1, "pin 1234 key-x")]
    key_rule = Rule("key", "key-.")
    pin_rule = Rule("pin", r"\d+")
    assert scan(ledger, history, [key_rule, pin_rule]) == {
        ("a", 1): [("pin", 4, 8), ("key", 9, 14)]
    }

    updated_pin_rule = replace(pin_rule, min_length=6)
    assert scan(ledger, history, [key_rule, updated_pin_rule]) == {
        ("a", 1): [("key", 9, 14)]
    }
    applied_versions = sorted(row.rules for row in ledger.entries().collect())
    assert applied_versions == [
        [key_rule.version, pin_rule.version],
        [updated_pin_rule.version],
    ]


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    history = [("a", 1, TEXT_WITH_SECRET)]
    initial_findings = scan(ledger, history)
    ledger.entries().write.mode("append").parquet(ledger.path)
    assert scan(ledger, history) == initial_findings


def test_incremental_scan_filters_out_scanned_texts_before_shuffle(
    spark, tmp_path, monkeypatch
):
    candidate_texts = []

    def prefilter_spy(*args):
        candidate_texts.extend(row.text for row in possibly_having_key(*args).collect())
        return possibly_having_key(*args)

    monkeypatch.setattr(secret_ledger, "possibly_having_key", prefilter_spy)
    ledger = BlobLedger(spark, str(tmp_path))
    history = [("a", n, f"text {n}") for n in range(50)]
    initial_findings = scan(ledger, history)
    findings = scan(ledger, [*history, ("a", 50, TEXT_WITH_SECRET)])
    assert findings == initial_findings | {
        ("a", 50): [("assign", 3, 40), ("hex", 12, 40)]
    }
    assert candidate_texts == [TEXT_WITH_SECRET]
