"""Tests for SecretLedger. All credentials in this file are fake and grant no access."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, inline

from branchvoice.llm.secret_ledger import SecretLedger
from branchvoice.llm.secret_rules import BASE_RULES, FORMAT_RULES
from tests.helpers import assert_rows, rows_of
from tests.llm.helpers import EDGE_CASE_ROWS, make_corpus, with_clashing_columns

HEX = "0123456789abcdef" * 2
ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_findings(text: str | None) -> list[dict]:
    text = text or ""
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(ASSIGNMENT, text, re.I | re.A) if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    findings = [
        (kind, match) for kind, matches in matches_by_kind.items() for match in matches
    ]
    sorted_findings = sorted(findings, key=lambda pair: pair[1].start())
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, match in sorted_findings
    ]


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "ledger")


def make_history(spark, rows):
    return spark.createDataFrame(rows, "path string, commit int, text string")


def assert_scan(ledger, spark, rows):
    scanned_df = ledger.scan(make_history(spark, rows), ["path", "commit"])
    assert_rows(
        scanned_df.select("at.*", "findings"),
        [(*r[:2], reference_findings(r[2])) for r in rows],
    )


def count_scanned_pairs(ledger) -> int:
    return ledger.entries().select(explode("scanned")).count()


def test_edge_cases_and_random_fragments_match_brute_force(spark, as_if_huge, folder):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
    ]
    fragments += ["AKIA", "ABCDEFGH", HEX[:23], HEX[:12], "token=token: "]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += [HEX, f"😀 {HEX} " * 20_000] + [f"token={HEX}"] * 100
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    scanned_df = SecretLedger(spark, folder, BASE_RULES).scan(
        docs_df, ["doc_id", "blob"]
    )
    expected = [(row[0], "own blob", reference_findings(row[1])) for row in rows]
    assert {finding["kind"] for row in expected for finding in row[2]} == {
        "assign",
        "access",
        "hex",
    }
    assert_rows(scanned_df.select("at.*", "findings"), expected)


def test_scans_only_new_blobs_and_reports_findings_for_all_paths(spark, folder):
    ledger = SecretLedger(spark, folder, BASE_RULES)
    initial_rows = [
        ("a.env", 1, "password = hunter22"),
        ("a.env", 2, "removed"),
        ("b", 1, "removed"),
    ]
    assert_scan(ledger, spark, initial_rows)
    assert count_scanned_pairs(ledger) == 2 * 3
    assert_scan(
        ledger,
        spark,
        [*initial_rows, ("copy.env", 3, initial_rows[0][2]), ("c", 3, HEX)],
    )
    assert count_scanned_pairs(ledger) == 3 * 3
    assert_scan(ledger, spark, initial_rows)
    assert count_scanned_pairs(ledger) == 3 * 3


def test_rule_change_triggers_rescan_and_invalidates_stale_findings(spark, folder):
    history_df = make_history(
        spark, [("a", 1, f"secret=sixsix token=longenough {HEX}")]
    )
    SecretLedger(spark, folder, BASE_RULES).scan(history_df, ["path"])
    ledger = SecretLedger(
        spark, folder, [replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:]]
    )
    findings_df = ledger.scan(history_df, ["path"]).select(inline("findings"))
    assert_rows(findings_df, [("assign", 14, 30), ("hex", 31, 63)])
    assert count_scanned_pairs(ledger) == 4


def test_duplicate_ledger_entries_do_not_affect_findings(spark, folder):
    ledger = SecretLedger(spark, folder, BASE_RULES)
    rows = [("a", 1, HEX)]
    assert_scan(ledger, spark, rows)
    ledger.entries().write.mode("append").parquet(folder)
    assert_scan(ledger, spark, rows)


def test_detects_each_secret_format(spark, folder):
    filler = "Xy" * 18
    samples = {
        "private-key": "-----BEGIN RSA PRIVATE KEY-----",
        "url-password": "https://user:madeup@example.com",
        "bearer": f"Bearer {filler}",
        "jwt": f"eyJ{filler}.eyJ{filler}.{filler}",
        "github": f"ghp_{filler}",
        "gitlab": f"glpat-{filler}",
        "slack": f"xoxb-{filler}",
        "stripe": f"sk_live_{filler}",
        "google": f"AIza{filler}",
    }
    assert list(samples) == [rule.kind for rule in FORMAT_RULES]
    rows = [
        (kind, 1, f"see https://example.com:80/a and {text}")
        for kind, text in samples.items()
    ]
    scanned_df = SecretLedger(spark, folder).scan(make_history(spark, rows), ["path"])
    assert all(
        kinds == [path]
        for path, kinds in rows_of(scanned_df, "at.path", "findings.kind")
    )


def test_empty_table(spark, folder):
    assert (
        SecretLedger(spark, folder).scan(make_corpus(spark, []), ["doc_id"]).isEmpty()
    )
