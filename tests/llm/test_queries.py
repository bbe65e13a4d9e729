"""Check each query against a SQL or Python reference, using the standard tables plus edge-case rows."""

import hashlib
import re
import struct
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from branchvoice.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, assert_rows, rows_of
from tests.llm.helpers import COLUMNS, EDGE_CASE_ROWS, read_table_rows, split_words
from tests.llm.test_bpe import model_path
from tests.llm.test_mixing import reference_budgets, reference_targets
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_secret_ledger import reference_findings
from tests.llm.test_simhash import (
    near_pairs,
    reference_fingerprint,
    reference_components,
)

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = [
        dict(zip(COLUMNS, (-i, *row[1:])))
        for i, row in enumerate(EDGE_CASE_ROWS[:-1], start=1)
    ]
    extra_rows_by_table = {
        "documents": [
            *edge_cases,
            {"doc_id": -99, "text": "CC-BY-NC-SA under_the MIT License cc by nc"},
        ],
        "pages": [
            {"page_id": row["doc_id"], "html": row["text"]} for row in edge_cases
        ],
        "labels": [],
    }
    for name, rows in extra_rows_by_table.items():
        base_table = pq.read_table(f"{data_dir}/{name}.parquet")
        combined_table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )
        pq.write_table(combined_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in read_table_rows(folder, "documents", "doc_id", "text")
    }


@pytest.mark.parametrize(
    "name", ["exact_copies", "repeated_passages", "archived_pages"]
)
def test_query_matches_reference_sql(spark, folder, name):
    result_df = getattr(queries, name)(spark, folder)
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), folder)


def test_source_mix(spark, folder):
    rows = read_table_rows(folder, "documents", *COLUMNS)
    mix_df = queries.source_mix(spark, folder)
    targets = reference_targets(rows)
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(split_words(text))
    expected = [
        (doc_id, len(split_words(text)), word_counts[s], float(targets[s]))
        for doc_id, text, _, s in rows
    ]
    assert_rows(mix_df.drop("taken", "source"), expected)
    assert dict(rows_of(mix_df.groupBy("source").sum("taken"))) == reference_budgets(
        rows
    )


def test_secret_findings(spark, folder, texts):
    def build_expected_row(doc_id, text):
        findings = reference_findings(text)
        kind_counts = Counter(finding["kind"] for finding in findings)
        spans = ",".join(
            "{kind}:{start}:{end}".format(**finding) for finding in findings
        )
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(spans),
            spans,
        )

    assert_rows(
        queries.secret_findings(spark, folder),
        [build_expected_row(*row) for row in texts.items()],
    )


def test_quality_verdicts(spark, folder, texts):
    verdicts_df = queries.quality_verdicts(spark, folder)
    counts_df = verdicts_df.drop("base_failed", "kept", "failed_rules")
    assert_rows(
        counts_df, [(doc_id, *reference_counts(text)) for doc_id, text in texts.items()]
    )
    outcomes_df = verdicts_df.select("base_failed", "kept").distinct()
    assert_rows(outcomes_df, [(True, False), (False, False), (False, True)])


def test_token_round_trip(spark, folder, texts):
    reference_tokenizer = Tokenizer.from_file(str(model_path(queries.TOKENIZER)))

    def build_expected_row(doc_id, text):
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        return (
            doc_id,
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(decoded),
        )

    assert_rows(
        queries.token_round_trip(spark, folder),
        [build_expected_row(*row) for row in texts.items()],
    )


def test_near_duplicates(spark, folder, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_components(
        fingerprints.values(), near_pairs(set(fingerprints.values()), 3)
    )
    min_id_by_root = {
        roots[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_id_by_root[roots[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert_rows(queries.near_duplicates(spark, folder), expected)


def test_license_statements(spark, folder, texts):
    def build_expected_row(doc_id, text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        label_by_offset = {
            offset: label
            for phrase, label in BASE_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        return (
            doc_id,
            len(words),
            len(label_by_offset),
            *offset_bounds,
            ",".join(sorted(set(label_by_offset.values()))),
        )

    result_df = queries.license_statements(spark, folder)
    assert_rows(
        result_df.drop("labels", "score"),
        [build_expected_row(*row) for row in texts.items()],
    )
    assert rows_of(result_df.filter("doc_id = -99"), "labels") == [
        ("cc-by-nc,cc-by-nc-sa,mit",)
    ]
