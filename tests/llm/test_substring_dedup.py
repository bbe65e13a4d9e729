import random
from itertools import islice

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from branchvoice.llm.recompression import iter_parse_levels, compute_window_anchors
from branchvoice.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import assert_rows, rows_of, settings
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    with_clashing_columns,
    split_words,
)

WORDS = st.lists(st.integers(0, 3), max_size=30)


def brute_force(rows, window):
    def sort_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text, *_ in rows:
        for ngram in get_ngrams(split_words(text)):
            min_id_by_ngram[ngram] = min(
                sort_key(doc_id), min_id_by_ngram.get(ngram, sort_key(None))
            )
    for doc_id, text, *_ in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if min_id_by_ngram[ngram] < sort_key(doc_id):
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions)


def assert_matches_brute_force(docs_df, rows, window):
    result_rows = rows_of(
        remove_duplicate_substrings(docs_df, window),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    tokenized_rows = [
        (doc_id, split_words(text), *counts) for doc_id, text, *counts in result_rows
    ]
    assert sorted(tokenized_rows, key=repr) == sorted(
        brute_force(rows, window), key=repr
    )


def make_overlapping_docs(seed: int, n_docs: int) -> list[tuple]:
    """Build document rows from overlapping slices of random passages, single-word runs and periodic sequences."""
    rng = random.Random(seed)
    passages = [
        split_words(random_text(i, 60, vocab_size))
        for i, vocab_size in enumerate([2, 3, 50, 5000, 5000])
    ]
    passages += [["a"] * 60, ["a", "b"] * 30, ["a", "a", "b"] * 20]

    def sample_fragment():
        start = rng.randrange(40)
        return rng.choice(passages)[start : start + rng.randrange(30)] + [
            f"x{rng.randrange(9)}"
        ]

    doc_ids = rng.sample(range(10 * n_docs), n_docs)
    return [
        (doc_id, " ".join(word for _ in range(4) for word in sample_fragment()))
        for doc_id in doc_ids
    ]


@given(WORDS, st.lists(st.integers(0, 3), min_size=1, max_size=60), WORDS)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    isolated_anchors = compute_window_anchors(np.array(window, np.uint64), len(window))
    anchors_in_context = compute_window_anchors(
        np.array(prefix + window + suffix, np.uint64), len(window)
    )
    assert isolated_anchors.tolist() == [anchors_in_context[len(prefix)]]


def test_recompression_shortens_sequence_and_windows_share_anchors():
    words = np.random.default_rng(0).integers(0, 2**63, 20_000, np.uint64)
    level_sizes = [
        len(level.names) for level in islice(iter_parse_levels(words), 0, 12, 2)
    ]
    assert all(
        after < 0.8 * before for before, after in zip(level_sizes, level_sizes[1:])
    )
    assert len(set(compute_window_anchors(words, 13).tolist())) < 0.3 * len(words)
    assert len(set(compute_window_anchors(words, 50).tolist())) < 0.1 * len(words)


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_overlapping_duplicates_match_brute_force(spark, window):
    rows = make_overlapping_docs(window, 150)
    assert_matches_brute_force(make_corpus(spark, rows), rows, window)


def test_deduplicates_shared_passage_across_arrow_batches(spark, as_if_huge):
    rows = [
        (n, f"{random_text(n, 9, 3)} {random_text(-1, 30)} {random_text(-n, 20)}")
        for n in range(2, 200)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_matches_brute_force(make_corpus(spark, rows), rows, 13)


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, "start " + random_text(11, 100_000))]
    assert_matches_brute_force(
        with_clashing_columns(make_corpus(spark, rows)), rows, 13
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " a\n\nb  c\td e\nf b c d")]
    assert_rows(
        remove_duplicate_substrings(make_corpus(spark, rows), 3),
        [
            (1, "b c d", 3, 0, []),
            (2, " a\n\ne\nf ", 9, 6, [{"start": 1, "end": 4}, {"start": 6, "end": 9}]),
        ],
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()
