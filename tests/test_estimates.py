"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter

import pytest

from branchvoice.operators import estimates
from branchvoice.schemas import RAW_REVIEWS, REVIEW_COLUMNS, STOP_WORDS
from tests.helpers import rows_of

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["data_dir", "odd_dir", "empty_dir"]
)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def assert_frequent_terms(result_df, exact_counts: dict[str, Counter]) -> None:
    rows = rows_of(result_df)
    reported_terms = {(language, token) for language, token, _, _ in rows}
    assert len(reported_terms) == len(rows)
    for language, token, occurrences, total in rows:
        assert total == exact_counts[language].total()
        assert exact_counts[language][token] >= 0.004 * total
        assert abs(occurrences - exact_counts[language][token]) <= 0.001 * total
    for language, token_counts in exact_counts.items():
        min_count = 0.005 * token_counts.total()
        assert {
            (language, token)
            for token, count in token_counts.items()
            if count >= min_count
        } <= reported_terms


def test_saturated_sketches_ignore_duplicates_and_row_order(spark):
    df = spark.range(120_000).selectExpr(
        "string(id % 40000) AS place_id",
        "string(id % 2) AS bank_name",
        *(f"string(id) AS {name}" for name in REVIEW_COLUMNS[2:]),
    )
    baseline = rows_of(estimates.estimate_distinct_counts(df).drop("row_count"))
    with_duplicates = rows_of(
        estimates.estimate_distinct_counts(df.union(df).repartition(3)).drop(
            "row_count"
        )
    )
    assert baseline == with_duplicates
    for is_total, _, place_count, review_count in baseline:
        assert is_within_tolerance(place_count, 40_000 if is_total else 20_000)
        assert is_within_tolerance(review_count, 120_000 if is_total else 60_000)


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    token_expr = "IF(id % 200 = 0, 'just in', IF(id % 260 = 1, 'just out', hex(id)))"
    tokenized_df = spark.range(200_000).selectExpr(
        "'en' AS language", f"array({token_expr}) AS tokens"
    )
    exact_counts = Counter(tokens[0] for (tokens,) in rows_of(tokenized_df, "tokens"))
    assert_frequent_terms(
        estimates.estimate_frequent_terms(tokenized_df), {"en": exact_counts}
    )
