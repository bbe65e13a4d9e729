from datetime import datetime

import pytest

from branchvoice.functions.hashing import fingerprint
from branchvoice.operators import duplicates
from branchvoice.schemas import LANDING_LINES, REVIEW_COLUMNS
from branchvoice.session import BROADCAST_BYTES
from tests.helpers import assert_rows, reviews, rows_of, settings

NOON = datetime(2024, 1, 1, 12)


def test_deduplication_by_fingerprint_matches_deduplication_by_value(spark):
    reviews_df = reviews(
        spark,
        *(
            {},
            {},
            {"place_id": ""},
            {"bank_name": ""},
            {"place_id": "x"},
            {"bank_name": "x"},
        ),
        *({"place_id": "ab", "bank_name": "c"}, {"place_id": "a", "bank_name": "bc"}),
        *({"review_text": text} for text in ("é", "e\u0301", "É", "é ", "null")),
        *(
            {"rating": rating}
            for rating in (0.0, -0.0, 1e-300, float("nan"), float("nan"))
        ),
        *({"review_date": NOON.replace(microsecond=micros)} for micros in (0, 0, 1)),
    )
    fingerprints_df = reviews_df.select("id", fingerprint(REVIEW_COLUMNS))
    by_fingerprint_df = duplicates.deduplicate_reviews(
        fingerprints_df, fingerprints_df.columns[1:]
    )
    by_value_df = duplicates.deduplicate_reviews(reviews_df)
    assert rows_of(by_fingerprint_df, "id", "copies") == rows_of(
        by_value_df, "id", "copies"
    )
    assert by_value_df.count() == reviews_df.count() - 4


@pytest.mark.parametrize("limit", [2**20, 0])
def test_selects_only_first_occurrence_of_each_new_review(spark, limit):
    rows = [
        (1, "x", None),
        (5, None, "x"),
        (2, None, "x"),
        (3, None, None),
        (4, "", ""),
    ]
    candidates_df = spark.createDataFrame(rows, "number long, a string, b string")
    existing_df = spark.createDataFrame(
        [("x", None)] * 5 + [(None, None), ("y", "y")], ["a", "b"]
    )
    with settings(spark, {BROADCAST_BYTES: limit}):
        new_df = duplicates.select_distinct_new_reviews(
            candidates_df, existing_df, ["a", "b"], ["number"]
        )
        assert_rows(new_df, [(2, None, "x"), (4, "", "")])
