"""Tests for CSV and JSON round trips and exactly-once ingestion of landing files."""

import json
import os
from datetime import datetime

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from branchvoice.schemas import (
    PLACE_DETAILS,
    RAW_REVIEWS,
    STOP_WORDS,
)
from branchvoice.sources.tables import read_table
from tests.helpers import reviews, rows_of

TEXT_FRAGMENTS = [*"\",\\'\r\n\t #é👍\u2028", "\r\n", '""', '\\"', "NA", "null"]
special_char_rows = st.lists(
    st.fixed_dictionaries(
        {
            "review_text": st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1).map(
                "".join
            ),
            "rating": st.none() | st.floats(allow_nan=False, allow_infinity=False),
            "review_date": st.none() | st.datetimes(),
        }
    ),
    min_size=30,
    max_size=30,
)


def test_read_table_supports_json_lines_and_csv(spark, tmp_path):
    fetch = {
        "fetch_id": 1,
        "fetched_at": "2025-06-08T10:00:00",
        "reviews": [{"time": 5, "x": 1}],
    }
    (tmp_path / "place_details.json").write_text(json.dumps(fetch))
    (tmp_path / "stop_words.csv").write_bytes(b"word,language\r\ndon't,en\r\n")
    details_df = read_table(spark, str(tmp_path), PLACE_DETAILS)
    assert rows_of(details_df, "fetched_at", "reviews.time") == [
        (datetime(2025, 6, 8, 10), [5])
    ]
    assert rows_of(read_table(spark, str(tmp_path), STOP_WORDS)) == [("don't", "en")]
    with pytest.raises(FileNotFoundError, match="raw_reviews"):
        read_table(spark, str(tmp_path), RAW_REVIEWS)


def test_read_table_rejects_csv_with_swapped_columns(spark, tmp_path):
    (tmp_path / "stop_words.csv").write_text("language,word\nen,the\n")
    with pytest.raises(Exception, match="stop_words.csv"):
        read_table(spark, str(tmp_path), STOP_WORDS).collect()
