"""Tests for warehouse state after individual jobs, including failures and reruns."""

import pytest
from branchvoice.plans import maintenance
from branchvoice.schemas import (
    ENRICHED_REVIEWS,
    FACT_REVIEWS,
    PLACE_DETAILS,
    RAW_REVIEWS,
)
from tests.helpers import reviews, rows_of


def test_add_language_column_migrates_legacy_files_idempotently(
    spark, warehouse, tmp_path
):
    mixed_schema_dir = str(tmp_path / "mixed")
    reviews(spark, {"id": 3}).drop("language").write.parquet(mixed_schema_dir)
    reviews(spark, {"language": "fr"}, {"language": ""}, {"id": 4}).write.parquet(
        mixed_schema_dir, "append"
    )
    warehouse.adopt(RAW_REVIEWS, mixed_schema_dir)
    for _ in range(2):
        migrated_df = maintenance.add_language_column(warehouse)
        expected = [
            (1, "fr", False),
            (2, None, False),
            (3, None, True),
            (4, None, False),
        ]
        assert rows_of(migrated_df, "id", "language", "from_old_file") == expected
