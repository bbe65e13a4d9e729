"""Tests for job disk usage and shuffle volume, using synthetic reviews."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from branchvoice.operators import star
from branchvoice.plans import star_schema
from branchvoice.schemas import FACT_REVIEWS, RAW_REVIEWS, Table
from branchvoice.session import BROADCAST_BYTES
from tests.helpers import (
    assert_rows,
    local_path,
    reviews,
    settings,
    measure_shuffle_bytes,
)

ROW_COUNT = 2_000
TEXT_BYTES = ROW_COUNT * 2_048
# Even a tenth of the review IDs exceeds this broadcast limit.
LIMITED_BROADCAST_CONF = {
    BROADCAST_BYTES: 6_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def long_reviews(spark, warehouse):
    """Create a raw reviews table with distinct texts that compress poorly."""
    text_expr = (
        "array_join(transform(sequence(1, 16), n -> sha2(id || '/' || n, 512)), '')"
    )
    texts_df = spark.range(ROW_COUNT).selectExpr("id", f"{text_expr} AS review_text")
    return warehouse.append(
        RAW_REVIEWS, reviews(spark).unionByName(texts_df, allowMissingColumns=True)
    )


def test_warehouse_tables_are_compressed_with_zstandard(spark, warehouse):
    warehouse.append(RAW_REVIEWS, reviews(spark, {"review_text": "good"}).coalesce(1))
    (part_file,) = local_path(warehouse.folders(RAW_REVIEWS)[0]).glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_upsert_facts_shuffles_only_updated_review_texts(
    spark, warehouse, long_reviews
):
    star_schema.rebuild(warehouse, long_reviews)
    updated_df = long_reviews.withColumn("rating", expr("IF(id % 10 = 0, 5D, NULL)"))
    with settings(spark, LIMITED_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: star_schema.upsert_facts(warehouse, updated_df)
        )
    assert 0 < shuffle_bytes < TEXT_BYTES / 2
    facts_df = warehouse.read(FACT_REVIEWS).select("review_id", "review_text", "rating")
    assert_rows(facts_df, updated_df.select("id", "review_text", "rating"))


def test_dimension_lookup_avoids_shuffle_for_frequent_keys(
    spark, warehouse, long_reviews
):
    location_expr = "CASE id % 20 WHEN 0 THEN 'street ' || (10000 + id) WHEN 1 THEN NULL ELSE 'main' END"
    reviews_df = warehouse.replace(
        RAW_REVIEWS, long_reviews.withColumn("location", expr(location_expr))
    )
    members_df = star_schema.rebuild_dimensions(warehouse, reviews_df)

    def write_facts():
        warehouse.replace(FACT_REVIEWS, star.build_facts(reviews_df, members_df))

    with settings(spark, LIMITED_BROADCAST_CONF):
        assert 0 < measure_shuffle_bytes(spark, write_facts) < TEXT_BYTES / 5
    location_id_expr = (
        "CASE id % 20 WHEN 0 THEN 2 + id DIV 20 WHEN 1 THEN NULL ELSE 1 END"
    )
    facts_df = warehouse.read(FACT_REVIEWS).select(
        "review_id", "review_text", "location_id"
    )
    assert_rows(facts_df, reviews_df.selectExpr("id", "review_text", location_id_expr))
