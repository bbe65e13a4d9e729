"""Sketch-based approximate aggregations, for when exact results aren't worth the shuffle cost.

A large group produces a sketch in every input partition. Sketches are merged in two stages, so that
no single task has to fetch them all.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from branchvoice.functions.hashing import fingerprint
from branchvoice.functions.literals import collection_literal
from branchvoice.schemas import REVIEW_COLUMNS

# Theta sketches of 2^14 hashes are exact up to that count, and have 0.8% standard error beyond.
# Unlike HyperLogLog, their estimates don't depend on row order.
_LOG_SKETCH_SIZE = 14
# Bounds the error of both a frequent term's share (0.035%) and a percentile's rank (0.01%).
_ACCURACY = 10_000
_MERGE_SHARDS = 512


def _shard_id() -> Column:
    return (spark_partition_id() % _MERGE_SHARDS).alias("shard")


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Count rows and estimate distinct places and reviews, per bank and in total."""
    review_hash = fingerprint(REVIEW_COLUMNS)
    # Sketches ignore empty strings, so hash the place ids too.
    place_hash = when(col("place_id").isNotNull(), xxhash64("place_id"))
    shard_sketches = reviews.groupBy("bank_name", _shard_id()).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(place_hash, _LOG_SKETCH_SIZE).alias("places"),
        theta_sketch_agg(review_hash, _LOG_SKETCH_SIZE).alias("reviews"),
    )
    sketch_cols = ("places", "reviews")
    merge_aggs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(theta_union_agg(name, _LOG_SKETCH_SIZE).alias(name) for name in sketch_cols),
    ]
    bank_sketches = shard_sketches.groupBy("bank_name").agg(*merge_aggs)
    grand_total = bank_sketches.agg(*merge_aggs)
    estimates = [theta_sketch_estimate(name).alias(name) for name in sketch_cols]
    return (
        bank_sketches.withColumn("is_total", lit(False))
        .unionByName(
            grand_total.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .select("is_total", "bank_name", "row_count", *estimates)
    )


def estimate_frequent_terms(
    tokenized: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Estimate which tokens make up at least `min_share` of each language's text.

    The threshold is 10% below `min_share`, so that sketch error doesn't drop a qualifying token.
    """
    threshold = 0.9 * min_share
    max_tracked = max(_ACCURACY, ceil(50 / min_share))
    sketch = expr(f"approx_top_k_accumulate(token, {max_tracked})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {ceil(2 / threshold)})"
    )
    return (
        tokenized.select(
            "language", _shard_id(), explode_outer("tokens").alias("token")
        )
        .filter(col("token").isNotNull())
        .groupBy("language", "shard")
        .agg(sketch.alias("sketch"), count("*").alias("total_tokens"))
        .groupBy("language")
        .agg(top_k.alias("top"), F.sum("total_tokens").alias("total_tokens"))
        .select("language", inline("top").alias("token", "occurrences"), "total_tokens")
        .filter(col("occurrences") >= threshold * col("total_tokens"))
    )


def estimate_branch_rating_percentiles(
    reviews: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate yearly percentiles of average branch ratings, weighting branches equally."""
    branch_averages = (
        reviews.filter(
            "branch_name IS NOT NULL AND rating IS NOT NULL AND review_date IS NOT NULL"
        )
        .groupBy(year("review_date").alias("review_year"), "branch_name")
        .agg(avg("rating").alias("mean"))
    )
    quantiles = percentile_approx("mean", [pct / 100 for pct in percentiles], _ACCURACY)
    return (
        branch_averages.groupBy("review_year")
        .agg(count("*").alias("branches"), quantiles.alias("avg_rating"))
        .withColumn("percentile", collection_literal(list(percentiles), "array<int>"))
        .select(
            "review_year", "branches", inline(arrays_zip("percentile", "avg_rating"))
        )
        .select("review_year", "percentile", "branches", "avg_rating")
    )
