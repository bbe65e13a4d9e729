"""Review deduplication. Each collection run refetches the latest reviews, and loads append them.

All operators use aggregations, so even a large duplicate group is reduced to one row per task
before the shuffle. When the output doesn't need the review text, only its fingerprint is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from branchvoice.functions.hashing import FINGERPRINT_COLUMN, fingerprint
from branchvoice.operators.cleaning import cleaned_text, with_tokens
from branchvoice.operators.joins import (
    hash_join_keys,
    lookup_join,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from branchvoice.schemas import LABEL_COLUMNS, REVIEW_COLUMNS
from branchvoice.session import materialize


def deduplicate_reviews(
    reviews: DataFrame, key_cols: Sequence[str] = REVIEW_COLUMNS
) -> DataFrame:
    """Keep the row with the lowest id per key, and add the key's row count as `copies`."""
    payload = struct(*(name for name in reviews.columns if name not in key_cols))
    # Spark uses a sort-based aggregate here, and a leading hash resolves most comparisons early.
    return (
        reviews.groupBy(xxhash64(*key_cols), *key_cols)
        .agg(min_by(payload, "id").alias("first"), count("*").alias("copies"))
        .select(*key_cols, "first.*", "copies")
        .select(*reviews.columns, "copies")
    )


def deduplicate_stored_reviews(stored: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_reviews`, but shuffle only likely duplicates.

    A review with a unique hash has no duplicates and needs no shuffle. The table should be cheap
    to rescan.
    """
    duplicate_hashes = (
        hash_join_keys(stored, REVIEW_COLUMNS)
        .groupBy("_key")
        .count()
        .filter("count > 1")
    )
    candidates, unique_rows = split_by_bloom_filter(
        stored, duplicate_hashes, REVIEW_COLUMNS
    )
    return unique_rows.withColumn("copies", lit(1).cast("bigint")).unionByName(
        deduplicate_reviews(candidates)
    )


def select_distinct_new_reviews(
    candidates: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the first candidate by `order_cols` for each key not yet stored, in one shuffle.

    Keys are compared by value. If there are too many candidates to prefilter the stored rows, only
    the SHA-256 fingerprints of the stored keys are shuffled and compared.
    """
    prefiltered = prefilter_by_keys(stored, candidates, key_cols)
    compare_cols = [] if prefiltered is stored else list(key_cols)
    dedup_key = [fingerprint(key_cols), *compare_cols]
    payload = struct(*(name for name in candidates.columns if name not in compare_cols))
    first_payload = min_by("rest", struct(*(col("rest")[name] for name in order_cols)))
    return (
        candidates.select(*dedup_key, payload.alias("rest"))
        .unionByName(prefiltered.select(*dedup_key), allowMissingColumns=True)
        .groupBy(FINGERPRINT_COLUMN, *compare_cols)
        .agg(
            first_payload.alias("first"),
            bool_and(col("rest").isNotNull()).alias("unseen"),
        )
        .filter("unseen")
        .select(*compare_cols, "first.*")
        .select(*candidates.columns)
    )


def find_duplicate_groups(reviews: DataFrame) -> DataFrame:
    """Find reviews that are stored more than once.

    `loses_label` is true when a label column is null in the first row but set in a later duplicate.
    """
    first_labelled_ids = [
        F.min(when(col(name).isNotNull(), col("id"))) for name in LABEL_COLUMNS
    ]
    loses_label = greatest(F.min("id"), *first_labelled_ids) > F.min("id")
    return (
        reviews.groupBy(fingerprint(REVIEW_COLUMNS), "place_id", "review_date")
        .agg(
            F.min("id").alias("kept_id"),
            F.max("id").alias("last_id"),
            count("*").alias("copies"),
            loses_label.alias("loses_label"),
        )
        .filter(col("copies") > 1)
        .select(
            "kept_id", "last_id", "copies", "place_id", "review_date", "loses_label"
        )
    )


def find_normalized_duplicates(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Find groups of reviews whose texts differ only in case, punctuation, spacing or stop words.

    These groups are rare, so the text is joined back afterwards, for each group's first row only.
    """

    def with_cleaned_text(df: DataFrame) -> DataFrame:
        return with_tokens(df, stop_words).withColumn("cleaned_text", cleaned_text())

    normalized_key_cols = [
        name.replace("review_text", "cleaned_text") for name in REVIEW_COLUMNS
    ]
    groups = materialize(
        with_cleaned_text(reviews.filter(col("review_text").isNotNull()))
        .groupBy(
            fingerprint(normalized_key_cols),
            fingerprint(["review_text"]).alias("as_written"),
        )
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .groupBy(FINGERPRINT_COLUMN)
        .agg(
            F.min("id").alias("id"),
            F.sum("copies").alias("row_count"),
            count("*").alias("raw_texts"),
        )
        .filter(col("raw_texts") > 1)
        .drop(FINGERPRINT_COLUMN)
    )
    first_rows = lookup_join(
        reviews.select("id", "place_id", "review_text"), groups, ["id"], "inner"
    )
    return with_cleaned_text(first_rows).selectExpr(
        "id AS first_id", "place_id", "cleaned_text", "row_count", "raw_texts"
    )


def find_edited_reviews(reviews: DataFrame) -> DataFrame:
    """Find reviews stored in several versions that differ in text or rating.

    Each version counts as a separate review elsewhere. Versions are matched on place and posting
    timestamp, which edits preserve, and ordered by first load. The Unix epoch is a sentinel for an
    unknown date, so those rows are excluded.
    """
    review_key = ["place_id", "review_date"]
    versions = (
        reviews.filter(
            "place_id IS NOT NULL AND review_date <> TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        )
        .groupBy(*review_key, fingerprint(["review_text"]), "rating")
        .agg(F.min("id").alias("id"))
    )
    return (
        versions.groupBy(*review_key)
        .agg(
            count("*").alias("versions"),
            F.min("id").alias("first_id"),
            F.max("id").alias("latest_id"),
            min_by("rating", "id").alias("first_rating"),
            max_by("rating", "id").alias("latest_rating"),
        )
        .filter(col("versions") > 1)
    )
