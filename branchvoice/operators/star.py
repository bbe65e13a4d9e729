"""Transformations for the star schema's four dimension tables and its fact table.

The dimensions are unioned into one `members` DataFrame: (dimension, member_id, member_name).
This lets all four be built from a single scan of the reviews.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from branchvoice.functions.hashing import fingerprint
from branchvoice.functions.literals import collection_literal
from branchvoice.operators.duplicates import select_distinct_new_reviews
from branchvoice.operators.joins import (
    partial_broadcast_join,
    find_hot_keys,
    lookup_join,
    null_safe_join,
    estimate_row_bytes,
    salted_join,
    sparse_join,
)
from branchvoice.operators.numbering import with_row_number
from branchvoice.schemas import (
    DIMENSION_IDS,
    DIMENSIONS,
    EXPORT_CSV,
    FACT_NATURAL_KEY,
    FACT_REVIEWS,
    STORED_DIMENSIONS,
    Dimension,
    Table,
)
from branchvoice.session import BROADCAST_BYTES, materialize, get_size_limit

MEMBER_KEY = ["dimension", "member_name"]
DIMENSION_NAMES = [dimension.name for dimension in DIMENSIONS]


def union_dimensions(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the four dimension tables into one members DataFrame."""
    dimension_dfs = [
        tables[dimension.table].select(
            lit(dimension.name), dimension.id_column, dimension.label
        )
        for dimension in DIMENSIONS
    ]
    return reduce(DataFrame.union, dimension_dfs).toDF(*STORED_DIMENSIONS.columns)


def split_dimensions(members: DataFrame) -> dict[Table, DataFrame]:
    """Split a members DataFrame into the four dimension tables."""
    return {
        dimension.table: members.filter(col("dimension") == dimension.name)
        .select("member_id", "member_name")
        .toDF(*dimension.table.columns)
        for dimension in DIMENSIONS
    }


def unpivot_dimensions(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each row into one row per dimension, with `member_name`, `member_id`, or both."""
    structs = []
    for dimension in DIMENSIONS:
        column_map = {"member_name": dimension.source, "member_id": dimension.id_column}
        fields = [
            col(old).alias(new) for new, old in column_map.items() if old in df.columns
        ]
        structs.append(struct(lit(dimension.name).alias("dimension"), *fields))
    return df.select(*extra_columns, inline(array(*structs)))


def _distinct_member_names(reviews: DataFrame) -> DataFrame:
    return unpivot_dimensions(reviews).select(*MEMBER_KEY).distinct()


def build_members(reviews: DataFrame) -> DataFrame:
    """Assign ids from 1 to each dimension's names in code point order. Null gets the last id."""
    sort_order = [asc_nulls_last("member_name")]
    return with_row_number(
        _distinct_member_names(reviews), sort_order, "member_id", by="dimension"
    )


def build_new_members(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Build members for the reviews' new names, continuing each dimension's id sequence."""
    existing = members.filter(col("dimension").isin(DIMENSION_NAMES))
    max_ids = dict(existing.groupBy("dimension").agg(F.max("member_id")).collect())
    id_offset = coalesce(
        collection_literal(max_ids, "map<string, bigint>")[col("dimension")], lit(0)
    )
    new_names = (
        _distinct_member_names(reviews)
        .dropna()
        .join(existing.select(*MEMBER_KEY).distinct(), MEMBER_KEY, "left_anti")
    )
    numbered = with_row_number(
        new_names, ["member_name"], "member_id", by="dimension", after=id_offset
    )
    return numbered.select(*STORED_DIMENSIONS.columns)


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Return one member per dimension and non-null name, keeping the lowest id."""
    named_members = members.filter(col("member_name").isNotNull())
    return named_members.groupBy(*MEMBER_KEY).agg(F.min("member_id").alias("member_id"))


def with_dimension_ids(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Add bank_id, branch_id, location_id and sentiment_id; null for a null or unknown name.

    Any extra `member_x` column of `members` is added as bank_x, branch_x and so on. Dimensions
    within the size limit are broadcast. Larger ones are first joined to the distinct combinations
    of names, so a review is shuffled once for all of them, or not at all if its names are frequent.
    """
    named_members = members.filter(col("dimension").isin(DIMENSION_NAMES)).dropna(
        subset="member_name"
    )
    sizes = dict(
        named_members.groupBy("dimension")
        .agg(F.sum(estimate_row_bytes(named_members)))
        .collect()
    )
    broadcast_limit = get_size_limit(reviews.sparkSession, BROADCAST_BYTES)
    large_dimensions = [
        dimension
        for dimension in DIMENSIONS
        if sizes.get(dimension.name, 0) > broadcast_limit
    ]
    if large_dimensions:
        join_keys = [dimension.source for dimension in large_dimensions]
        id_lookup = reviews.groupBy(*join_keys).agg(count("*").alias("occurrences"))
        for dimension in large_dimensions:
            id_lookup = salted_join(
                materialize(id_lookup),
                _ids(named_members, dimension),
                [dimension.source],
                "left",
            )
        reviews = partial_broadcast_join(reviews, materialize(id_lookup), join_keys)
    for dimension in DIMENSIONS:
        if dimension not in large_dimensions:
            reviews = reviews.join(
                broadcast(_ids(named_members, dimension)), dimension.source, "left"
            )
    return reviews


def _ids(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension's members, with columns renamed to match the reviews."""
    value_columns = [name for name in members.columns if name not in MEMBER_KEY]
    alias_exprs = [
        f"{name} AS {name.replace('member', dimension.name)}" for name in value_columns
    ]
    dimension_members = members.filter(col("dimension") == dimension.name)
    return dimension_members.selectExpr(
        f"member_name AS {dimension.source}", *alias_exprs
    )


def _select_fact_source_columns(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    return reviews.select(
        "id",
        *FACT_NATURAL_KEY,
        *(dimension.source for dimension in DIMENSIONS),
        *extra_columns,
    )


def build_facts(
    reviews: DataFrame, members: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one fact per review, preserving the review's id and any `extra_columns`."""
    facts = with_dimension_ids(
        _select_fact_source_columns(reviews, *extra_columns), members
    )
    return facts.withColumnRenamed("id", "review_id").select(
        *FACT_REVIEWS.columns, *extra_columns
    )


def build_incremental_facts(
    reviews: DataFrame, members: DataFrame, id_offset: int
) -> DataFrame:
    """Build one fact per review, with the review's id as `source_id`.

    Fact ids start after `id_offset` and are assigned in arbitrary order.
    """
    numbered = with_row_number(
        _select_fact_source_columns(reviews), [], "review_id", after=id_offset
    )
    facts = with_dimension_ids(numbered, members).withColumnRenamed("id", "source_id")
    return facts.drop(*(dimension.source for dimension in DIMENSIONS))


def find_reviews_without_fact(reviews: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the reviews missing from the fact table, keeping the first of any duplicates."""
    return select_distinct_new_reviews(
        _select_fact_source_columns(reviews), facts, FACT_NATURAL_KEY, ["id"]
    )


def find_reviews_to_upsert(
    reviews: DataFrame, facts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return `id` and `review_id` for reviews whose fact is stale or missing (null `review_id`).

    Facts are matched to reviews on source_id, place and date, which are stable across edits.
    A rebuilt fact has no source_id, because its review_id is already the source review's id.
    """
    join_keys = ["id", "place_id", "review_date"]
    content_columns = ["review_text", "rating", *DIMENSION_IDS]
    source = with_dimension_ids(_select_fact_source_columns(reviews), members)
    source = source.select(*join_keys, fingerprint(content_columns).alias("wanted"))
    target = facts.withColumn("id", coalesce("source_id", "review_id"))
    target = target.select(
        *join_keys, "review_id", fingerprint(content_columns).alias("stored")
    )
    joined = null_safe_join(source, target, join_keys, "left")
    return joined.filter("NOT wanted <=> stored").select("id", "review_id")


def build_fact_upserts(
    reviews: DataFrame, upsert_ids: DataFrame, members: DataFrame, id_offset: int
) -> DataFrame:
    """Build facts for the output of `find_reviews_to_upsert`, tagged with their `change` type.

    New facts get ids above `id_offset`.
    """
    inserts = with_row_number(
        upsert_ids.filter("review_id IS NULL"), [], "review_id", after=id_offset
    )
    changes = inserts.withColumn("change", lit("inserted")).unionByName(
        upsert_ids.filter("review_id IS NOT NULL").withColumn("change", lit("replaced"))
    )
    facts = with_dimension_ids(
        sparse_join(_select_fact_source_columns(reviews), changes, ["id"], "inner"),
        members,
    )
    return facts.selectExpr(*FACT_REVIEWS.columns, "id AS source_id", "change")


def _select_export_columns(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        *(name for name in EXPORT_CSV.columns if name in reviews.columns)
    )


def build_export_rows(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Return distinct reviews with their dimension names and ids, but without review ids.

    Rows are sorted by place descending. One range shuffle serves both sorting and deduplication:
    a row hash co-locates duplicates while letting a very large place span several partitions.
    """
    joined = with_dimension_ids(
        _deduplicate_hot_keys(_select_export_columns(reviews)),
        materialize(members.distinct()),
    )
    hashed = joined.withColumn("_hash", xxhash64(*joined.columns))
    sort_order = [desc_nulls_first("place_id"), "_hash"]
    deduplicated = hashed.repartitionByRange(*sort_order).distinct()
    return deduplicated.sortWithinPartitions(*sort_order).select(*EXPORT_CSV.columns)


def _deduplicate_hot_keys(reviews: DataFrame) -> DataFrame:
    """Deduplicate rows with a hot (place_id, review_date) key before the shuffle to avoid skew."""
    key_columns = ["place_id", "review_date"]
    hot_keys = find_hot_keys(reviews, key_columns)
    if hot_keys.isEmpty():
        return reviews
    is_hot_key = xxhash64(*key_columns) == col("_key")
    hot_rows = reviews.join(broadcast(hot_keys), is_hot_key, "left_semi").distinct()
    return reviews.join(broadcast(hot_keys), is_hot_key, "left_anti").union(
        materialize(hot_rows)
    )


def preview_id_changes(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each member's current id with the id that a rebuild from `reviews` would assign."""
    stored = deduplicate_members(
        members.filter(col("dimension").isin(DIMENSION_NAMES))
    ).select(
        *MEMBER_KEY, col("member_id").alias("stored_id"), lit(True).alias("is_stored")
    )
    rebuilt = (
        build_members(reviews).dropna().withColumnRenamed("member_id", "rebuilt_id")
    )
    change_type = (
        when(col("rebuilt_id").isNull(), "removed")
        .when(col("is_stored").isNull(), "added")
        .when(col("stored_id") == col("rebuilt_id"), "same")
        .otherwise("renumbered")
    )
    joined = stored.join(rebuilt, MEMBER_KEY, "full")
    return joined.select(
        *MEMBER_KEY, "stored_id", "rebuilt_id", change_type.alias("change")
    )


def member_usage(
    reviews: DataFrame, facts: DataFrame, members_before: DataFrame
) -> DataFrame:
    """Count facts per member name and id, alongside the id that the name had before the load.

    Facts are joined to reviews on `source_id`.
    """
    names = reviews.select("id", *(dimension.source for dimension in DIMENSIONS))
    ids = facts.select(
        col("source_id").alias("id"), *(dimension.id_column for dimension in DIMENSIONS)
    )
    fact_counts = (
        unpivot_dimensions(names.join(ids, "id"))
        .filter(col("member_name").isNotNull())
        .groupBy(*MEMBER_KEY, "member_id")
        .agg(count("*").alias("facts"))
    )
    previous_ids = deduplicate_members(members_before).select(
        *MEMBER_KEY, col("member_id").alias("stored_id"), lit(False).alias("is_new")
    )
    return (
        fact_counts.join(previous_ids, MEMBER_KEY, "left")
        .fillna({"is_new": True})
        .select(*MEMBER_KEY, "is_new", "stored_id", "member_id", "facts")
    )


def bank_sentiment_report(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the review count, location count and mean rating by bank and sentiment.

    Facts are aggregated by id before names are looked up. An id with several names uses the one
    that sorts first, so every fact is counted exactly once.
    """
    aggregated = facts.groupBy("bank_id", "sentiment_id", "location_id").agg(
        count("*").alias("reviews"),
        count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
    )
    for dimension_name, label_column in (
        ("bank", "bank_name"),
        ("sentiment", "sentiment_label"),
    ):
        labels = (
            members.filter(
                (col("dimension") == dimension_name) & col("member_id").isNotNull()
            )
            .groupBy(col("member_id").alias(f"{dimension_name}_id"))
            .agg(F.min("member_name").alias(label_column))
        )
        aggregated = lookup_join(aggregated, labels, [f"{dimension_name}_id"])
    return aggregated.groupBy("bank_name", "sentiment_label").agg(
        F.sum("reviews").alias("reviews"),
        count_distinct("location_id").alias("locations"),
        try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
    )
