"""Repair star schema keys, preserving all reviews and as many existing ids as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from branchvoice.operators.duplicates import deduplicate_reviews
from branchvoice.operators.joins import lookup_join
from branchvoice.operators.star import (
    DIMENSION_NAMES,
    MEMBER_KEY,
    deduplicate_members,
    with_dimension_ids,
)
from branchvoice.schemas import DIMENSION_IDS, DIMENSIONS, FACT_NATURAL_KEY
from branchvoice.session import materialize


def resolve_member_names(members: DataFrame) -> DataFrame:
    """Resolve each dimension member id to one name, taking the first in sort order on conflict."""
    valid_members = members.filter(col("dimension").isin(DIMENSION_NAMES)).dropna()
    return valid_members.groupBy("dimension", "member_id").agg(
        F.min("member_name").alias("member_name")
    )


def repair_fact_keys(facts: DataFrame, member_names: DataFrame) -> DataFrame:
    """Remap foreign keys to the lowest id for each member name, then deduplicate the facts.

    Orphaned foreign keys become null. The fact with the lowest review_id is kept, with its group's
    row count in `copies` and the number of its own keys that changed in `changed_ids`.
    """
    canonical_members = deduplicate_members(member_names).withColumnRenamed(
        "member_id", "remaining_id"
    )
    # Treat the old ids as member names to reuse the name-based dimension lookup.
    id_mapping = lookup_join(
        member_names, materialize(canonical_members), MEMBER_KEY, "inner"
    ).selectExpr(
        "dimension", "string(member_id) AS member_name", "remaining_id AS member_id"
    )
    id_exprs = {dim.source: col(dim.id_column).cast("string") for dim in DIMENSIONS}
    remapped = with_dimension_ids(
        facts.withColumns(id_exprs).drop(*DIMENSION_IDS), materialize(id_mapping)
    )
    changed_count = sum(
        (~col(old_id_col).eqNullSafe(new_id)).cast("int")
        for old_id_col, new_id in id_exprs.items()
    )
    repaired = remapped.withColumn("changed_ids", changed_count).drop(*id_exprs)
    deduplicated = deduplicate_reviews(
        repaired.withColumnRenamed("review_id", "id"), FACT_NATURAL_KEY + DIMENSION_IDS
    )
    return deduplicated.withColumnRenamed("id", "review_id")
