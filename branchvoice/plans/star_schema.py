"""Jobs that build, incrementally load, test and export the star schema."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from branchvoice.operators import quality, star
from branchvoice.plans import folders
from branchvoice.schemas import (
    CATALOG,
    DIMENSIONS,
    EXPORT_CSV,
    FACT_REVIEWS,
    SCHEMA_TESTS,
    STAR_TABLES,
    Table,
)
from branchvoice.session import materialize
from branchvoice.sources.csv_files import write_csv
from branchvoice.sources.tables import empty_table
from branchvoice.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Appended facts record their source review's id and how many of its members were new at load time.
FACTS_WITH_LINEAGE = FACT_REVIEWS.widened("source_id bigint", "new_names int")


class SchemaTestsFailed(Exception):
    """Raised in strict mode, after the report is written. `failed` holds its failing rows."""

    def __init__(self, failed: list[Row]):
        summary = ", ".join(
            f"{row.dimension}.{row.test_name} ({row.failures})" for row in failed
        )
        super().__init__(f"Schema tests failed: {summary}")
        self.failed = failed


def read_members(warehouse: Warehouse) -> DataFrame:
    """Read the four dimension tables as one members DataFrame."""
    return star.union_dimensions(
        warehouse.read_together(*(dimension.table for dimension in DIMENSIONS))
    )


def replace_members(warehouse: Warehouse, members: DataFrame) -> DataFrame:
    """Overwrite the four dimension tables from a members DataFrame."""
    return star.union_dimensions(
        warehouse.write(star.split_dimensions(members), replace=True)
    )


def rebuild_dimensions(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Rebuild the dimensions from the reviews, assigning ids in name order."""
    return replace_members(warehouse, star.build_members(reviews))


def rebuild(warehouse: Warehouse, reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Rebuild the dimensions and then the facts, register all five as views, and return the facts.

    Ids change whenever a name is added, so the tables are always committed together.
    The reviews' `extra_columns` are also stored in the fact table.
    """
    with warehouse.transaction():
        members = rebuild_dimensions(warehouse, reviews)
        facts = warehouse.replace(
            FACT_REVIEWS, star.build_facts(reviews, members, *extra_columns)
        )
    warehouse.register_views(*STAR_TABLES)
    return facts


def add_members(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Append the reviews' new names to the dimensions, and return the new members."""
    with warehouse.transaction():
        new_members = star.build_new_members(reviews, read_members(warehouse))
        if not new_members.isEmpty():
            warehouse.write(star.split_dimensions(new_members), replace=False)
    return new_members


def append_reviews(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Atomically append new dimension members and one fact per review; return the new facts."""
    flag_columns = [f"{dimension.name}_is_new" for dimension in DIMENSIONS]
    with warehouse.transaction():
        existing_members = star.deduplicate_members(read_members(warehouse))
        new_members = add_members(warehouse, reviews).withColumn(
            "member_is_new", lit(1)
        )
        members = materialize(
            existing_members.unionByName(new_members, allowMissingColumns=True)
        )
        facts = star.build_incremental_facts(
            reviews, members, warehouse.greatest_id(FACT_REVIEWS)
        )
        new_name_count = sum(coalesce(flag, lit(0)) for flag in flag_columns)
        return warehouse.append(
            FACT_REVIEWS,
            facts.withColumn("new_names", new_name_count).drop(*flag_columns),
        )


def load_incrementally(
    warehouse: Warehouse, reviews: DataFrame, load_id: str
) -> DataFrame:
    """Run `append_reviews` once per `load_id`, so that retries are idempotent."""
    load_marker = f"star_load/{load_id}"
    with warehouse.transaction():
        if warehouse.marked(load_marker):
            return empty_table(warehouse.spark, FACTS_WITH_LINEAGE)
        facts = append_reviews(warehouse, reviews)
        warehouse.mark(load_marker)
    return facts


def upsert_facts(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Upsert and return the facts for new, edited or relabelled reviews.

    Existing ids are preserved. Facts for deleted reviews are kept, as are folders that contain no
    stale facts.
    """
    with warehouse.transaction():
        add_members(warehouse, reviews)
        members = materialize(star.deduplicate_members(read_members(warehouse)))
        facts = warehouse.read(FACTS_WITH_LINEAGE)
        max_id = warehouse.greatest_id(FACT_REVIEWS)
        upsert_ids = materialize(star.find_reviews_to_upsert(reviews, facts, members))
        upserts = star.build_fact_upserts(reviews, upsert_ids, members, max_id)
        if upsert_ids.isEmpty():
            return upserts
        folders.remove_rows(
            warehouse, FACT_REVIEWS, upsert_ids.select("review_id").dropna()
        )
        folders.compact_recent(warehouse, FACT_REVIEWS)
        return warehouse.append(FACT_REVIEWS, upserts)


def append_missing_facts(
    warehouse: Warehouse, reviews: DataFrame, members: DataFrame
) -> DataFrame:
    """Append and return a fact for each review that has none, without modifying the dimensions."""
    with warehouse.transaction():
        missing_reviews = star.find_reviews_without_fact(
            reviews, warehouse.read(FACT_REVIEWS)
        )
        max_id = warehouse.greatest_id(FACT_REVIEWS)
        facts = star.build_incremental_facts(
            missing_reviews, materialize(star.deduplicate_members(members)), max_id
        )
        return warehouse.append(FACT_REVIEWS, facts)


def run_schema_tests(
    warehouse: Warehouse, members: DataFrame, strict: bool = False
) -> DataFrame:
    """Write and return the report of all twelve tests. Failures are logged, or raised if strict."""
    report = warehouse.replace(SCHEMA_TESTS, quality.schema_tests(members))
    handle_test_failures(report, strict)
    return report


def handle_test_failures(report: DataFrame, strict: bool) -> None:
    if failed := sorted(report.filter(~col("passed")).collect()):
        if strict:
            raise SchemaTestsFailed(failed)
        log.warning("%s", SchemaTestsFailed(failed))


def write_catalog(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Overwrite and return the column catalog for the given tables."""
    return warehouse.replace(CATALOG, quality.column_catalog(tables))


def export_dashboard_csv(
    warehouse: Warehouse, reviews: DataFrame, members: DataFrame
) -> DataFrame:
    """Overwrite the dashboard CSV, sorted by place_id descending, and return its rows."""
    export_rows = star.build_export_rows(reviews, members)
    write_csv(export_rows, warehouse.root, EXPORT_CSV)
    return export_rows
