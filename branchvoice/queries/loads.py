"""Queries for validating and loading landing files and deduplicating the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from branchvoice.operators import duplicates, loading
from branchvoice.plans import enrich, load
from branchvoice.queries.inputs import Inputs
from branchvoice.schemas import (
    LABEL_COLUMNS,
    LANDING_LINES,
    PLACE_DETAILS,
    RAW_REVIEWS,
    REVIEW_COLUMNS,
)
from branchvoice.sources.landing import parse_lines, read_landing_table


def parse_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing record with its typed values or rejection reason."""
    inputs = Inputs(spark, data_dir)
    return load.screen_records(inputs.warehouse(), parse_lines(inputs.landing_lines()))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-load data quality metrics for each landing file."""
    return loading.audit_files(Inputs(spark, data_dir).landing_lines())


def redelivered_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that fully or partially duplicate another file under a new name."""
    return loading.redelivered_files(Inputs(spark, data_dir).table(LANDING_LINES))


def load_landing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing records to the raw table, snapshot it, and return the full table."""
    warehouse = Inputs(spark, data_dir).warehouse(reviews=True)
    load.load_and_snapshot(warehouse, read_landing_table(spark, data_dir))
    return warehouse.read(RAW_REVIEWS)


def load_new_reviews_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landing reviews not already in the raw table and return the appended rows."""
    warehouse = Inputs(spark, data_dir).warehouse(reviews=True)
    appended = load.load_files(
        warehouse, read_landing_table(spark, data_dir), new_only=True
    )
    return appended.select("id", *loading.RECORD, *REVIEW_COLUMNS)


def merge_refetched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched reviews into the raw table and return each row with its merge action."""
    inputs = Inputs(spark, data_dir)
    merged = load.merge_fetches(
        inputs.warehouse(reviews=True), inputs.table(PLACE_DETAILS)
    )
    stored_id = when(col("action") != "inserted", col("id")).alias("stored_id")
    output_columns = [
        "action",
        "place_id",
        "review_date",
        "bank_name",
        "review_text",
        "rating",
    ]
    return merged.select(stored_id, *output_columns, *LABEL_COLUMNS)


def raw_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV snapshot of the raw table and read it back."""
    warehouse = Inputs(spark, data_dir).warehouse(reviews=True)
    load.write_snapshot(warehouse)
    return load.read_snapshot(warehouse)


def remove_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and overwrite the raw table, keeping the lowest ID for each review."""
    warehouse = Inputs(spark, data_dir).warehouse(reviews=True)
    return enrich.remove_duplicates(warehouse).select(*RAW_REVIEWS.columns)


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate reviews and flag those where deduplication would lose labels."""
    return duplicates.find_duplicate_groups(Inputs(spark, data_dir).reviews())


def duplicates_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct reviews that become duplicates after text cleaning."""
    inputs = Inputs(spark, data_dir)
    return duplicates.find_normalized_duplicates(inputs.texts(), inputs.stop_words())


def edited_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews with multiple stored versions due to edits between loads."""
    return duplicates.find_edited_reviews(Inputs(spark, data_dir).reviews())
