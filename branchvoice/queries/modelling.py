"""Queries for building, incrementally loading, validating and exporting the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from branchvoice.operators import quality, star
from branchvoice.operators.joins import lookup_join
from branchvoice.plans import star_schema, star_upkeep
from branchvoice.queries.inputs import Inputs
from branchvoice.schemas import (
    DIMENSION_IDS,
    DIMENSIONS,
    FACT_REVIEWS,
    PLACE_DETAILS,
    RAW_REVIEWS,
    STORED_DIMENSIONS,
    STORED_FACTS,
)


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four dimensions from the reviews, assigning IDs in member name order."""
    inputs = Inputs(spark, data_dir)
    members = star_schema.rebuild_dimensions(inputs.warehouse(), inputs.reviews())
    return members.select(*star.MEMBER_KEY, "member_id")


def rebuild_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension and fact tables from the reviews and return the facts."""
    inputs = Inputs(spark, data_dir)
    return star_schema.rebuild(inputs.warehouse(), inputs.reviews()).drop("review_id")


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new dimension members from the reviews and return both existing and new members."""
    inputs = Inputs(spark, data_dir)
    added = star_schema.add_members(inputs.warehouse(dimensions=True), inputs.reviews())
    stored = inputs.members().withColumns(
        {"stored_id": col("member_id"), "is_new": lit(False)}
    )
    members = stored.unionByName(
        added.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return members.select(*star.MEMBER_KEY, "member_id", "stored_id", "is_new")


def load_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new dimension members, append one fact per review, and return the appended facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(dimensions=True, facts=True)
    facts = star_schema.load_incrementally(
        warehouse, inputs.reviews(), load_id=data_dir
    )
    id_columns = ["source_id", "review_id", "place_id", *DIMENSION_IDS]
    return facts.select(
        *id_columns, "new_names", "review_text", "rating", "review_date"
    )


def merge_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a fact for each review missing from the fact table and return the appended facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(facts=True)
    facts = star_schema.append_missing_facts(
        warehouse, inputs.reviews(), inputs.members()
    )
    return facts.select("source_id", *FACT_REVIEWS.columns)


def propagate_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews into a star schema, apply fetched changes, and report the change per fact."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(reviews=True)
    previous_ids = star_schema.append_reviews(warehouse, inputs.reviews()).selectExpr(
        "source_id", "source_id AS stored_id", "review_id AS previous_review_id"
    )
    changes = star_upkeep.propagate_edits(
        warehouse, inputs.table(PLACE_DETAILS), inputs.stop_words(), inputs.lexicon()
    )
    history = previous_ids.join(
        changes.select("source_id", "change"), "source_id", "full"
    )
    facts = warehouse.read(star_schema.FACTS_WITH_LINEAGE).join(
        history, "source_id", "left"
    )
    for dimension in (DIMENSIONS[0], DIMENSIONS[-1]):
        name_lookup = warehouse.read(dimension.table).toDF(
            dimension.id_column, dimension.source
        )
        facts = lookup_join(facts, name_lookup, [dimension.id_column])
    return facts.fillna({"change": "kept"}).select(
        *(
            "stored_id",
            "place_id",
            "review_date",
            "change",
            "review_id",
            "previous_review_id",
        ),
        *("bank_id", "bank_name", "sentiment_id", "sentiment", "review_text", "rating"),
    )


def repair_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair star schema key violations without a rebuild and return the remaining facts."""
    warehouse = Inputs(spark, data_dir).warehouse(dimensions=True, facts=True)
    return star_upkeep.repair_keys(warehouse).select(
        *FACT_REVIEWS.columns, "copies", "changed_ids"
    )


def dimension_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how a rebuild would reassign member IDs, for consumers that use the old IDs."""
    inputs = Inputs(spark, data_dir)
    return star.preview_id_changes(inputs.reviews(), inputs.members())


def test_star_schema(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the twelve schema tests and write a report. Log failures, or raise if `strict`."""
    inputs = Inputs(spark, data_dir)
    return star_schema.run_schema_tests(inputs.warehouse(), inputs.members(), strict)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and names in the stored dimensions."""
    return quality.key_conflicts(Inputs(spark, data_dir).members())


def dimension_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a bank, branch, location or sentiment into multiple members."""
    return quality.name_variants(Inputs(spark, data_dir).reviews())


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table with no matching dimension member."""
    inputs = Inputs(spark, data_dir)
    return quality.orphan_keys(inputs.facts(), inputs.members())


def reconcile_raw_and_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate facts per place relative to the raw reviews."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile(inputs.reviews(), inputs.facts())


def star_bank_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews and ratings by bank and sentiment from the stored star schema."""
    inputs = Inputs(spark, data_dir)
    return star.bank_sentiment_report(inputs.facts(), inputs.members())


def document_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalog of stored tables with each column's type, null count and distinct count."""
    inputs = Inputs(spark, data_dir)
    tables = (RAW_REVIEWS, STORED_DIMENSIONS, STORED_FACTS)
    table_dfs = {table: inputs.table(table) for table in tables}
    return star_schema.write_catalog(inputs.warehouse(), table_dfs)


def export_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews with their dimension IDs to the dashboard CSV."""
    inputs = Inputs(spark, data_dir)
    return star_schema.export_dashboard_csv(
        inputs.warehouse(), inputs.reviews(), inputs.members()
    )
