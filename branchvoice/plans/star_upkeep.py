"""Star schema maintenance without a full rebuild. Each job validates its result before commit."""

from pyspark.sql import DataFrame

from branchvoice.operators import quality, repair, star
from branchvoice.operators.joins import lookup_join
from branchvoice.plans import enrich, load, star_schema
from branchvoice.schemas import (
    FACT_REVIEWS,
    RAW_REVIEWS,
    REMOVED_MEMBERS,
    REPAIRED_FACTS,
    STORED_DIMENSIONS,
)
from branchvoice.session import materialize
from branchvoice.sources.warehouse import Warehouse


class StarIntegrityError(Exception):
    """Raised when a job's result fails an integrity check and is not committed."""


def _require_no_violations(**violations: DataFrame) -> None:
    for check_name, invalid_rows in violations.items():
        if example := invalid_rows.first():
            raise StarIntegrityError(
                f"Found {check_name.replace('_', ' ')}, such as {example}."
            )


def propagate_edits(
    warehouse: Warehouse, details: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Merge fetched reviews into the raw table, fill missing sentiments, and upsert the facts.

    Assumes a star schema built from raw review text. Returns the inserted or replaced facts.
    """
    with warehouse.transaction():
        load.merge_fetches(warehouse, details)
        if (
            not warehouse.read_unsealed(RAW_REVIEWS)
            .filter("sentiment IS NULL")
            .isEmpty()
        ):
            enrich.analyze_sentiment(warehouse, stop_words, lexicon)
        reviews = warehouse.read(RAW_REVIEWS)
        upserted_facts = star_schema.upsert_facts(warehouse, reviews)
        reconciliation = quality.reconcile(reviews, warehouse.read(FACT_REVIEWS))
        _require_no_violations(
            places_whose_facts_differ=reconciliation.filter("only_raw + only_facts > 0")
        )
    return upserted_facts


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Deduplicate ids and names, repair foreign keys, and return the remaining facts.

    Removed members, and facts that are modified or dropped as duplicates, are quarantined with
    their original values.
    """
    with warehouse.transaction():
        members = star_schema.read_members(warehouse)
        facts = warehouse.read(FACT_REVIEWS.widened("source_id bigint"))
        resolved_members = materialize(repair.resolve_member_names(members))
        valid_members = star_schema.replace_members(
            warehouse, materialize(star.deduplicate_members(resolved_members))
        )
        repaired_facts = warehouse.replace(
            FACT_REVIEWS, repair.repair_fact_keys(facts, resolved_members)
        )

        unchanged_ids = repaired_facts.filter("changed_ids = 0").select("review_id")
        affected_ids = materialize(
            facts.select("review_id").join(unchanged_ids, "review_id", "left_anti")
        )
        quarantined = {
            REMOVED_MEMBERS: members.exceptAll(
                valid_members.select(*STORED_DIMENSIONS.columns)
            ),
            REPAIRED_FACTS: lookup_join(
                facts, affected_ids, ["review_id"], "left_semi"
            ),
        }
        warehouse.write(quarantined, replace=False)

        review_id_counts = repaired_facts.groupBy("review_id").count()
        _require_no_violations(
            failed_tests=star_schema.run_schema_tests(warehouse, valid_members).filter(
                "NOT passed"
            ),
            key_conflicts=quality.key_conflicts(valid_members),
            orphan_keys=quality.orphan_keys(repaired_facts, valid_members),
            bad_review_ids=review_id_counts.filter("count > 1 OR review_id IS NULL"),
        )
    return repaired_facts
