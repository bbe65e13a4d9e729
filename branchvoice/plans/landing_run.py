"""Pipeline from landing files to the star schema: the daily steps that need no trained model."""

from pyspark.sql import DataFrame

from branchvoice.operators import sentiment
from branchvoice.plans import enrich, load, star_schema
from branchvoice.plans.steps import run_steps
from branchvoice.schemas import CLEANED_REVIEWS, ENRICHED_REVIEWS, FACT_REVIEWS
from branchvoice.sources.warehouse import Warehouse

# Pass the duplicate count through to the facts. Joining it back would shuffle all review text.
_COPIES_COLUMN_DDL = "copies bigint"
_CLEANED_WITH_COPIES = CLEANED_REVIEWS.widened(_COPIES_COLUMN_DDL)
_ENRICHED_WITH_COPIES = ENRICHED_REVIEWS.widened(_COPIES_COLUMN_DDL)
FACTS_WITH_COPIES = FACT_REVIEWS.widened(_COPIES_COLUMN_DDL)


def run_landing_to_star(
    warehouse: Warehouse,
    run_id: str,
    records: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
) -> list[str]:
    """Run the steps not yet completed for `run_id`, and return their names."""

    def label_sentiment() -> None:
        labelled = sentiment.fill_sentiment(
            warehouse.read(_CLEANED_WITH_COPIES), stop_words, lexicon
        )
        warehouse.replace(
            ENRICHED_REVIEWS, labelled.select(*_ENRICHED_WITH_COPIES.columns)
        )

    steps = {
        "load": lambda: load.load_files(warehouse, records),
        "snapshot": lambda: load.write_snapshot(warehouse),
        "deduplicate": lambda: enrich.remove_duplicates(warehouse),
        "clean": lambda: enrich.clean(warehouse, stop_words, _COPIES_COLUMN_DDL),
        "sentiment": label_sentiment,
        "star": lambda: star_schema.rebuild(
            warehouse, warehouse.read(_ENRICHED_WITH_COPIES), "copies"
        ),
    }
    return run_steps(warehouse, run_id, steps)
