"""Queries for bank discovery and review collection."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice.operators import fetches, monitoring, search
from branchvoice.plans import collect
from branchvoice.queries.inputs import Inputs
from branchvoice.schemas import API_RESPONSES, PLACE_DETAILS, PLACES, SEARCH_GRID
from branchvoice.sources.tables import repartition_small_scan


def places_near_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all banks within the search radius of each grid point."""
    inputs = Inputs(spark, data_dir)
    return search.places_near(inputs.table(SEARCH_GRID), inputs.table(PLACES))


def grid_point_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the banks found by each grid point that no earlier point found."""
    grid = Inputs(spark, data_dir).table(SEARCH_GRID)
    return search.point_yield(grid, places_near_grid(spark, data_dir))


def uncovered_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return banks outside the grid's coverage, each with its nearest grid point."""
    inputs = Inputs(spark, data_dir)
    return search.uncovered_places(inputs.table(SEARCH_GRID), inputs.table(PLACES))


def collect_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest reviews of banks covered by the grid to the landing CSV."""
    inputs = Inputs(spark, data_dir)
    grid, places, details = map(inputs.table, (SEARCH_GRID, PLACES, PLACE_DETAILS))
    return collect.collect_reviews(inputs.warehouse(), grid, places, details)


def flatten_place_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the reviews from all historical fetches into rows for a backfill."""
    inputs = Inputs(spark, data_dir)
    return collect.backfill_fetches(inputs.warehouse(), inputs.table(PLACE_DETAILS))


def read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse place details API JSON responses and classify each as ok, failed or malformed."""
    inputs = Inputs(spark, data_dir)
    responses = repartition_small_scan(inputs.table(API_RESPONSES), "response_id")
    return collect.decode_answers(inputs.warehouse(), responses)


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews and places fetched per collection day."""
    return fetches.daily_counts(Inputs(spark, data_dir).table(PLACE_DETAILS))


def daily_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the previously unseen reviews fetched per collection day."""
    inputs = Inputs(spark, data_dir)
    return fetches.daily_novelty(inputs.table(PLACE_DETAILS), inputs.reviews())


def places_due_for_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return banks due for a fetch: never fetched, last fetch failed, or over three days stale."""
    inputs = Inputs(spark, data_dir)
    discovered_places = search.found_places(
        inputs.table(SEARCH_GRID), inputs.table(PLACES)
    )
    return monitoring.find_places_to_fetch(
        discovered_places, inputs.table(PLACE_DETAILS)
    )


def missed_review_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges in which reviews may have been missed.

    A gap occurs when a fetch hits the review limit and its oldest review is newer than the
    latest previously known review.
    """
    inputs = Inputs(spark, data_dir)
    return monitoring.find_review_gaps(inputs.table(PLACE_DETAILS), inputs.reviews())


def place_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's name and address history, which explains new dimension members."""
    return monitoring.build_place_history(Inputs(spark, data_dir).table(PLACE_DETAILS))
