"""Dashboard charts and the aggregates that are materialized as tables."""

from functools import partial

from pyspark.sql import DataFrame

from branchvoice.functions.hashing import FINGERPRINT_COLUMN, fingerprint
from branchvoice.operators import cleaning, dashboards, duplicates, ratings, sentiment
from branchvoice.plans import progress
from branchvoice.plans.load import load_files
from branchvoice.schemas import (
    FILTER_TOTALS,
    MONTHLY_TREND,
    RAW_REVIEWS,
    REVIEW_COLUMNS,
)
from branchvoice.sources.warehouse import Warehouse

# Each chart function takes the DataFrame of reviews to display.
CHARTS = {
    "rating-trend": dashboards.rating_trend,
    "sentiment-trend": dashboards.sentiment_trend,
    "sentiment-shares": dashboards.sentiment_shares,
    "topics": dashboards.topic_ranking,
    "branch-ranking": dashboards.branch_ranking,
    "top-branches": dashboards.top_branches,
    "sentiments": partial(dashboards.distribution, column="sentiment"),
    "languages": partial(dashboards.distribution, column="language"),
    "ratings": partial(dashboards.distribution, column="rating"),
    "experience-curve": dashboards.experience_curve,
    "overview": dashboards.overview,
    "filter-totals": dashboards.filter_totals,
    "credible-ranking": ratings.credible_ranking,
    "rating-drops": ratings.rating_drops,
}


def build_overview_from_raw(
    reviews: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Build the overview as it will look once the reviews are deduplicated, cleaned and labelled.

    Sentiment depends only on the review's own row, so labelling runs first, in the scan stage.
    This keeps the review text out of the deduplication shuffle.
    """
    fingerprinted = reviews.select("*", fingerprint(REVIEW_COLUMNS))
    filled = fingerprinted.fillna({"review_text": cleaning.MISSING_TEXT_PLACEHOLDER})
    labelled = sentiment.fill_sentiment(filled, stop_words, lexicon).select(
        FINGERPRINT_COLUMN,
        "id",
        "sentiment",
        "language",
        "branch_name",
        "rating",
        "review_date",
    )
    return dashboards.overview(
        duplicates.deduplicate_reviews(labelled, [FINGERPRINT_COLUMN])
    )


def publish_filter_totals(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Overwrite and return the totals for every combination of dashboard filters."""
    return warehouse.replace(FILTER_TOTALS, dashboards.filter_totals(reviews))


def rebuild_trend(warehouse: Warehouse) -> DataFrame:
    """Recompute the monthly trend from the full raw table."""
    with warehouse.transaction():
        progress.note_caught_up(warehouse, MONTHLY_TREND)
        trend = dashboards.build_monthly_trend(warehouse.read(RAW_REVIEWS))
        return warehouse.replace(MONTHLY_TREND, trend)


def load_and_refresh_trend(
    warehouse: Warehouse, records: DataFrame | None = None
) -> DataFrame:
    """Load any new reviews, merge all pending reviews into the monthly trend, and return it.

    Only changed months are upserted, regardless of age. If already counted rows have been edited or
    deleted, the trend is rebuilt first. `added` counts the reviews merged since the last rebuild.
    """
    with warehouse.transaction():
        if progress.counted_up_to(warehouse, MONTHLY_TREND) is None:
            rebuild_trend(warehouse)
        if records is not None:
            load_files(warehouse, records, new_only=True)
        pending = progress.pending_reviews(warehouse, MONTHLY_TREND)
        upserts = dashboards.compute_trend_upserts(
            warehouse.read(MONTHLY_TREND), pending
        )
        warehouse.upsert(MONTHLY_TREND, upserts)
        progress.note_caught_up(warehouse, MONTHLY_TREND)
    return warehouse.read(MONTHLY_TREND)
