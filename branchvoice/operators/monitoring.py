"""Collection monitoring: places due for a fetch, gaps in review coverage and place history.

Fetches are aggregated to one row per place and day before any window function runs, which bounds
the window partition size even for frequently fetched places.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    datediff,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    transform,
    when,
)

from branchvoice.functions.dates import from_epoch_seconds, period_start
from branchvoice.operators.fetches import FETCHED_REVIEW, dated_entries

# The details API returns only a place's latest reviews, normally this many.
REVIEWS_PER_FETCH = 5
STALE_AFTER_DAYS = 3

_PLACE_DAY_KEY = ("place_id", "fetch_day")


def _fetch_succeeded() -> Column:
    """Check whether a fetch succeeded. A failed call returns no name, address or reviews."""
    return (
        coalesce("name", "formatted_address").isNotNull() | col("reviews").isNotNull()
    )


def _with_fetch_day(details: DataFrame) -> DataFrame:
    return details.withColumn("fetch_day", period_start("fetched_at", "day"))


def find_places_to_fetch(
    places: DataFrame, details: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Find places that were 'never_fetched', whose last fetch 'failed', or that are 'stale'.

    Age is relative to the latest fetch of any place, so backfills give the same result.
    """
    last_fetches = details.groupBy("place_id").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(when(_fetch_succeeded(), col("fetched_at"))).alias("last_answered_at"),
    )
    age_days = datediff(details.agg(F.max("fetched_at")).scalar(), "last_answered_at")
    reason = (
        when(col("last_fetched_at").isNull(), "never_fetched")
        .when(~col("last_answered_at").eqNullSafe(col("last_fetched_at")), "failed")
        .when(age_days > stale_after_days, "stale")
    )
    return (
        places.join(last_fetches, "place_id", "left")
        .select("place_id", "grid_no", reason.alias("reason"), "last_answered_at")
        .filter(col("reason").isNotNull())
    )


def find_review_gaps(
    details: DataFrame, stored: DataFrame, reviews_per_fetch: int = REVIEWS_PER_FETCH
) -> DataFrame:
    """Find time ranges in which reviews may have been missed because of the per-fetch limit.

    A gap occurs when a fetch hits the limit and the oldest review fetched that day is newer than
    the place's latest known review. A review is known from the first fetch that returned it,
    whether or not it is in `stored`. Only stored reviews that no fetch returned are treated as
    known from the start.
    """
    review_times = transform("reviews.time", from_epoch_seconds)
    fetch_ranges = _with_fetch_day(details).select(
        *_PLACE_DAY_KEY,
        array_min(review_times).alias("oldest"),
        array_max(review_times).alias("newest"),
        array_size("reviews.time").alias("listed"),
    )
    fetched_reviews = dated_entries(details).select(*FETCHED_REVIEW).distinct()
    stored_only = (
        stored.select(*FETCHED_REVIEW)
        .distinct()
        .join(fetched_reviews, FETCHED_REVIEW, "left_anti")
    )
    # These rows get a null fetch_day, so they sort first in the window.
    baseline = stored_only.withColumnRenamed("review_date", "newest")
    daily_ranges = (
        fetch_ranges.unionByName(baseline, allowMissingColumns=True)
        .groupBy(*_PLACE_DAY_KEY)
        .agg(
            F.min("oldest").alias("gap_to"),
            F.max("newest").alias("newest"),
            F.max("listed").alias("listed"),
        )
    )
    prior_days_window = (
        Window.partitionBy("place_id")
        .orderBy(asc_nulls_first("fetch_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_ranges.withColumn("gap_from", F.max("newest").over(prior_days_window))
        .filter(
            (col("listed") >= reviews_per_fetch) & (col("gap_to") > col("gap_from"))
        )
        .select(*_PLACE_DAY_KEY, "gap_from", "gap_to")
    )


def build_place_history(details: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of place names and addresses from each day's last successful fetch.

    `valid_from` is inclusive and `valid_to` is exclusive. The current version has a null `valid_to`.
    """
    latest_listing = max_by(
        struct("name", "formatted_address"), struct("fetched_at", "fetch_id")
    )
    place_window = Window.partitionBy("place_id").orderBy("fetch_day")
    return (
        _with_fetch_day(details.filter(_fetch_succeeded()))
        .groupBy(*_PLACE_DAY_KEY)
        .agg(latest_listing.alias("listing"))
        .withColumn("previous", lag("listing").over(place_window))
        .filter(~col("listing").eqNullSafe(col("previous")))
        .select(
            "place_id",
            row_number().over(place_window).alias("version"),
            "listing.*",
            col("fetch_day").alias("valid_from"),
            lead("fetch_day").over(place_window).alias("valid_to"),
        )
    )
