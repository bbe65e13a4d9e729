"""Dashboard aggregations. Each takes reviews, optionally filtered with a `ReviewFilter`."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    desc,
    greatest,
    grouping,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
)

from branchvoice.functions.aggregates import rating_aggregates, sentiment_counts
from branchvoice.functions.dates import partition_year, period_start
from branchvoice.operators.cleaning import rating_or_null
from branchvoice.operators.joins import null_safe_join
from branchvoice.operators.numbering import with_rank
from branchvoice.operators.sentiment import NEGATIVE, POSITIVE
from branchvoice.schemas import FILTER_TOTALS, MONTHLY_TREND, YEAR_COLUMN
from branchvoice.session import materialize

BRANCH_KEY = ["bank_name", "branch_name"]


@dataclass(frozen=True)
class ReviewFilter:
    """Optional dashboard filters. A review must match every filter that is set.

    Values within a filter are combined with OR. Matching is case-sensitive and nulls never match.
    """

    first_day: date | None = None
    last_day: date | None = None
    banks: Sequence[str] | None = None
    sentiments: Sequence[str] | None = None
    languages: Sequence[str] | None = None
    bank_contains: Sequence[str] | None = None
    location_contains: Sequence[str] | None = None

    def apply(self, reviews: DataFrame) -> DataFrame:
        # Filter on the raw timestamp: casting it to a date would block Parquet predicate pushdown.
        if self.first_day is not None:
            reviews = reviews.filter(
                col("review_date") >= _start_of_day(self.first_day)
            )
        if self.last_day is not None:
            reviews = reviews.filter(
                col("review_date") < _start_of_day(self.last_day + timedelta(1))
            )
        if YEAR_COLUMN in reviews.columns:
            for day, compare in (
                (self.first_day, operator.ge),
                (self.last_day, operator.le),
            ):
                if day is not None:
                    # External directories are unpartitioned, so their year is null.
                    in_range = compare(
                        col(YEAR_COLUMN), partition_year(_start_of_day(day))
                    )
                    reviews = reviews.filter(in_range | isnull(YEAR_COLUMN))
        exact_filters = {
            "bank_name": self.banks,
            "sentiment": self.sentiments,
            "language": self.languages,
        }
        for column, values in exact_filters.items():
            if values is not None:
                reviews = reviews.filter(col(column).isin(list(values)))
        substring_filters = {
            "bank_name": self.bank_contains,
            "location": self.location_contains,
        }
        for column, substrings in substring_filters.items():
            if substrings is not None:
                matches = [col(column).contains(substring) for substring in substrings]
                reviews = reviews.filter(reduce(operator.or_, matches, lit(False)))
        return reviews


def _start_of_day(day: date) -> Column:
    return lit(day).cast("timestamp_ntz")


def _filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(col("review_date").isNotNull())


def _review_month() -> Column:
    return period_start("review_date", "month").alias("review_month")


def _rounded_avg_rating() -> Column:
    """Round the average rating so that floating-point summation order cannot break ties."""
    return F.round("avg_rating", 9)


def _partial_rating_aggregates() -> list[Column]:
    return [*rating_aggregates()[:2], F.sum("rating").alias("rating_sum")]


def _merge_rating_aggregates() -> list[Column]:
    """Merge `_partial_rating_aggregates` rows into the columns of `rating_aggregates`."""
    return [
        F.sum("reviews").alias("reviews"),
        F.sum("rated").alias("rated"),
        try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
    ]


def rating_trend(reviews: DataFrame, period: str = "day") -> DataFrame:
    """Return review count and average rating per branch by day, week, month, quarter or year."""
    period_col = period_start("review_date", period).alias(f"review_{period}")
    return (
        _filter_dated_reviews(reviews)
        .groupBy(*BRANCH_KEY, period_col)
        .agg(*rating_aggregates())
    )


def sentiment_trend(reviews: DataFrame, period: str = "week") -> DataFrame:
    """Return positive and negative review counts and average rating per branch and period."""
    period_col = period_start("review_date", period).alias(f"{period}_start")
    grouped = _filter_dated_reviews(reviews).groupBy(*BRANCH_KEY, period_col)
    return grouped.agg(*sentiment_counts(), *rating_aggregates()).drop("reviews")


def aggregate_by_bank_and_day(reviews: DataFrame) -> DataFrame:
    """Aggregate ratings and sentiments per bank and day. Also supports streaming DataFrames."""
    day = period_start("review_date", "day").alias("review_day")
    return (
        _filter_dated_reviews(reviews)
        .groupBy("bank_name", day)
        .agg(*rating_aggregates(), *sentiment_counts())
    )


def sentiment_shares(reviews: DataFrame) -> DataFrame:
    """Return each sentiment's share of reviews per branch and month."""
    grouped = _filter_dated_reviews(reviews).groupBy(
        *BRANCH_KEY, _review_month(), "sentiment"
    )
    monthly_total = F.sum("reviews").over(
        Window.partitionBy(*BRANCH_KEY, "review_month")
    )
    counts = grouped.agg(count("*").alias("reviews"))
    return counts.withColumn("share", col("reviews") / monthly_total)


def topic_ranking(reviews: DataFrame) -> DataFrame:
    """Rank topics by review count, separately for positive and negative reviews."""
    counts = (
        reviews.filter(
            col("sentiment").isin(POSITIVE, NEGATIVE) & col("topic").isNotNull()
        )
        .groupBy("sentiment", "topic")
        .agg(count("*").alias("reviews"))
    )
    return with_rank(
        counts, col("reviews"), "topic_rank", unique="topic", by="sentiment"
    )


def _aggregate_rated_branches(reviews: DataFrame) -> DataFrame:
    branches = reviews.filter(col("branch_name").isNotNull()).groupBy("branch_name")
    return branches.agg(*rating_aggregates()).filter(col("rated") > 0)


def branch_ranking(reviews: DataFrame) -> DataFrame:
    """Rank all rated branches by average rating."""
    branches = _aggregate_rated_branches(reviews)
    return with_rank(
        branches, _rounded_avg_rating(), "branch_rank", unique="branch_name"
    )


def top_branches(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """The best-rated branches. Among equals, the one with more ratings comes first."""
    sort_order = [_rounded_avg_rating().desc(), desc("rated"), "branch_name"]
    top_rated = _aggregate_rated_branches(reviews).orderBy(*sort_order).limit(limit)
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    return top_rated.select(position, "branch_name", "rated", "avg_rating")


def distribution(reviews: DataFrame, column: str) -> DataFrame:
    """Return the count and share of reviews for each value of `column`, including null."""
    counts = reviews.groupBy(column).agg(count("*").alias("reviews"))
    return counts.withColumn(
        "share", col("reviews") / counts.agg(F.sum("reviews")).scalar()
    )


def experience_curve(reviews: DataFrame) -> DataFrame:
    """Return the monthly review count, average rating and positive share of labelled reviews."""
    positive_share = avg((col("sentiment") == POSITIVE).cast("int")).alias(
        "positive_share"
    )
    return (
        _filter_dated_reviews(reviews)
        .groupBy(_review_month())
        .agg(*rating_aggregates(), positive_share)
    )


def filter_totals(reviews: DataFrame) -> DataFrame:
    """Precompute totals for every combination of the four filters, for dashboard lookups.

    The `by_` flags distinguish a null value from an unset filter. Reviews are pre-aggregated
    because the cube multiplies the row count by sixteen.
    """
    flags = {
        "by_bank": "bank_name",
        "by_sentiment": "sentiment",
        "by_language": "language",
        "by_month": "review_month",
    }
    flag_cols = [(grouping(column) == 0).alias(flag) for flag, column in flags.items()]
    partials = reviews.groupBy(
        "bank_name", "sentiment", "language", _review_month()
    ).agg(*_partial_rating_aggregates())
    # Ensure a grand total row even when the input is empty.
    zero_row = reviews.sparkSession.sql("SELECT 0L AS reviews, 0L AS rated")
    return (
        partials.unionByName(zero_row, allowMissingColumns=True)
        .cube(*flags.values())
        .agg(*flag_cols, *_merge_rating_aggregates())
        .filter((col("reviews") > 0) | ~greatest(*flags))
        .select(*FILTER_TOTALS.columns)
    )


def _star_label(rating: Column) -> Column:
    return F.round(rating).try_cast("bigint").cast("string")


def overview(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Compute the five tiles of the customer experience page, one row per (tile, label).

    All tiles are aggregated in a single pass. Unrated reviews are counted separately in that pass,
    then imputed with the overall average rating.
    """
    labels = {
        "sentiment": col("sentiment"),
        "language": col("language"),
        "stars": _star_label(rating_or_null()),
        "month": date_format(period_start("review_date", "month"), "yyyy-MM"),
        "top_branch": col("branch_name"),
    }
    partials = materialize(
        reviews.withColumns(labels | {"rating": rating_or_null()})
        .unpivot("rating", list(labels), "tile", "label")
        .filter(col("label").isNotNull() | ~col("tile").isin("month", "top_branch"))
        .groupBy("tile", "label", col("rating").isNull().alias("unrated"))
        .agg(count("*").alias("reviews"), F.sum("rating").alias("total"))
    )
    is_stars = col("tile") == "stars"
    is_unrated = col("unrated")
    overall_avg = (
        partials.filter(is_stars & ~is_unrated)
        .agg(F.sum("total") / F.sum("reviews"))
        .first()[0]
    )
    imputed_rating = lit(overall_avg).cast("double")
    label = (
        when(is_stars & is_unrated, _star_label(imputed_rating))
        .otherwise(col("label"))
        .alias("label")
    )
    rating_sum = F.sum(coalesce("total", col("reviews") * imputed_rating))
    tiles = partials.groupBy("tile", label).agg(
        F.sum("reviews").alias("reviews"),
        (rating_sum / F.sum("reviews")).alias("avg_rating"),
    )
    is_branch = col("tile") == "top_branch"
    sorted_branches = tiles.filter(is_branch).orderBy(
        _rounded_avg_rating().desc(), desc("reviews"), "label"
    )
    return tiles.filter(~is_branch).union(sorted_branches.limit(limit))


def build_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Aggregate ratings per bank and month, keeping rating sums for incremental loads."""
    grouped = _filter_dated_reviews(reviews).groupBy("bank_name", _review_month())
    trend = grouped.agg(*rating_aggregates(), F.sum("rating").alias("rating_sum"))
    return trend.withColumn("added", lit(0).cast("bigint"))


def compute_trend_upserts(trend: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Return the `build_monthly_trend` rows to upsert, with the new reviews merged in."""
    increment = build_monthly_trend(new_reviews).withColumn("added", col("reviews"))
    key_cols = MONTHLY_TREND.key
    affected_rows = null_safe_join(
        trend, increment.select(*key_cols), key_cols, "left_semi"
    )
    sums = [F.sum(name).alias(name) for name in ("added", "rating_sum")]
    return (
        affected_rows.unionByName(increment)
        .groupBy(*key_cols)
        .agg(*_merge_rating_aggregates(), *sums)
    )
