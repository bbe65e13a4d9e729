"""Trends, rankings and distributions for the dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from branchvoice.operators import dashboards, estimates, ratings, sentiment
from branchvoice.operators.dashboards import ReviewFilter
from branchvoice.plans import reports
from branchvoice.queries.inputs import Inputs
from branchvoice.sources.landing import read_landing_table

# Default filters for the ranking and trend dashboard pages.
RANKING_PAGE = ReviewFilter(
    bank_contains=("Banque",),
    location_contains=("Rue", "Avenue"),
    languages=("fr", "ar"),
)
TREND_PAGE = ReviewFilter(
    first_day=date(2023, 1, 1),
    last_day=date(2024, 12, 31),
    banks=("Banque Orvanelle", "Crédit Tessavir", "Quillamar Bank"),
    sentiments=(sentiment.POSITIVE, sentiment.NEGATIVE),
)


def rating_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily average rating for each branch."""
    return dashboards.rating_trend(Inputs(spark, data_dir).reviews(), "day")


def sentiment_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sentiment distribution for each branch."""
    return dashboards.sentiment_shares(Inputs(spark, data_dir).reviews())


def filtered_sentiment_trend(
    spark: SparkSession, data_dir: str, *, filters: ReviewFilter = TREND_PAGE
) -> DataFrame:
    """Return weekly sentiment counts and average rating per branch for the filtered reviews."""
    return dashboards.sentiment_trend(
        filters.apply(Inputs(spark, data_dir).reviews()), "week"
    )


def experience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly review count, average rating and positive share across all reviews."""
    return dashboards.experience_curve(Inputs(spark, data_dir).reviews())


def refresh_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bank's monthly trend, then merge the new landing reviews into it."""
    warehouse = Inputs(spark, data_dir).warehouse(reviews=True)
    trend = reports.load_and_refresh_trend(
        warehouse, read_landing_table(spark, data_dir)
    )
    return trend.drop("rating_sum")


def top_topics_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored topics by review count, separately for positive and negative reviews."""
    return dashboards.topic_ranking(Inputs(spark, data_dir).reviews())


def branch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all branches by average rating."""
    return dashboards.branch_ranking(Inputs(spark, data_dir).reviews())


def filtered_branch_ranking(
    spark: SparkSession, data_dir: str, *, filters: ReviewFilter = RANKING_PAGE
) -> DataFrame:
    """Rank branches by average rating over the filtered reviews."""
    reviews = filters.apply(Inputs(spark, data_dir).reviews())
    return dashboards.branch_ranking(reviews).drop("reviews")


def top_rated_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated branches."""
    return dashboards.top_branches(Inputs(spark, data_dir).reviews())


def credible_branch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all branches by Bayesian average rating, so small samples don't dominate."""
    return ratings.credible_ranking(Inputs(spark, data_dir).reviews())


def branch_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months when a branch's rating fell significantly below its prior 12-month baseline."""
    return ratings.rating_drops(Inputs(spark, data_dir).reviews())


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reviews by stored sentiment."""
    return dashboards.distribution(Inputs(spark, data_dir).reviews(), "sentiment")


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reviews by stored language."""
    return dashboards.distribution(Inputs(spark, data_dir).reviews(), "language")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reviews by rating."""
    return dashboards.distribution(Inputs(spark, data_dir).reviews(), "rating")


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of counts and average ratings by bank, sentiment, language and month."""
    inputs = Inputs(spark, data_dir)
    return reports.publish_filter_totals(inputs.warehouse(), inputs.reviews())


def customer_experience_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all customer experience tiles from deduplicated, cleaned and labelled reviews."""
    inputs = Inputs(spark, data_dir)
    return reports.build_overview_from_raw(
        inputs.texts(), inputs.stop_words(), inputs.lexicon()
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct place and review counts per bank and overall, without deduplicating."""
    return estimates.estimate_distinct_counts(Inputs(spark, data_dir).reviews())


def approx_branch_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of average branch ratings, to compare without a full ranking."""
    return estimates.estimate_branch_rating_percentiles(
        Inputs(spark, data_dir).reviews()
    )
