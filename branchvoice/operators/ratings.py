"""Branch rankings and rating alerts that account for small sample sizes.

Unlike the dashboards' simple averages, these deduplicate reviews and exclude the sentinel value 0,
which marks a missing rating.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, month, sqrt, year

from branchvoice.functions.dates import period_start
from branchvoice.functions.hashing import fingerprint
from branchvoice.operators.numbering import with_rank
from branchvoice.schemas import REVIEW_COLUMNS
from branchvoice.session import materialize

RATING_RANGE = (1, 5)
PRIOR_RATING_COUNT = 10
BASELINE_MONTHS = 12
ALERT_Z_SCORE = -2.0

_LEAST_IN_MONTH, _LEAST_IN_BASELINE = 3, 10
# Without a variance floor, a baseline of identical ratings gives any drop an infinite z-score.
_MIN_VARIANCE = 0.25


def _select_distinct_ratings(reviews: DataFrame) -> DataFrame:
    rated_reviews = reviews.filter(
        col("rating").between(*RATING_RANGE) & col("branch_name").isNotNull()
    )
    review_hash = fingerprint(REVIEW_COLUMNS)
    return rated_reviews.select(
        review_hash, "branch_name", "rating", "review_date"
    ).distinct()


def credible_ranking(
    reviews: DataFrame, prior_ratings: int = PRIOR_RATING_COUNT
) -> DataFrame:
    """Rank branches by Bayesian average, adding `prior_ratings` pseudo-ratings at the overall mean.

    This keeps a single five-star review from outranking hundreds that average 4.8.
    """
    branches = materialize(
        _select_distinct_ratings(reviews)
        .groupBy("branch_name")
        .agg(count("*").alias("rated"), F.sum("rating").alias("total"))
    )
    overall_avg = branches.agg(F.sum("total") / F.sum("rated")).scalar()
    rating_sum = col("total")
    rating_count = col("rated")
    bayesian_avg = (rating_sum + prior_ratings * overall_avg) / (
        rating_count + prior_ratings
    )
    scored = branches.select(
        "branch_name",
        rating_count,
        (rating_sum / rating_count).alias("avg_rating"),
        bayesian_avg.alias("credible_rating"),
    )
    return with_rank(
        scored, F.round("credible_rating", 9), "branch_rank", unique="branch_name"
    )


def rating_drops(
    reviews: DataFrame,
    baseline_months: int = BASELINE_MONTHS,
    z_score: float = ALERT_Z_SCORE,
) -> DataFrame:
    """Find months when a branch's average rating fell significantly below its rolling baseline."""
    monthly_stats = (
        _select_distinct_ratings(reviews.filter(col("review_date").isNotNull()))
        .groupBy(
            "branch_name", period_start("review_date", "month").alias("review_month")
        )
        .agg(
            count("*").alias("rated"),
            F.sum("rating").alias("total"),
            F.sum(col("rating") * col("rating")).alias("squares"),
        )
    )
    baseline_window = (
        Window.partitionBy("branch_name")
        .orderBy(12 * year("review_month") + month("review_month"))
        .rangeBetween(-baseline_months, -1)
    )
    stats_with_baseline = monthly_stats.select(
        "branch_name",
        "review_month",
        "rated",
        (col("total") / col("rated")).alias("avg_rating"),
        F.sum("rated").over(baseline_window).alias("baseline_rated"),
        (
            F.sum("total").over(baseline_window) / F.sum("rated").over(baseline_window)
        ).alias("baseline_rating"),
        (
            F.sum("squares").over(baseline_window)
            / F.sum("rated").over(baseline_window)
        ).alias("mean_square"),
    )
    rating_count, baseline_count, baseline_avg = map(
        col, ("rated", "baseline_rated", "baseline_rating")
    )
    variance = greatest(
        col("mean_square") - baseline_avg * baseline_avg, lit(_MIN_VARIANCE)
    )
    standard_error = sqrt(variance * (1 / rating_count + 1 / baseline_count))
    return (
        stats_with_baseline.filter(
            (rating_count >= _LEAST_IN_MONTH) & (baseline_count >= _LEAST_IN_BASELINE)
        )
        .withColumn("z_score", (col("avg_rating") - baseline_avg) / standard_error)
        .filter(F.round("z_score", 9) <= z_score)
        .drop("mean_square")
    )
