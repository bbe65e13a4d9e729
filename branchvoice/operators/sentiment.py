"""Lexicon-based sentiment analysis: a review's polarity is the mean over its matched tokens."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from branchvoice.operators.cleaning import with_tokens
from branchvoice.operators.word_lists import with_word_values

POSITIVE, NEGATIVE, NEUTRAL = SENTIMENTS = ("Positive", "Negative", "Neutral")
# Polarities that cancel out leave a floating-point error, which must still count as neutral.
_NEUTRAL_TOLERANCE = 1e-9


def compute_word_polarities(lexicon: DataFrame) -> DataFrame:
    """Return each `word` with the mean polarity of its senses as `value`."""
    return lexicon.groupBy("word").agg(avg("polarity").alias("value"))


def mean_polarity(scores: Column) -> Column:
    """Return the mean of an array, or 0 if empty. Sorting makes it independent of word order."""

    def finalize_mean(total: Column) -> Column:
        mean = try_divide(total, size(scores))
        return when(F.abs(mean) > _NEUTRAL_TOLERANCE, mean).otherwise(0.0)

    return aggregate(
        sort_array(scores), lit(0.0), lambda acc, score: acc + score, finalize_mean
    )


def with_polarity(tokenized: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `matched`, the count of `tokens` in the lexicon, and their mean `polarity` (or 0)."""
    scored = with_word_values(
        tokenized, "tokens", compute_word_polarities(lexicon), "_scores"
    )
    return scored.withColumn("_scores", array_compact("_scores")).select(
        *tokenized.columns,
        size("_scores").cast("bigint").alias("matched"),
        mean_polarity(col("_scores")).alias("polarity"),
    )


def polarity_label() -> Column:
    polarity = col("polarity")
    return when(polarity > 0, POSITIVE).when(polarity < 0, NEGATIVE).otherwise(NEUTRAL)


def fill_sentiment(
    reviews: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Label the reviews that have no sentiment, and flag them as `filled`.

    Reviews that already have a sentiment are not tokenized.
    """
    is_unlabelled = col("sentiment").isNull()
    tokenized = with_tokens(
        reviews, stop_words, text=when(is_unlabelled, col("review_text"))
    )
    return (
        with_polarity(tokenized, lexicon)
        .withColumns(
            {
                "filled": is_unlabelled,
                "sentiment": coalesce("sentiment", polarity_label()),
            }
        )
        .drop("tokens", "matched", "polarity")
    )


def coverage_by_language(scored: DataFrame) -> DataFrame:
    """Compute lexicon coverage per language from the output of `with_polarity`."""
    token_count = size("tokens")
    match_count = col("matched")
    return scored.groupBy("language").agg(
        count("*").alias("reviews"),
        count_if(token_count == 0).alias("without_tokens"),
        count_if((token_count > 0) & (match_count == 0)).alias("without_match"),
        F.sum(token_count).alias("tokens"),
        F.sum(match_count).alias("matched"),
        try_divide(F.sum(match_count), F.sum(token_count)).alias("coverage"),
    )


def agreement_with_ratings(scored: DataFrame) -> DataFrame:
    """Count reviews by rating and computed sentiment from the output of `with_polarity`."""
    grouped = scored.groupBy("rating", polarity_label().alias("sentiment"))
    total_per_rating = F.sum("reviews").over(Window.partitionBy("rating"))
    counts = grouped.agg(count("*").alias("reviews"))
    return counts.withColumn("share", col("reviews") / total_per_rating)
