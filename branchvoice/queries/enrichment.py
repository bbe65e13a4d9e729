"""Queries for review text cleaning, language detection and sentiment analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from branchvoice.operators import (
    cleaning,
    language,
    learned_labels,
    negation,
    quality,
    sentiment,
)
from branchvoice.plans import enrich
from branchvoice.queries.inputs import Inputs
from branchvoice.schemas import RAW_REVIEWS


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with a missing text, rating or label per bank."""
    return quality.backlog(Inputs(spark, data_dir).reviews())


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise review text, impute missing text and ratings, and write the result."""
    inputs = Inputs(spark, data_dir)
    cleaned = enrich.clean(inputs.warehouse(reviews=True), inputs.stop_words())
    return cleaned.select(*RAW_REVIEWS.columns)


def clean_text_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove language-specific stop words from each review's text."""
    inputs = Inputs(spark, data_dir)
    return cleaning.clean_texts_by_language(inputs.texts(), inputs.stop_words())


def detect_review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing language labels in the raw table using a detector trained on the samples."""
    inputs = Inputs(spark, data_dir)
    updated = enrich.detect_languages(inputs.warehouse(reviews=True), inputs.samples())
    return updated.select("id", "language", "filled")


def language_trigram_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write character trigram frequencies for each language in the samples."""
    inputs = Inputs(spark, data_dir)
    return enrich.publish_language_profile(inputs.warehouse(), inputs.samples())


def language_trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's most likely language, with its score and matched trigram count."""
    inputs = Inputs(spark, data_dir)
    return language.score_reviews(
        inputs.texts(), language.train_profiles(inputs.samples())
    )


def language_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the stored language labels to find likely errors."""
    return language.audit_labels(Inputs(spark, data_dir).texts())


def analyze_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing sentiment labels in the raw table using the lexicon."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(reviews=True)
    updated = enrich.analyze_sentiment(warehouse, inputs.stop_words(), inputs.lexicon())
    return updated.select("id", "sentiment", "filled")


def review_polarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's polarity, token count and lexicon match count."""
    token_count = size("tokens").cast("bigint").alias("tokens")
    return (
        Inputs(spark, data_dir)
        .scored()
        .select("id", token_count, "matched", "polarity")
    )


def negation_aware_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment on each review's raw text, accounting for negations and intensifiers."""
    inputs = Inputs(spark, data_dir)
    return negation.score_with_modifiers(inputs.texts(), inputs.lexicon())


def lexicon_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per language that default to neutral because no token is in the lexicon."""
    return sentiment.coverage_by_language(Inputs(spark, data_dir).scored())


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of text sentiment for each star rating."""
    return sentiment.agreement_with_ratings(Inputs(spark, data_dir).scored())


def learned_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment with a model trained on stored labels, covering out-of-lexicon words."""
    return learned_labels.predict_sentiment(Inputs(spark, data_dir).texts())
