"""Vocabulary and topic modelling queries over review text."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice.operators import (
    estimates,
    lda,
    learned_labels,
    topic_refinement,
    topics,
    vocabulary,
)
from branchvoice.plans import topic_model
from branchvoice.queries.inputs import Inputs
from branchvoice.schemas import RAW_REVIEWS
from branchvoice.sources.landing import read_landing_table


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token with its id, total count and document frequency."""
    return vocabulary.dictionary(Inputs(spark, data_dir).tokenized())


def review_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequencies for each review."""
    return vocabulary.bag_of_words(Inputs(spark, data_dir).tokenized())


def top_terms_by_bank_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per bank, separately for positive and negative reviews."""
    return vocabulary.top_terms(Inputs(spark, data_dir).tokenized())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top terms per language with a sketch, as label and stop word candidates."""
    return estimates.estimate_frequent_terms(Inputs(spark, data_dir).tokenized())


def extract_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-topic model and rewrite the raw table with each review's dominant topic."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(reviews=True)
    updated = topic_model.extract_topics(warehouse, inputs.tokenized(), RAW_REVIEWS)
    return updated.select("id", "tokens", "topic_no", "topic")


def topic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-topic model and write each token's probability and rank per topic."""
    inputs = Inputs(spark, data_dir)
    return topic_model.publish_term_weights(
        inputs.warehouse(reviews=True), inputs.stop_words()
    )


def review_topic_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-topic model and return each review's topic distribution."""
    inputs = Inputs(spark, data_dir)
    corpus = topics.review_corpus(inputs.texts(), inputs.stop_words())
    return topics.topic_mixture(corpus, lda.fit(corpus))


def topics_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three topics per language, so reviews cluster by subject rather than by language."""
    inputs = Inputs(spark, data_dir)
    corpus = topics.language_corpus(inputs.texts(), inputs.stop_words())
    labelled = topics.dominant_topics(corpus, lda.fit(corpus))
    return labelled.selectExpr(
        "id", "section AS language", "tokens", "topic_no", "topic"
    )


def fitted_topics_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit topics and recompute sentiment, then rank the topics within each sentiment."""
    return topics.topics_by_sentiment(Inputs(spark, data_dir).scored())


def topic_fit_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic model's perplexity after each of its ten training passes."""
    inputs = Inputs(spark, data_dir)
    return topics.convergence(topics.review_corpus(inputs.texts(), inputs.stop_words()))


def update_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a model fitted on the raw table with new landing reviews and report topic drift."""
    inputs = Inputs(spark, data_dir)
    records = read_landing_table(spark, data_dir)
    return topic_model.load_and_update(
        inputs.warehouse(reviews=True), records, inputs.stop_words()
    )


def refine_stored_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign all reviews among the stored topics in ten passes, keeping the labels stable."""
    return topic_refinement.refine_topics(Inputs(spark, data_dir).tokenized())


def assign_stored_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stored topic to each review without fitting a topic model."""
    return learned_labels.predict_topics(Inputs(spark, data_dir).texts())
