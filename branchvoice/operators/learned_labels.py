"""Sentiment and topic classifiers trained on the labels stored by earlier runs.

Every review gets a prediction. The `usage` column records its split: 'pending' if it has no valid
label, 'test' if it was held out to measure accuracy, and 'train' otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, when

from branchvoice.functions.text import fold_case, tokenize
from branchvoice.operators import bayes
from branchvoice.operators.bayes import BayesModel
from branchvoice.operators.sentiment import NEUTRAL, SENTIMENTS

HOLDOUT_MODULUS = 5


def _explode_terms(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "term", explode_outer(tokenize(fold_case(col("text"))))
    ).drop("text")


def _build_labelled_documents(
    reviews: DataFrame, column: str, has_valid_label: Column
) -> DataFrame:
    is_holdout = col("id") % HOLDOUT_MODULUS == 0
    return reviews.select(
        "id",
        when(has_valid_label & is_holdout, "test")
        .when(has_valid_label, "train")
        .otherwise("pending")
        .alias("usage"),
        col(column).alias("label"),
        col("review_text").alias("text"),
    )


def _train(documents: DataFrame) -> BayesModel:
    return bayes.train(
        documents.filter(col("usage") == "train"), _explode_terms, use_priors=True
    )


def predict_topics(reviews: DataFrame) -> DataFrame:
    """Predict an existing topic per review, defaulting to the most common if no term is known."""
    documents = _build_labelled_documents(reviews, "topic", col("topic").isNotNull())
    predictions = _train(documents).classify(documents)
    return predictions.select(
        "id", "usage", col("label").alias("stored_topic"), "predicted"
    )


def predict_sentiment(reviews: DataFrame) -> DataFrame:
    """Predict a sentiment per review, defaulting to neutral if no term is known."""
    documents = _build_labelled_documents(
        reviews, "sentiment", col("sentiment").isin(*SENTIMENTS)
    )
    # Empty texts always default to neutral, so exclude them to avoid biasing the class priors.
    model = _train(documents.filter(col("text") != ""))
    predicted = when(col("known") > 0, col("predicted")).otherwise(NEUTRAL)
    return model.classify(documents).select(
        "id",
        "usage",
        col("label").alias("stored_sentiment"),
        predicted.alias("predicted"),
    )
