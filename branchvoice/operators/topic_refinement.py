"""Refine the stored topics instead of replacing them, so that dashboard labels stay stable."""

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, explode, lit

from branchvoice.functions.literals import collection_literal
from branchvoice.operators.bayes import count_by_label, label_sizes, with_label_no
from branchvoice.operators.corpus import (
    Batch,
    Corpus,
    Estimate,
    sum_by_text,
    token_uses,
)
from branchvoice.operators.lda import PASSES
from branchvoice.operators.sparse_bayes import TIE, best_labels
from branchvoice.session import materialize

# Pickle this module's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _assign_best_topic(batch: Batch) -> Estimate:
    """Hard-assign each review to the topic that maximizes the likelihood of its tokens."""
    topic_totals = batch.totals.by_topic
    log_probs = np.log(
        (batch.counts + 1) / (topic_totals + batch.totals.vocabulary)[:, None]
    )
    scores = np.stack(
        [sum_by_text(row[batch.terms], batch.lengths) for row in log_probs]
    )
    scores[topic_totals == 0] = -np.inf
    best_topics = (scores >= scores.max(axis=0) - TIE).argmax(axis=0)

    topic_term_indices = (best_topics.repeat(batch.lengths), batch.terms)
    counts = np.zeros_like(batch.counts)
    np.add.at(
        counts, topic_term_indices, batch.copies.repeat(batch.lengths).astype(float)
    )
    shares = np.equal.outer(np.arange(len(topic_totals)), best_topics).astype(float)
    return Estimate(shares, counts, batch.sum_by_term(log_probs[topic_term_indices]))


def refine_topics(tokenized: DataFrame, pass_count: int = PASSES) -> DataFrame:
    """Return each review's topic after iteratively refitting topics and reassigning reviews.

    Starts from the stored assignments. A topic that loses all its reviews is dropped permanently.
    Reviews without tokens get a null topic.
    """
    reviews = tokenized.select("id", "tokens", col("topic").alias("label"))
    topic_sizes = label_sizes(reviews)
    if topic_sizes is None:
        refined = _refine_with_joins(reviews, pass_count)
    else:
        refined = _refine_few_topics(reviews, list(topic_sizes), pass_count)
    return refined.selectExpr("id", "topic", "NOT topic <=> label AS changed")


def _refine_few_topics(
    reviews: DataFrame, labels: list[str], pass_count: int
) -> DataFrame:
    topic = lit(None).cast("string")
    if labels:
        corpus = Corpus(with_label_no(reviews, labels), len(labels))
        occurrences = token_uses(corpus.reviews, "label_no")
        model = corpus.settle(
            count_by_label(occurrences, len(labels), "section", "token")
        )
        if any(totals.by_topic.any() for totals in model.totals.values()):
            for _ in range(pass_count - 1):
                model = corpus.recount(model, _assign_best_topic)
            reviews = corpus.infer(model, _assign_best_topic)
            topic = collection_literal(labels, "array<string>")[
                array_position("shares", 1.0) - 1
            ]
    return reviews.withColumn("topic", topic)


def _refine_with_joins(reviews: DataFrame, pass_count: int) -> DataFrame:
    """Run the refinement passes as joins over the observed (token, topic) pairs."""
    occurrences = reviews.select(
        "id", lit(0).alias("fold"), explode("tokens").alias("term")
    )
    term_counts = materialize(
        occurrences.groupBy("id", "fold", "term").agg(count("*").alias("uses"))
    )
    review_lengths = materialize(
        term_counts.groupBy("id", "fold").agg(F.sum("uses").alias("known"))
    )
    denominator = (
        F.sum("count") + term_counts.select("term").distinct().count()
    ).alias("denominator")
    assignments = reviews.select("id", "label").dropna()
    for _ in range(pass_count):
        grouped = term_counts.join(assignments, "id").groupBy("fold", "term", "label")
        topic_term_counts = materialize(grouped.agg(F.sum("uses").alias("count")))
        label_stats = topic_term_counts.groupBy("fold", "label").agg(
            denominator, lit(0.0).alias("prior")
        )
        predictions = best_labels(
            term_counts, review_lengths, topic_term_counts, materialize(label_stats)
        )
        assignments = materialize(predictions.selectExpr("id", "predicted AS label"))
    return reviews.join(assignments.withColumnRenamed("label", "topic"), "id", "left")
