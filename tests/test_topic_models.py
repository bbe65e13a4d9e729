"""Topic models have no single correct output, so these tests check invariants and quality."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from branchvoice.operators.topic_refinement import refine_topics
from branchvoice.queries import enrichment, subjects
from branchvoice.schemas import RAW_REVIEWS, STOP_WORDS
from tests.helpers import assert_rows, reference_tokens, read_rows, rows_of, settings

THEMES = ["queue wait ticket", "fee card loan", "staff manager smile"]


def load_stop_words(data_dir: str) -> dict[str, set[str]]:
    stop_words_by_language = defaultdict(set)
    for row in read_rows(data_dir, STOP_WORDS):
        stop_words_by_language[row["language"]].add(row["word"])
    return dict(stop_words_by_language)


def load_tokens_by_id(data_dir: str) -> dict[int, list[str]]:
    english_stop_words = load_stop_words(data_dir)["en"]
    rows = read_rows(data_dir, RAW_REVIEWS)
    return {
        row["id"]: reference_tokens(row["review_text"], english_stop_words)
        for row in rows
    }


def mutual_information(docs: list[list[str]], labels) -> float:
    joint_counts = Counter(
        (token, label) for doc, label in zip(docs, labels) for token in doc
    )
    token_counts = Counter()
    label_counts = Counter()
    total = joint_counts.total()
    for (token, label), count in joint_counts.items():
        token_counts[token] += count
        label_counts[label] += count
    return sum(
        count
        / total
        * math.log(count * total / (token_counts[token] * label_counts[label]))
        for (token, label), count in joint_counts.items()
    )


def create_themed_reviews_df(spark):
    """Create 60 reviews, each with theme ``id % 3`` and a unique token, plus one empty review."""
    rows = [(n, [*THEMES[n % 3].split() * 3, f"word{n}"]) for n in range(60)]
    return spark.createDataFrame([*rows, (60, [])], "id long, tokens array<string>")


@pytest.mark.parametrize("folder", ["small_dir", "data_dir"])
def test_extracted_topics_are_informative_and_labelled_with_top_terms(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    tokens_by_id = load_tokens_by_id(data_dir)
    ids, lengths, topic_ids, labels = zip(
        *rows_of(subjects.extract_review_topics(spark, data_dir))
    )
    docs = [tokens_by_id[review_id] for review_id in ids]

    assert sorted(ids) == sorted(tokens_by_id)
    assert list(lengths) == [len(doc) for doc in docs]
    assert mutual_information(docs, topic_ids) >= 0.4
    bags_of_words = [tuple(sorted(doc)) for doc in docs]
    assert len(set(zip(bags_of_words, topic_ids))) == len(set(bags_of_words))
    assert dict(zip(bags_of_words, topic_ids))[()] == 0
    assert sorted(topic_id for topic_id, _ in set(zip(topic_ids, labels))) == [0, 1, 2]
    for topic_id, label in set(zip(topic_ids, labels)):
        counts = Counter(
            word for doc, t in zip(docs, topic_ids) if t == topic_id for word in doc
        )
        assert set(label.split(", ")) <= dict(counts.most_common(50)).keys()


@pytest.mark.parametrize("folder", ["small_dir", "data_dir"])
def test_term_weights_are_ranked_normalized_and_outperform_unigram_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    docs = list(load_tokens_by_id(data_dir).values())
    term_counts = Counter(word for doc in docs for word in doc)
    rows = subjects.topic_term_weights(spark, data_dir).toArrow().to_pylist()

    log_weights = []
    for topic_no in range(3):
        topic_rows = [row for row in rows if row["topic_no"] == topic_no]
        topic_rows.sort(key=lambda row: (-row["weight"], row["token"]))
        assert [row["term_rank"] for row in topic_rows] == list(
            range(1, len(term_counts) + 1)
        )
        assert {row["token"]: row["occurrences"] for row in topic_rows} == term_counts
        assert sum(row["weight"] for row in topic_rows) == pytest.approx(1, abs=1e-9)
        log_weights.append(
            {row["token"]: math.log(row["weight"]) for row in topic_rows}
        )

    topic_loglik = sum(
        max(sum(topic[w] for w in doc) for topic in log_weights) for doc in docs
    )
    unigram_loglik = sum(
        n * math.log(n / term_counts.total()) for n in term_counts.values()
    )
    assert (topic_loglik - unigram_loglik) / term_counts.total() >= 0.3


def test_mixtures_sum_to_one_with_one_dominant_topic(spark, small_dir):
    tokens_by_id = load_tokens_by_id(small_dir)
    mixtures = defaultdict(list)
    for review_id, *component in rows_of(
        subjects.review_topic_mixture(spark, small_dir)
    ):
        mixtures[review_id].append(component)

    assert mixtures.keys() == tokens_by_id.keys()
    dominant_topics = []
    for review_id in tokens_by_id:
        topic_ids, lengths, weights, dominant_flags = zip(*mixtures[review_id])
        assert topic_ids == (0, 1, 2) and set(lengths) == {len(tokens_by_id[review_id])}
        assert sum(weights) == pytest.approx(1, abs=1e-9)
        assert sum(dominant_flags) == 1 and dominant_flags.index(True) == weights.index(
            max(weights)
        )
        assert tokens_by_id[review_id] or weights == (1 / 3,) * 3
        dominant_topics.append(dominant_flags.index(True))
    assert mutual_information(list(tokens_by_id.values()), dominant_topics) >= 0.4


def test_topics_are_fitted_per_language(spark, data_dir):
    stop_words_by_language = load_stop_words(data_dir)
    raw_rows = read_rows(data_dir, RAW_REVIEWS)
    raw_by_id = {
        row["id"]: row for row in raw_rows if row["language"] in stop_words_by_language
    }
    rows = rows_of(subjects.topics_per_language(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(raw_by_id)

    for language, stop_words in stop_words_by_language.items():
        ids, _, lengths, topic_ids, labels = zip(
            *(row for row in rows if row[1] == language)
        )
        docs = [
            reference_tokens(raw_by_id[review_id]["review_text"], stop_words)
            for review_id in ids
        ]
        assert list(lengths) == [len(doc) for doc in docs]
        assert len(set(zip(topic_ids, labels))) == len(set(topic_ids))
        assert set(", ".join(set(labels)).split(", ")) <= {
            word for doc in docs for word in doc
        }
        if len(ids) >= 1000:
            baseline_mi = mutual_information(
                docs, np.random.default_rng(0).permutation(topic_ids)
            )
            assert mutual_information(docs, topic_ids) >= baseline_mi + 0.05


def test_perplexity_decreases_across_passes(spark, small_dir):
    history = (
        subjects.topic_fit_convergence(spark, small_dir).orderBy("pass_no").collect()
    )
    assert [row.pass_no for row in history] == list(range(1, 11))
    assert {row.tokens for row in history} == {
        sum(map(len, load_tokens_by_id(small_dir).values()))
    }
    assert history[0].improvement is None and not history[0].converged
    assert all(row.improvement > -1e-3 for row in history[1:])
    assert history[-1].perplexity < 0.7 * history[0].perplexity


def test_topics_by_sentiment_count_every_review_once(spark, small_dir):
    topic_sentiment_df = subjects.fitted_topics_by_sentiment(spark, small_dir)
    expected = enrichment.sentiment_rating_agreement(spark, small_dir).groupBy(
        "sentiment"
    )
    assert_rows(
        topic_sentiment_df.groupBy("sentiment").agg(
            F.sum("reviews"), F.sum("share"), F.min("topic_rank")
        ),
        expected.agg(F.sum("reviews"), lit(1.0), lit(1)),
    )


def refine_topics_brute_force(data_dir: str) -> list[tuple]:
    docs = {
        review_id: doc for review_id, doc in load_tokens_by_id(data_dir).items() if doc
    }
    initial_topics = {
        row["id"]: row["topic"] for row in read_rows(data_dir, RAW_REVIEWS)
    }
    vocab_size = len({word for doc in docs.values() for word in doc})
    assignments = {review_id: initial_topics[review_id] for review_id in docs}
    for _ in range(10):
        term_counts = defaultdict(Counter)
        for review_id, topic in assignments.items():
            if topic is not None:
                term_counts[topic].update(docs[review_id])
        denominators = {
            topic: counts.total() + vocab_size for topic, counts in term_counts.items()
        }
        for review_id, doc in docs.items():
            scores = {
                topic: sum(
                    math.log((counts[word] + 1) / denominators[topic]) for word in doc
                )
                for topic, counts in term_counts.items()
            }
            max_score = max(scores.values())
            assignments[review_id] = min(
                t for t in scores if scores[t] >= max_score - 1e-9
            )
    return [
        (k, assignments.get(k), assignments.get(k) != t)
        for k, t in initial_topics.items()
    ]


def test_refinement_breaks_ties_by_label_and_ignores_empty_topics(spark):
    schema = "id long, tokens array<string>, topic string"
    tied_df = spark.createDataFrame(
        [(1, ["x"], "b"), (2, ["x"], "B"), (3, [], "a")], schema
    )
    assert_rows(
        refine_topics(tied_df), [(1, "B", True), (2, "B", False), (3, None, True)]
    )
    empty_topic_df = spark.createDataFrame([(1, ["x"], None), (2, [], "a")], schema)
    assert_rows(refine_topics(empty_topic_df), [(1, None, False), (2, None, True)])
