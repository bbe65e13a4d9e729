import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchvoice.operators import cleaning, dashboards, negation, sentiment
from branchvoice.schemas import SENTIMENT_LEXICON, STOP_WORDS
from branchvoice.session import BROADCAST_BYTES, INLINE_WORDS
from tests import helpers
from tests.helpers import assert_rows, make_df, reference_tokens, reviews, rows_of

STOPS = ["the", "a", "non"]
WHITESPACE_CHARS = " \t\r\n\u00a0\u2003\u3000"
TEXT_FRAGMENTS = [
    *string.punctuation,
    *WHITESPACE_CHARS,
    *"aAßİéΣ’«👍ب\u0301\ufeff",
    " The ",
    " a ",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=40, max_size=40
)


@pytest.fixture(scope="module")
def stop_words(spark):
    return make_df(spark, STOP_WORDS, [(word, "en") for word in STOPS] + [("é", "fr")])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(texts)
def test_cleaning_matches_python_reference_and_is_idempotent(
    spark, stop_words, raw_texts
):
    reviews_df = reviews(spark, *({"review_text": text} for text in raw_texts))
    cleaned_twice_df = cleaning.clean_texts(
        cleaning.clean_texts(reviews_df, stop_words), stop_words
    )
    expected = [" ".join(reference_tokens(text, STOPS)) for text in raw_texts]
    assert_rows(
        cleaned_twice_df.select("raw_text", "review_text"),
        list(zip(expected, expected)),
    )


def test_clean_imputes_missing_values(spark, stop_words):
    reviews_df = reviews(
        spark,
        {"review_text": "Don't PANIC!!", "rating": 0.0},
        {"review_text": "The a", "rating": 5.0},
        {"review_text": None, "rating": None},
        {"review_text": "", "rating": float("nan")},
    )
    assert_rows(
        cleaning.clean(reviews_df, stop_words).select(
            "id", "review_text", "tokens", "rating"
        ),
        [
            (1, "dont panic", ["dont", "panic"], 0.0),
            (2, "", [], 5.0),
            (3, "Avis non disponible", ["avis", "disponible"], 2.5),
            (4, "", [], 2.5),
        ],
    )


def test_impute_ratings_keeps_nulls_when_all_ratings_are_null(spark):
    assert rows_of(cleaning.impute_ratings(reviews(spark, {}, {})), "rating") == [
        (None,),
        (None,),
    ]


def test_sentiment_scoring_does_not_truncate_long_text(spark, stop_words):
    lexicon_df = make_df(spark, SENTIMENT_LEXICON, [("good", 0.3), ("bad", -0.3)])
    neutral_text = "good bad " * 50_000
    reviews_df = reviews(
        spark, {"review_text": neutral_text}, {"review_text": neutral_text + "BAD"}
    )
    labelled_df = sentiment.fill_sentiment(reviews_df, stop_words, lexicon_df)
    assert rows_of(labelled_df, "id", "sentiment") == [(1, "Neutral"), (2, "Negative")]


def test_overview_imputes_ratings_consistently_with_cleaning(spark):
    reviews_df = reviews(
        spark, *({"rating": rating} for rating in (2.0, 3.0, None, float("nan")))
    )
    stars_df = dashboards.overview(reviews_df).filter("tile = 'stars'").drop("tile")
    assert_rows(stars_df, [("2", 1, 2.0), ("3", 3, 8 / 3)])
    assert_rows(
        dashboards.overview(reviews_df),
        dashboards.overview(cleaning.impute_ratings(reviews_df)),
    )


@pytest.mark.parametrize(
    "limits", [{}, {INLINE_WORDS: 0}, {INLINE_WORDS: 0, BROADCAST_BYTES: 0}]
)
def test_scores_are_independent_of_inline_and_broadcast_limits(
    spark, stop_words, limits
):
    lexicon_rows = [
        ("good", 1.0),
        ("good", 0.6),
        ("bad", -0.5),
        ("the", 1.0),
        ("not", -1.0),
        (".", 1.0),
    ]
    expected_by_text = {
        "Not good": (1, 1, 0, -0.4),
        "VERY good": (1, 0, 1, 1.0),
        "it isn’t very bad": (1, 1, 1, 0.25 / 1.3),
        "not, bad": (1, 0, 0, -0.5),
        "not x y bad bad": (2, 1, 0, -0.125),
        None: (0, 0, 0, 0.0),
    }
    reviews_df = reviews(spark, *({"review_text": text} for text in expected_by_text))
    with helpers.settings(spark, limits):
        lexicon_df = make_df(spark, SENTIMENT_LEXICON, lexicon_rows)
        adjusted_df = negation.score_with_modifiers(reviews_df, lexicon_df).drop(
            "sentiment"
        )
        assert_rows(
            adjusted_df,
            [
                (n, *scores)
                for n, scores in enumerate(expected_by_text.values(), start=1)
            ],
        )
        texts_df = reviews(spark, {"review_text": "The good é bad"}, {})
        polarity_df = sentiment.with_polarity(
            cleaning.with_tokens(texts_df, stop_words), lexicon_df
        )
        expected = [(["good", "é", "bad"], 2, 0.15), ([], 0, 0.0)]
        assert_rows(polarity_df.select("tokens", "matched", "polarity"), expected)
