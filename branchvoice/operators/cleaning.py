"""Tokenization, text cleaning, and imputation of missing text and ratings."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    expr,
    isnan,
    lit,
    size,
    when,
)

from branchvoice.functions.literals import to_sql_string_list
from branchvoice.functions.text import tokenize
from branchvoice.operators.joins import lookup_join
from branchvoice.operators.word_lists import with_word_values
from branchvoice.session import INLINE_WORDS, get_size_limit

MISSING_TEXT_PLACEHOLDER = "Avis non disponible"
DEFAULT_LANGUAGE = "en"


def with_tokens(
    reviews: DataFrame,
    stop_words: DataFrame,
    *,
    text: Column | None = None,
    language: str | None = None,
) -> DataFrame:
    """Add `tokens` by tokenizing `text` (`review_text` by default) and removing stop words.

    `language` names the column that selects each row's stop word list; English is used if omitted.
    Lists within the inline size limit become a set lookup in the scan stage. For larger lists, see
    `with_word_values`.
    """
    all_words = tokenize(col("review_text") if text is None else text)
    tokenized = reviews.drop("tokens").withColumn("_words", all_words)
    return _remove_stop_words(tokenized, stop_words, language).drop("_words")


def _remove_stop_words(
    tokenized: DataFrame, stop_words: DataFrame, language: str | None
) -> DataFrame:
    if language is None:
        stop_words = stop_words.filter(col("language") == DEFAULT_LANGUAGE)
    texts = tokenized.withColumn(
        "_list", col(language) if language else lit(DEFAULT_LANGUAGE)
    )
    inline_limit = get_size_limit(tokenized.sparkSession, INLINE_WORDS)
    stop_word_rows = stop_words.take(inline_limit + 1)
    filtered = (
        _filter_inline(texts, stop_word_rows)
        if len(stop_word_rows) <= inline_limit
        else _filter_by_lookup(texts, stop_words)
    )
    return filtered.select(*tokenized.columns, "tokens")


def _filter_inline(tokenized: DataFrame, stop_word_rows: list[Row]) -> DataFrame:
    words_by_language = defaultdict(set)
    for row in stop_word_rows:
        words_by_language[row["language"]].add(row["word"])
    cases = " ".join(
        f"WHEN {to_sql_string_list([language])} THEN filter(_words, w -> w NOT IN ({to_sql_string_list(words)}))"
        for language, words in words_by_language.items()
    )
    tokens_sql = f"CASE _list {cases} ELSE _words END" if cases else "_words"
    return tokenized.withColumn("tokens", expr(tokens_sql))


def _filter_by_lookup(tokenized: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Filter stop words by a (word, language) key, space-delimited since tokens contain no spaces."""
    with_keys = tokenized.withColumn(
        "_keys", expr("transform(_words, w -> w || ' ' || _list)")
    )
    lookup = stop_words.filter(~col("word").contains(" "))
    lookup = lookup.selectExpr(
        "word || ' ' || language AS word", "1D AS value"
    ).distinct()
    tokens = expr("filter(_words, (w, i) -> get(_listed, i) IS NULL)")
    return with_word_values(with_keys, "_keys", lookup, "_listed").withColumn(
        "tokens", tokens
    )


def cleaned_text() -> Column:
    """Join `tokens` with spaces: '' if none remain, or the placeholder if `review_text` is null."""
    is_missing = col("review_text").isNull()
    return when(is_missing, MISSING_TEXT_PLACEHOLDER).otherwise(
        array_join("tokens", " ")
    )


def clean_texts(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Clean `review_text`, keep the original as `raw_text`, and add the cleaned `tokens`."""
    filled_text = coalesce("review_text", lit(MISSING_TEXT_PLACEHOLDER))
    text_cols = {"raw_text": col("review_text"), "review_text": cleaned_text()}
    return with_tokens(reviews, stop_words, text=filled_text).withColumns(text_cols)


def rating_or_null() -> Column:
    """Return the rating, with NaN converted to null."""
    return when(~isnan("rating"), col("rating"))


def impute_ratings(reviews: DataFrame) -> DataFrame:
    """Replace missing ratings with the mean of the non-missing ratings."""
    mean = reviews.agg(avg(rating_or_null())).first()[0]
    return reviews.withColumn("rating", coalesce(rating_or_null(), lit(mean)))


def clean(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Impute missing ratings, then apply `clean_texts`."""
    return clean_texts(impute_ratings(reviews), stop_words)


def clean_texts_by_language(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Clean each text using the stop words for its stored language, falling back to English."""
    supported_languages = stop_words.select(
        "language", col("language").alias("stop_language")
    ).distinct()
    joined = lookup_join(
        reviews.select("id", "language", "review_text"),
        supported_languages,
        ["language"],
    )
    tokenized = joined.fillna({"stop_language": DEFAULT_LANGUAGE}).withColumn(
        "_words", tokenize(col("review_text"))
    )
    n_removed = size("_words") - size("tokens")
    return _remove_stop_words(tokenized, stop_words, "stop_language").select(
        "id",
        "stop_language",
        cleaned_text().alias("cleaned_text"),
        n_removed.cast("bigint").alias("removed"),
    )
