"""Sentiment scoring of raw text with negations ("not good") and intensifiers ("very good")."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from branchvoice.functions.text import tokenize
from branchvoice.operators.sentiment import (
    mean_polarity,
    polarity_label,
    compute_word_polarities,
)
from branchvoice.operators.word_lists import with_word_values

# English, French and Spanish negations and intensifiers, with apostrophes removed.
NEGATIONS = ("no", "not", "never", "isnt", "wasnt", "dont", "pas", "jamais", "nunca")
INTENSIFIERS = (
    "very",
    "really",
    "too",
    "très",
    "vraiment",
    "trop",
    "muy",
    "realmente",
    "demasiado",
)

NEGATION_WINDOW = 3
NEGATION_FACTOR = -0.5
INTENSIFIER_FACTOR = 1.3

_CLAUSE_END_PATTERN = "[.,;:!?…]"
# Padding that stops modifiers from crossing clause boundaries. Words never contain punctuation,
# so it cannot collide with a real token.
_CLAUSE_BOUNDARY_TOKEN = "."


def _tokenize_clauses(text: Column) -> Column:
    clauses = split(
        replace(lower(coalesce(text, lit(""))), lit("’")), _CLAUSE_END_PATTERN
    )
    padding = array_repeat(lit(_CLAUSE_BOUNDARY_TOKEN), NEGATION_WINDOW)
    return flatten(transform(clauses, lambda clause: concat(padding, tokenize(clause))))


def _build_lexicon_match(polarity: Column, index: Column) -> Column:
    preceding_words = [
        get("words", index - offset) for offset in range(1, NEGATION_WINDOW + 1)
    ]
    negated = greatest(*(word.isin(*NEGATIONS) for word in preceding_words)).alias(
        "negated"
    )
    intensified = preceding_words[0].isin(*INTENSIFIERS).alias("intensified")
    return when(
        polarity.isNotNull(), struct(polarity.alias("polarity"), negated, intensified)
    )


def _score_match(match: Column) -> Column:
    polarity = match["polarity"]
    negated = match["negated"]
    scaled = when(negated, polarity / INTENSIFIER_FACTOR).otherwise(
        polarity * INTENSIFIER_FACTOR
    )
    clipped = greatest(lit(-1.0), least(scaled, lit(1.0)))
    adjusted_polarity = when(match["intensified"], clipped).otherwise(polarity)
    return adjusted_polarity * when(negated, NEGATION_FACTOR).otherwise(1.0)


def score_with_modifiers(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each review's polarity, sentiment and matched, negated and intensified word counts.

    Within a clause, an intensifier applies to the next word and a negation to the next three. "Not
    very good" is milder than "not good". Modifiers themselves are never scored.
    """
    is_modifier = col("word").isin(*NEGATIONS, *INTENSIFIERS, _CLAUSE_BOUNDARY_TOKEN)
    tokenized = reviews.select(
        "id", _tokenize_clauses(col("review_text")).alias("words")
    )
    scored = with_word_values(
        tokenized,
        "words",
        compute_word_polarities(lexicon.filter(~is_modifier)),
        "values",
    )
    modifier_counts = [
        size(array_remove(col("matches")[flag], False)).cast("bigint").alias(flag)
        for flag in ("negated", "intensified")
    ]
    return (
        scored.withColumn(
            "matches", array_compact(transform("values", _build_lexicon_match))
        )
        .select(
            "id",
            size("matches").cast("bigint").alias("matched"),
            *modifier_counts,
            mean_polarity(transform("matches", _score_match)).alias("polarity"),
        )
        .withColumn("sentiment", polarity_label())
    )
