"""Tokenisation and normalisation of review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
    upper,
)

# The 32 ASCII punctuation characters; other punctuation is treated as part of a word.
_PUNCTUATION = r"\p{Punct}"
# Unicode whitespace, including non-breaking spaces.
_WHITE_SPACE = r"\p{IsWhite_Space}"


def tokenize(text: Column) -> Column:
    """Lowercase, strip ASCII punctuation and split on whitespace. Null yields an empty array."""
    cleaned = regexp_replace(lower(coalesce(text, lit(""))), _PUNCTUATION, "")
    return array_remove(split(cleaned, _WHITE_SPACE), "")


def fold_case(text: Column) -> Column:
    """Case-fold text for comparison; lowercasing alone treats 'ß' and 'SS' as different."""
    # The trim prevents the optimiser from collapsing the two case conversions into one.
    return lower(trim(upper(text)))


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter; false for null."""
    return coalesce(text.rlike(r"\p{L}"), lit(False))
