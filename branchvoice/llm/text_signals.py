"""Counts that describe a text's quality, computed inside the scan with SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from branchvoice.llm import documents
from branchvoice.llm.documents import NON_WHITE_SPACE_PATTERN, let

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WINDOW_WORDS = 3
_POSITION_BITS = 30


def _elements_with_duplicate_key(ordered: Column, key) -> Column:
    """The elements of a sorted array whose key occurs more than once."""

    def repeated(items: Column) -> Column:
        def has_twin(item: Column, index: Column) -> Column:
            before = get(items, index - 1)
            after = get(items, index + 1)
            return (key(item) == key(before)) | (key(item) == key(after))

        return F.filter(items, has_twin)

    return let(ordered, repeated)


def count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that the text has twice or more.

    Each window's hash and place are packed into one number, which sorts fast. Only the windows that
    share a hash are then sorted by their words.
    """

    def window_at(place: Column) -> list[Column]:
        return [get(words, place + shift) for shift in range(_WINDOW_WORDS)]

    def spelled(packed: Column) -> Column:
        place = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window_at(place)).alias("words"), place.alias("place")
        )

    packed = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS),
        lambda place: shiftleft(xxhash64(*window_at(place)), _POSITION_BITS).bitwiseOR(
            place
        ),
    )
    suspects = _elements_with_duplicate_key(
        sort_array(packed), lambda n: shiftright(n, _POSITION_BITS)
    )
    repeats = _elements_with_duplicate_key(
        sort_array(transform(suspects, spelled)), lambda w: w["words"]
    )
    covered = transform(
        repeats, lambda w: sequence(w["place"], w["place"] + _WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(covered)))
    return when(size(words) > _WINDOW_WORDS, count).otherwise(0)


def count_duplicate_lines(text: Column) -> Column:
    """How many lines have a word and equal an earlier line."""
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITE_SPACE_PATTERN)
    )
    return let(lines, lambda bound: size(bound) - size(array_distinct(bound)))


def count_symbols(text: Column) -> Column:
    return regexp_count(text, lit(f"[{SYMBOLS}]"))


def measure(docs: DataFrame, *carried: Column) -> DataFrame:
    """The `carried` columns and the `COUNTS` of each row's text. All are zero for a null text."""
    text = documents.text_or_empty()

    def counts(words: Column) -> Column:
        values = [
            size(words),
            length(concat_ws("", words)),
            count_symbols(text),
            count_duplicate_lines(text),
            count_repeated_words(words),
        ]
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(COUNTS, values))
        )

    return docs.select(
        *carried, inline_outer(transform(array(documents.split_words(text)), counts))
    )
