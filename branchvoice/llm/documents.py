"""Shared helpers for corpus operators: tokenization, document keys and materialization."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from branchvoice.session import materialize_as_parquet

# Space, tab, line feed, vertical tab, form feed and carriage return, as in `bytes.split`.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITE_SPACE_PATTERN = r"[^\x20\x09-\x0D]"

# IDs may be duplicated or null, so results are joined back to their rows on ID and text hash.
DOCUMENT_KEY = ["doc_id", "text_key"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key_columns() -> list[Column]:
    return [doc_id(), xxhash64(text_or_empty()).alias("text_key")]


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{NON_WHITE_SPACE_PATTERN}+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if array functions reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared directory and clean up shuffle files it no longer needs."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
