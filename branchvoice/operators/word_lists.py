"""Map words to values from a lookup table of any size, avoiding a shuffle where possible."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from branchvoice.functions.literals import collection_literal, to_sql_string_list
from branchvoice.operators.joins import fits_broadcast, salted_join
from branchvoice.session import INLINE_WORDS, materialize, get_size_limit


def with_word_values(
    df: DataFrame, words_column: str, lookup: DataFrame, output_column: str
) -> DataFrame:
    """Add an array with the lookup `value` of each word in `words_column`, or null if unmatched.

    `lookup` must have one row per `word`. A small table is inlined as an expression. One within
    the broadcast limit is looked up in Arrow batches, also without a shuffle. A larger one is
    joined to only the rows that have words, which requires their `id` to be unique.
    """
    inline_limit = get_size_limit(df.sparkSession, INLINE_WORDS)
    entries = lookup.select("word", "value").take(inline_limit + 1)
    if len(entries) <= inline_limit:
        return df.withColumn(output_column, _lookup_inline(words_column, dict(entries)))
    lookup = materialize(lookup.select("word", "value"))
    if fits_broadcast(lookup):
        return df.withColumn(output_column, _lookup_by_broadcast(words_column, lookup))
    return _lookup_by_join(df, words_column, lookup, output_column)


def _lookup_inline(words_column: str, entries: dict[str, float]) -> Column:
    """Look up words in a map literal. Map lookups are linear, so pre-filter with a hash set."""
    matched_words = expr(
        f"transform({words_column}, w -> IF(w IN ({to_sql_string_list(entries) or 'NULL'}), w, NULL))"
    )
    value_map = collection_literal(entries, "map<string, double>")
    return transform(matched_words, lambda word: value_map[word])


def _lookup_by_broadcast(words_column: str, lookup: DataFrame) -> Column:
    lookup_pdf = lookup.toArrow().to_pandas().set_index("word")
    broadcast_lookup = lookup.sparkSession.sparkContext.broadcast(lookup_pdf)

    @arrow_udf("array<double>")
    def look_up(word_arrays: pa.Array) -> pa.Array:
        encoded = word_arrays.flatten().dictionary_encode()
        dictionary_values = broadcast_lookup.value["value"].reindex(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        values = pa.Array.from_pandas(dictionary_values, type=pa.float64()).take(
            encoded.indices
        )
        end_offsets = np.cumsum(word_arrays.value_lengths().fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, end_offsets), pa.int32()), values
        )

    return look_up(words_column)


def _lookup_by_join(
    df: DataFrame, words_column: str, lookup: DataFrame, output_column: str
) -> DataFrame:
    has_words = size(words_column) > 0
    exploded = df.select("id", posexplode(words_column).alias("index", "word"))
    ordered_values = sort_array(collect_list(struct("index", "value")))["value"]
    values_by_id = (
        salted_join(exploded, lookup, ["word"], "left")
        .groupBy("id")
        .agg(ordered_values.alias(output_column))
    )
    without_words = df.where(~has_words).withColumn(
        output_column, array().cast("array<double>")
    )
    return without_words.unionByName(df.where(has_words).join(values_by_id, "id"))
