"""Join strategies for skewed keys.

All joins are null-safe. To prevent nulls from matching, drop the null keys from the right side.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from branchvoice.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    materialize,
    get_size_limit,
)

# Cap the number of salted keys to keep their broadcast to a few megabytes. Any key beyond the cap
# holds under 1/100,000 of the rows and is joined without salting.
_MAX_SALTED_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 32
_SHORT_KEY_BYTES = 48
# Bytes of the broadcast limit budgeted for each 64-bit Bloom filter word.
_BLOOM_WORD_BYTES = 96


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in a broadcast. Arrays are assumed to be numeric."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8L * coalesce(array_size(`{field.name}`), 0)")
    return expr(" + ".join(size_exprs))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast limit."""
    total_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return total_bytes <= get_size_limit(df.sparkSession, BROADCAST_BYTES)


def select_top_rows_for_broadcast(
    terms: DataFrame, key_cols: Sequence[str], width: int
) -> DataFrame:
    """Select the rows with the most `occurrences` that are guaranteed to fit in a broadcast.

    Each row is budgeted space for `width` numbers. Rows with long keys are excluded, so that the
    row count bounds the total size. The caller handles the remaining rows with a shuffle join.
    """
    bytes_per_row = (
        _ROW_OVERHEAD_BYTES + _SHORT_KEY_BYTES + 8 * (len(terms.columns) + width)
    )
    row_budget = get_size_limit(terms.sparkSession, BROADCAST_BYTES) // bytes_per_row
    short_terms = terms.filter(
        octet_length(concat_ws("", *key_cols)) <= _SHORT_KEY_BYTES
    )
    # Use a histogram with a few hundred bins to find the cutoff without sorting the vocabulary.
    frequency_bin = floor(8 * log2("occurrences"))
    min_bin = 0
    for bin_index, row_count in sorted(
        short_terms.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        row_budget -= row_count
        if row_budget < 0:
            min_bin = bin_index + 1
            break
    return materialize(short_terms.filter(frequency_bin >= min_bin))


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join on columns with the same names on both sides."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash (`_key`) and salt count (`_salts`) of keys over the per-task row limit."""
    rows_per_task = get_size_limit(df.sparkSession, ROWS_PER_TASK)
    return materialize(
        df.groupBy(xxhash64(*on).alias("_key"))
        .agg(ceil(count("*") / rows_per_task).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key")
        .limit(_MAX_SALTED_KEYS)
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of `left` in proportion to its row count.

    Only the `right` rows for hot keys are replicated. Salts come from a hash of the whole row, so
    they are deterministic across task retries; rows must differ in some column to be spread out.
    """
    key_hash = xxhash64(*on)
    hot_keys = find_hot_keys(left, on)
    salt_count = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(broadcast(hot_keys), key_hash == col("_key"), "left")
        return flagged.select(*df.columns, salt.alias("_salt"))

    salted_left = with_salt(left, pmod(xxhash64(*left.columns), salt_count))
    replicated_right = with_salt(right, explode(sequence(lit(0), salt_count - 1)))
    return null_safe_join(salted_left, replicated_right, [*on, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with few rows per key, broadcasting if it fits and salting otherwise.

    `right` is evaluated twice, so materialize it if it is expensive to compute.
    """
    if fits_broadcast(right):
        return null_safe_join(left, broadcast(right), on, how)
    return salted_join(left, right, on, how)


def partial_broadcast_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner join, broadcasting the most frequent keys that fit and shuffling the rest.

    `right` must have one row per key, with `occurrences` holding the key's frequency in `left`.
    Both sides are evaluated several times.
    """
    byte_budget = get_size_limit(left.sparkSession, BROADCAST_BYTES)
    min_bin = None
    frequency_bin = floor(8 * log2("occurrences"))
    bin_sizes = right.groupBy(frequency_bin).agg(F.sum(estimate_row_bytes(right)))
    for bin_index, bin_bytes in sorted(bin_sizes.collect(), reverse=True):
        byte_budget -= bin_bytes
        if byte_budget < 0:
            break
        min_bin = bin_index
    if min_bin is None:
        return salted_join(left, right.drop("occurrences"), on, "inner")
    frequent = broadcast(right.filter(frequency_bin >= min_bin).drop("occurrences"))
    rare = right.filter(frequency_bin < min_bin).drop("occurrences")
    shuffle_joined = salted_join(
        null_safe_join(left, frequent, on, "left_anti"), rare, on, "inner"
    )
    return null_safe_join(left, frequent, on, "inner").unionByName(shuffle_joined)


def hash_join_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*on).alias("_key"))


def split_by_bloom_filter(
    df: DataFrame, hashes: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches without shuffling it.

    The Bloom filter is built from `hashes` (see `hash_join_keys`) as a table of 64-bit words that
    always fits in a broadcast. False positives increase as it fills; there are no false negatives.
    """
    word_count = max(
        1, get_size_limit(df.sparkSession, BROADCAST_BYTES) // _BLOOM_WORD_BYTES
    )
    word_index = pmod(shiftright("_key", 18), lit(word_count))
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_key, {n}) & 63))" for n in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    keyed = df.withColumn("_key", xxhash64(*on))
    probed = keyed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def sparse_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `lookup_join` when few rows match, using a Bloom filter to avoid shuffling the rest.

    Both sides are evaluated several times, and their join keys must have the same types.
    """
    if fits_broadcast(right):
        return null_safe_join(left, broadcast(right), on, how)
    candidates, unmatched = split_by_bloom_filter(left, hash_join_keys(right, on), on)
    joined = salted_join(candidates, right, on, how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def prefilter_by_keys(
    stored: DataFrame, candidates: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter `stored`, keeping at least every row that shares a key with a candidate.

    A load is usually far smaller than the table it is checked against. If the candidates' hashes
    fit in a broadcast, unmatched stored rows are dropped during the scan and never shuffled.
    Otherwise `stored` itself is returned.
    """
    hashes = hash_join_keys(candidates, on)
    if not fits_broadcast(hashes):
        return stored
    return stored.join(broadcast(hashes), xxhash64(*on) == col("_key"), "left_semi")
