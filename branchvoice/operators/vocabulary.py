"""Word statistics for reviews that have a `tokens` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    posexplode_outer,
    row_number,
    size,
    sort_array,
)

from branchvoice.operators.numbering import with_row_number
from branchvoice.operators.sentiment import NEGATIVE, POSITIVE

# Run-length encode the sorted tokens: one run per distinct token, ending where the next differs.
_RUN_ENDS_SQL = (
    "array_compact(transform(sorted, (t, i) -> IF(t <=> get(sorted, i + 1), NULL, i)))"
)
_RUN_LENGTHS_SQL = """transform(ends, (last, run) -> named_struct(
    'token', sorted[last], 'occurrences', last - coalesce(get(ends, run - 1), -1L)))"""


def bag_of_words(tokenized: DataFrame) -> DataFrame:
    """Return one row per review and distinct token, counting within each row to avoid a shuffle."""
    return (
        tokenized.select("id", sort_array("tokens").alias("sorted"))
        .withColumn("ends", expr(_RUN_ENDS_SQL))
        .withColumn("review_tokens", size("sorted").cast("bigint"))
        .select("id", inline(expr(_RUN_LENGTHS_SQL)), "review_tokens")
    )


def dictionary(tokenized: DataFrame) -> DataFrame:
    """Return each token's term and document frequency, with ids from 0, most frequent first."""
    is_run_start = ~col("token").eqNullSafe(get("sorted", col("index") - 1))
    frequencies = (
        tokenized.select(sort_array("tokens").alias("sorted"))
        .select("sorted", posexplode_outer("sorted").alias("index", "token"))
        .filter(col("token").isNotNull())
        .groupBy("token")
        .agg(count("*").alias("occurrences"), count_if(is_run_start).alias("reviews"))
    )
    numbered = with_row_number(
        frequencies, [desc("occurrences"), "token"], "token_id", after=-1
    )
    return numbered.select("token", "token_id", "occurrences", "reviews")


def top_terms(tokenized: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tokens by document frequency per bank and sentiment (positive or negative)."""
    group_keys = ["bank_name", "sentiment"]
    counts = (
        tokenized.filter(col("sentiment").isin(POSITIVE, NEGATIVE))
        .select(*group_keys, explode(array_distinct("tokens")).alias("token"))
        .groupBy(*group_keys, "token")
        .agg(count("*").alias("reviews"))
    )
    # Spark also applies the limit before the shuffle, so tasks emit few rows even for a large bank.
    position = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("reviews"), "token")
    )
    return counts.select(
        *group_keys, position.alias("position"), "token", "reviews"
    ).filter(col("position") <= limit)
