"""Global consecutive row numbers, ranks and running totals without a single-partition window.

Rows are sorted into range partitions ("blocks") and materialized, and per-block aggregates give
each block its starting offset. Materializing keeps the numbering stable if an executor is lost.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from branchvoice.functions.literals import collection_literal
from branchvoice.operators.joins import lookup_join
from branchvoice.session import materialize

SortOrder = Sequence[Column | str]


def _with_block_index(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    """Add `_block` and `_index`. The index increases globally and is consecutive within a block."""
    index_cols = {
        "_block": spark_partition_id(),
        "_index": monotonically_increasing_id(),
    }
    return materialize(
        (df.orderBy(*sort_order) if sort_order else df).withColumns(index_cols)
    )


def _lookup_by_block(values: Mapping[int, int]) -> Column:
    dense_values = [values.get(block, 0) for block in range(max(values, default=0) + 1)]
    return collection_literal(dense_values, "array<bigint>")[col("_block")]


def with_row_number(
    df: DataFrame,
    sort_order: SortOrder,
    output_col: str,
    *,
    by: str | None = None,
    after: int | Column = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after` + 1. `sort_order` must not have ties.

    Numbering restarts for each value of `by`, which must be a low-cardinality column. If the order
    doesn't matter, pass an empty `sort_order` to number the rows without a shuffle.
    """
    group_cols = [by] if by else []
    blocks = _with_block_index(df, [*group_cols, *sort_order])
    segments = blocks.groupBy("_block", *group_cols).agg(
        F.min("_index").alias("first"), count("*").alias("rows")
    )
    block_offsets, group_starts, rows_seen = {}, {}, 0
    for segment in sorted(segments.collect(), key=lambda segment: segment["first"]):
        block_offsets.setdefault(segment["_block"], rows_seen - segment["first"])
        if by:
            group_starts.setdefault(segment[by], rows_seen)
        rows_seen += segment["rows"]
    start_exprs = [
        when(col(by).eqNullSafe(group), start) for group, start in group_starts.items()
    ]
    position = (
        col("_index")
        + _lookup_by_block(block_offsets)
        - coalesce(*start_exprs, lit(0))
        + 1
    )
    return blocks.withColumn(output_col, position + after).drop("_block", "_index")


def with_rank(
    df: DataFrame, score: Column, output_col: str, *, unique: str, by: str | None = None
) -> DataFrame:
    """Rank rows by descending score. As with SQL RANK, ties share a rank and leave gaps.

    Using the `unique` column as a secondary sort key spreads large ties across tasks.
    """
    rank_key = [by, "_score"] if by else ["_score"]
    sort_order = [desc("_score"), unique]
    numbered = with_row_number(
        df.withColumn("_score", score), sort_order, "_position", by=by
    )
    ranks = numbered.groupBy(*rank_key).agg(F.min("_position").alias(output_col))
    return lookup_join(numbered, ranks, rank_key, "inner").drop("_score", "_position")


def with_running_total(
    df: DataFrame, sort_order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column `value_col`, including the current row."""
    blocks = _with_block_index(df, sort_order)
    block_totals = dict(
        sorted(blocks.groupBy("_block").agg(F.sum(value_col)).collect())
    )
    block_offsets = dict(
        zip(block_totals, accumulate(block_totals.values(), initial=0))
    )
    local_cumsum = F.sum(value_col).over(Window.partitionBy("_block").orderBy("_index"))
    return blocks.withColumn(
        output_col, local_cumsum + _lookup_by_block(block_offsets)
    ).drop("_block", "_index")
