"""Mix sources by target weight to exact word counts, using only DataFrame operations.

Each document gets a hash as its random sampling key. Word counts are range-partitioned and sorted
by source and key, with a running total across partitions, so a source of any size is spread over
many tasks. Each source contributes as many full epochs as fit in its word budget, followed by
documents in key order until the budget is exhausted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    count,
    count_if,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from branchvoice.llm import documents
from branchvoice.llm.documents import (
    WHITE_SPACE_PATTERN,
    NON_WHITE_SPACE_PATTERN,
    materialize_and_free_shuffle,
)
from branchvoice.operators.joins import lookup_join, null_safe_join
from branchvoice.operators.numbering import with_row_number, with_running_total
from branchvoice.session import materialize

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [asc_nulls_last("source")], "position", after=-1
        )
        weights = array(*(lit(float(weight)) for weight in cycle))
        weighted = numbered.withColumn("weight", weights[col("position") % len(cycle)])
        return weighted.drop("position")

    return assign_weights


def listed_weights(weights_df: DataFrame) -> WeightFunction:
    """Look up `weight` by `source`, summing duplicates. Unlisted sources get a null weight."""
    source_weights = weights_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return lambda sources: null_safe_join(sources, source_weights, ["source"], "left")


def with_source_targets(
    weighted_sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`: its weighted portion of `share` times the total word count.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed to the
    other sources by weight. Null and negative weights are treated as zero. If every weighted source
    reaches its cap, the mix is smaller than requested.
    """
    sources = materialize(
        weighted_sources.withColumn("weight", greatest("weight", lit(0.0)))
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= scale * weight
        totals = sources.agg(
            count_if(is_capped).alias("full"),
            (share * F.sum("source_size") - F.sum(is_capped.cast("long") * cap)).alias(
                "rest"
            ),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.full <= prev_capped_count or not totals.open_weight:
            return sources.withColumn("target", least(cap, scale * weight)).drop(
                "weight"
            )
        scale = totals.rest / totals.open_weight
        prev_capped_count = totals.full


def _sampling_key(seed: int) -> Column:
    """Build a pseudorandom sort key, shared only by rows with the same id and text."""
    key = xxhash64(lit(seed), documents.doc_id(), documents.text_or_empty()).alias(
        "key"
    )
    return struct(
        key, documents.doc_id(), crc32(documents.text_or_empty()).alias("check")
    ).alias("draw")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row, summing to each source's rounded target.

    Returns doc_id, source, draw, size, source_size, target, the source's full `epochs`, and
    `taken`. Null text has zero words, a null source is its own group, and rows with null or
    duplicate ids all count. Other columns are ignored, and empty input gives an empty result.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share cannot be negative, and a source gives at least one epoch."
        )
    word_count = (
        size(documents.split_words(documents.text_or_empty()))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize_and_free_shuffle(
        docs.select(_source_column(), _sampling_key(seed), word_count)
    )
    offsets = with_running_total(doc_sizes, ["source", "draw"], "size", "end")
    offsets = offsets.withColumn("start", col("end") - col("size"))
    sources = offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    budgets = with_source_targets(weight_fn(sources), share, max_epochs)
    budgets = budgets.withColumn("budget", F.round("target").cast("long"))
    budgets = budgets.withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
    remaining = expr("budget - epochs * source_size - (start - source_start)")
    sampled_words = col("epochs") * col("size") + greatest(
        lit(0), least("size", remaining)
    )
    return lookup_join(offsets, budgets, ["source"], "inner").select(
        "draw.doc_id",
        "source",
        "draw",
        "size",
        "source_size",
        "target",
        "epochs",
        sampled_words.alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample and replicate rows according to `plan_mix`, preserving all columns.

    The text that exhausts a source's budget is truncated after the last sampled word. Texts with no
    words are dropped. Rows are selected by comparing their sampling key with the source's last
    sampled key, which avoids shuffling the text.
    """
    plan = plan_mix(docs, weight_fn, share, max_epochs, seed)
    key_totals = plan.groupBy("source", "epochs", "draw", "size").agg(
        F.sum(col("taken") - col("epochs") * col("size")).alias("words"),
        count("*").alias("rows"),
    )
    last_sampled = F.max(
        when(col("words") > 0, struct("draw", "size", "words", "rows"))
    )
    cutoffs = materialize(
        key_totals.groupBy("source", "epochs").agg(last_sampled.alias("last"))
    )

    rows = docs.filter(documents.text_or_empty().rlike(NON_WHITE_SPACE_PATTERN))
    rows = rows.select(_source_column(), _sampling_key(seed), documents.row_struct())
    rows = lookup_join(rows, cutoffs, ["source"], "inner")
    is_cutoff = col("draw") == col("last.draw")
    full_copies = col("epochs") + when(col("draw") < col("last.draw"), 1).otherwise(0)
    mixed = _replicate_rows(rows, full_copies, is_cutoff & (col("last.rows") == 1))
    if not cutoffs.filter("last.rows > 1").isEmpty():
        # The cutoff falls on duplicate rows, so one of them supplies the words for the whole group.
        tied_rows = rows.filter(is_cutoff & (col("last.rows") > 1)).dropDuplicates(
            ["source"]
        )
        mixed = mixed.unionByName(_replicate_rows(tied_rows, lit(0), lit(True)))
    return mixed.select("row.*")


def _replicate_rows(
    rows: DataFrame, full_copies: Column, is_cutoff: Column
) -> DataFrame:
    """Repeat each row `full_copies` times, plus `last.words` words where `is_cutoff` is true."""
    full_copies = full_copies + when(
        is_cutoff, expr("last.words DIV last.size")
    ).otherwise(0)
    remainder = when(is_cutoff, expr("last.words % last.size")).otherwise(0)
    copy_counts = rows.select(
        "row", full_copies.alias("whole"), remainder.cast("int").alias("rest")
    )
    copies = copy_counts.filter("whole > 0 OR rest > 0").withColumn(
        "copy", explode(sequence((col("rest") == 0).cast("long"), "whole"))
    )
    spaced_words = split(
        "row.text", f"(?<={NON_WHITE_SPACE_PATTERN})(?={WHITE_SPACE_PATTERN})"
    )
    truncated_text = array_join(F.slice(spaced_words, 1, col("rest")), "")
    text = when(col("copy") == 0, truncated_text).otherwise(col("row.text"))
    return copies.select(col("row").withField("text", text).alias("row"))
