"""Count tokens per document in flat, unindexed token files.

Files are split into fixed-size blocks regardless of content, and each block is scanned for the
separator with one vectorised comparison. A document may span many blocks, so a prefix sum over the
per-block counts of document ends is used to number the documents and to link each block to the one
in which the previous document ended.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from branchvoice.llm import raw_files
from branchvoice.llm.batches import Batches
from branchvoice.llm.documents import materialize_and_free_shuffle
from branchvoice.operators.numbering import with_running_total
from branchvoice.session import materialize

BLOCK_BYTES = 16 * 2**20

_BLOCKS_PER_TASK = 16
_BLOCK_KEY = ["path", "block_start"]
_SCAN_SCHEMA = "path string, block_start long, ends array<long>, n_ends long, last_end long, tokens long"


def count_tokens(
    token_files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document: path, doc_no and start within its file, n_tokens and terminated.

    `token_files` has a `path` and a `length` in bytes for each file, as returned by
    `raw_files.list_files`, and `dtype` is the NumPy dtype of a token. A separator ends a document
    and is not counted, so consecutive separators produce an empty document. Tokens after the last
    separator form a document with `terminated` set to false; a trailing partial token is ignored.

    Duplicate paths are read once. Rows with a null path or length are skipped, and other columns
    are ignored. An empty file has no documents, and empty input produces an empty result.
    """
    token = np.dtype(dtype)
    if (
        not np.iinfo(token).min <= separator <= np.iinfo(token).max
        or block_bytes < token.itemsize
    ):
        raise ValueError(
            "The separator must fit a token, and a token must fit a block."
        )
    block_tokens = block_bytes // token.itemsize
    find_ends = partial(
        _find_document_ends, separator=separator, token=token, block_tokens=block_tokens
    )
    scanned_blocks = materialize_and_free_shuffle(
        _plan_blocks(token_files, token, block_tokens).mapInArrow(
            find_ends, _SCAN_SCHEMA
        )
    )

    def build_document_struct(end, index):
        start = coalesce(get("ends", index - 1), col("previous_end")) + 1
        return struct(
            (col("first_doc_no") + index).alias("doc_no"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("tokens")).alias("terminated"),
        )

    blocks_with_offsets = scanned_blocks.join(
        _compute_block_offsets(scanned_blocks), _BLOCK_KEY
    )
    return blocks_with_offsets.select(
        "path", inline(transform("ends", build_document_struct))
    )


def _plan_blocks(
    token_files: DataFrame, token: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per block, sizing partitions by block count since the rows themselves are tiny."""
    token_count = expr(f"max(length) DIV {token.itemsize}").alias("tokens")
    file_sizes = (
        token_files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(token_count)
        .filter("tokens > 0")
    )
    starts = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    blocks = materialize(file_sizes.withColumn("block_start", explode(starts)))
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(
        max(parallelism, blocks.count() // _BLOCKS_PER_TASK), *_BLOCK_KEY
    )


def _find_document_ends(
    batches: Batches, separator: int, token: np.dtype, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield the file-relative token offsets of document ends for each block that contains any."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        start = block["block_start"]
        size = min(block_tokens, block["tokens"] - start)
        fs, path = raw_files.resolve_filesystem(block["path"])
        with fs.open_input_file(path) as file:
            content = file.read_at(size * token.itemsize, start * token.itemsize)
        token_ids = np.frombuffer(content, token, count=size)
        ends = start + np.flatnonzero(token_ids == separator)
        if start + size == block["tokens"] and token_ids[-1] != separator:
            ends = np.append(ends, block["tokens"])
        if len(ends):
            end_fields = {"ends": ends, "n_ends": len(ends), "last_end": ends[-1]}
            key_fields = {name: block[name] for name in _BLOCK_KEY}
            yield pa.RecordBatch.from_pylist(
                [key_fields | end_fields | {"tokens": block["tokens"]}]
            )


def _compute_block_offsets(scanned_blocks: DataFrame) -> DataFrame:
    """Compute the previous document end and first document number for each block with an end."""
    summaries = scanned_blocks.select(*_BLOCK_KEY, "n_ends", "last_end")
    running_totals = with_running_total(summaries, _BLOCK_KEY, "n_ends", "ends_so_far")
    blocks = running_totals.select(
        *_BLOCK_KEY, expr("ends_so_far - n_ends AS ends_before")
    )
    previous_blocks = running_totals.select(
        "path", col("ends_so_far").alias("ends_before"), "last_end"
    )
    file_starts = blocks.groupBy("path").agg(F.min("ends_before").alias("before_file"))
    return (
        blocks.join(previous_blocks, ["path", "ends_before"], "left")
        .join(file_starts, "path")
        .selectExpr(
            *_BLOCK_KEY,
            "coalesce(last_end, -1) AS previous_end",
            "ends_before - before_file AS first_doc_no",
        )
    )
