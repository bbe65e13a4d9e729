"""Exact deduplication by Grace hashing.

Each task buffers records up to its memory budget. If they all fit, an open-addressing hash table
merges duplicates by comparing their full content. Otherwise, records are partitioned into spill
files by one digit of their digest, and each file is processed recursively using the next digit.

This runs on every input partition as a map-side combine and again after a shuffle by digest, so
even a heavily duplicated text is shuffled only once per partition.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from branchvoice.llm import documents, raw_files
from branchvoice.llm.batches import Batches, map_batches
from branchvoice.llm.documents import WHITE_SPACE, materialize_and_free_shuffle
from branchvoice.operators.joins import null_safe_join, salted_join
from branchvoice.session import new_scratch_dir
from branchvoice.sources import files

MEMORY_BYTES = 128 * 2**20

_FAN_OUT = 16
_DEDUP_SORT_KEYS = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("tie", "ascending"),
]


def content_digest() -> Column:
    """Return the SHA-256 digest of the text with whitespace removed."""
    content = reduce(
        lambda acc, char: replace(acc, lit(char)),
        WHITE_SPACE,
        documents.text_or_empty(),
    )
    return unhex(sha2(content, 256)).alias("digest")


def group_by_content(docs_df: DataFrame, memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """Return one record per group of texts that are identical when whitespace is ignored.

    Each record holds the full retained `row`, the group's `digest` and its row count, `group_size`.
    The row with the longest text in code points is retained. Ties are broken by the smallest ID
    (nulls last), then the smallest row hash. Null text is treated as empty, so it matches any
    whitespace-only text.
    """
    spark = docs_df.sparkSession
    records_df = docs_df.select(
        documents.row_struct(),
        content_digest(),
        length(documents.text_or_empty()).alias("length"),
        documents.doc_id(),
        xxhash64(struct("*").cast("string")).alias("tie"),
        lit(1).cast("long").alias("group_size"),
    )
    spill_dir = files.qualify_path(spark, new_scratch_dir(spark, "spill"))
    merge_partition = partial(grace_merge, folder=spill_dir, memory_bytes=memory_bytes)
    combined_df = map_batches(records_df, merge_partition, records_df.schema)
    merged_df = map_batches(
        combined_df.repartition("digest"), merge_partition, records_df.schema
    )
    return merged_df.select("row", "digest", "group_size")


def drop_exact_duplicates(
    docs_df: DataFrame, memory_bytes: int = MEMORY_BYTES
) -> DataFrame:
    """Return the rows retained by `group_by_content`, preserving all columns regardless of name.

    Identical rows are reduced to one. Empty input produces an empty result.
    """
    return group_by_content(docs_df, memory_bytes).select("row.*")


def assign_duplicate_groups(
    docs_df: DataFrame, memory_bytes: int = MEMORY_BYTES
) -> DataFrame:
    """Return doc_id, the group's keep_id, group_size, kept and digest for each input row.

    Exactly one row per group is marked as kept, even if it has identical copies. Other input
    columns are ignored.
    """
    texts_df = docs_df.select(documents.doc_id(), documents.text_or_empty())
    groups_df = materialize_and_free_shuffle(
        group_by_content(texts_df, memory_bytes).select(
            "digest", "row.doc_id", "group_size"
        )
    )
    row_id = monotonically_increasing_id().alias("row_no")
    members_df = materialize_and_free_shuffle(
        texts_df.select("doc_id", content_digest(), row_id)
    )
    first_rows_df = members_df.groupBy("digest", "doc_id").agg(
        F.min("row_no").alias("keep_no")
    )
    retained_df = null_safe_join(
        groups_df, first_rows_df, ["digest", "doc_id"], "inner"
    )
    retained_df = retained_df.withColumnRenamed("doc_id", "keep_id")
    return salted_join(members_df, retained_df, ["digest"], "inner").selectExpr(
        "doc_id", "keep_id", "group_size", "row_no = keep_no AS kept", "digest"
    )


def grace_merge(
    batches: Batches, folder: str, memory_bytes: int, depth: int = 0
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates, buffering about `memory_bytes` at a time, but at least two records.

    Records are deduplicated before spilling, so even a bucket containing only duplicates shrinks.
    """
    with closing(_SpillFiles(folder, depth)) as spill:
        buffer, buffered_bytes, buffered_rows = [], 0, 0
        for chunk in _pieces(batches, memory_bytes // 4):
            if buffered_bytes + chunk.nbytes > memory_bytes and buffered_rows > 1:
                spill.write(deduplicate_with_hash_table(buffer))
                buffer, buffered_bytes, buffered_rows = [], 0, 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
            buffered_rows += chunk.num_rows
        if spill.is_empty():
            yield from deduplicate_with_hash_table(buffer)
            return
        spill.write(deduplicate_with_hash_table(buffer))
        buffer.clear()
        for bucket in spill.buckets():
            yield from grace_merge(bucket, folder, memory_bytes, depth + 1)


def _pieces(batches: Batches, most_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > most_bytes and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from _pieces(
                [batch.slice(0, midpoint), batch.slice(midpoint)], most_bytes
            )
        elif batch.num_rows:
            yield batch


def deduplicate_with_hash_table(
    batches: list[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate records by inserting them into a linear-probing hash table in priority order.

    The digest selects the slot and avoids most content comparisons, but records are merged only
    if their content is equal.
    """
    if not batches:
        return
    records = pa.Table.from_batches(batches)
    texts = pc.struct_field(records["row"], "text").cast(pa.large_binary())
    digests = records["digest"].to_pylist()

    def get_normalized_text(row_idx: int) -> bytes:
        return (texts[row_idx].as_py() or b"").translate(None, WHITE_SPACE.encode())

    slots = [None] * (2 * len(digests))
    merged_into = np.empty(len(digests), np.int64)
    for row_idx in pc.sort_indices(records, _DEDUP_SORT_KEYS).to_pylist():
        slot = int.from_bytes(digests[row_idx][-8:]) % len(slots)
        while (stored_idx := slots[slot]) is not None:
            if digests[stored_idx] == digests[row_idx] and get_normalized_text(
                stored_idx
            ) == get_normalized_text(row_idx):
                break
            slot = (slot + 1) % len(slots)
        else:
            slots[slot] = stored_idx = row_idx
        merged_into[row_idx] = stored_idx

    group_sizes = np.zeros(len(digests), np.int64)
    np.add.at(group_sizes, merged_into, records["group_size"].to_numpy())
    size_col_idx = records.schema.get_field_index("group_size")
    for batch in batches:
        batch_group_sizes = group_sizes[: batch.num_rows]
        group_sizes = group_sizes[batch.num_rows :]
        updated_batch = batch.set_column(
            size_col_idx, batch.field(size_col_idx), pa.array(batch_group_sizes)
        )
        yield updated_batch.filter(batch_group_sizes > 0)


class _SpillFiles:
    """Spill buckets for one recursion level, in a directory this task attempt creates and deletes."""

    def __init__(self, parent_dir: str, depth: int):
        self._path = f"{parent_dir}/{uuid.uuid4().hex}"
        self._depth = depth
        self._writers: dict[int, pa.RecordBatchStreamWriter] = {}
        self._open_files = ExitStack()
        self._system = self._folder = None

    def is_empty(self) -> bool:
        return not self._writers

    def write(self, batches: Batches) -> None:
        for batch in batches:
            digests = batch["digest"].to_pylist()
            buckets = np.array([d[self._depth % len(d)] % _FAN_OUT for d in digests])
            for bucket in np.unique(buckets).tolist():
                self._writer(bucket, batch.schema).write_batch(
                    batch.filter(buckets == bucket)
                )

    def _writer(self, bucket: int, schema: pa.Schema) -> pa.RecordBatchStreamWriter:
        if self._system is None:
            self._system, self._folder = raw_files.resolve_filesystem(self._path)
            self._system.create_dir(self._folder)
        if bucket not in self._writers:
            stream = self._system.open_output_stream(f"{self._folder}/{bucket}")
            self._open_files.enter_context(stream)
            options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
            writer = pa.ipc.new_stream(stream, schema, options=options)
            self._writers[bucket] = self._open_files.enter_context(writer)
        return self._writers[bucket]

    def buckets(self) -> Iterator[Batches]:
        self._open_files.close()
        for bucket in sorted(self._writers):
            with self._system.open_input_stream(f"{self._folder}/{bucket}") as stream:
                yield pa.ipc.open_stream(stream)

    def close(self) -> None:
        self._open_files.close()
        if self._system is not None:
            self._system.delete_dir(self._folder)
