"""Helpers for processing partitions as Arrow record batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused Arrow memory to the OS after each task.

    Python workers are reused, and would otherwise retain their peak memory through later stages.
    """

    def run_and_release(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def slice_by_text_bytes(
    batches: Batches, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of roughly `target_bytes` of text."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            slice_starts = np.flatnonzero(group_start_mask(end_offsets // target_bytes))
            for start, end in pairwise([*slice_starts, batch.num_rows]):
                yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def concat_list_groups(
    lists: pa.LargeListArray, counts: np.ndarray
) -> pa.LargeListArray:
    """Concatenate the first `counts[0]` lists into one, then the next `counts[1]`, and so on."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[offsets(counts)], lists.values
    )
