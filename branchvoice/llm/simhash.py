"""Near-duplicate detection using SimHash, Hamming distance and connected components."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from branchvoice.llm import documents
from branchvoice.llm.batches import Batches, slice_by_text_bytes, to_utf8_bytes
from branchvoice.llm.components import find_component_roots
from branchvoice.llm.documents import DOCUMENT_KEY, materialize_and_free_shuffle
from branchvoice.llm.hamming_trie import find_spanning_edges
from branchvoice.operators.joins import null_safe_join, salted_join
from branchvoice.session import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_SLICE_BYTES = 2**22


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _fingerprint_batches(
    batches: Batches, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, _SLICE_BYTES):
        fingerprints = [
            compute_simhash(text, shingle_words)
            for text in to_utf8_bytes(batch["text"])
        ]
        yield batch.select(DOCUMENT_KEY).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id, text_key and the SimHash `fingerprint` of each row's word shingles.

    Only A-Z are lowercased. A text with fewer than `shingle_words` words forms a single shingle.
    Null or blank text has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle holds at least one word.")
    return docs.select(
        *documents.document_key_columns(), documents.text_or_empty()
    ).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        "doc_id long, text_key long, fingerprint long",
    )


def assign_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: the `compute_fingerprints` columns, the group's smallest id as
    `component_id`, and `leads`, which flags the group's representative. Ties on id go to the smaller
    text_key. Null ids sort last, so component_id is null only if no member has an id. Other columns
    are ignored, and empty input gives an empty result.
    """
    fingerprints = materialize_and_free_shuffle(
        compute_fingerprints(docs, shingle_words)
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    components = materialize(
        distinct_fingerprints.join(
            roots, col("fingerprint") == col("node"), "left"
        ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        components.drop("first"), representatives, ["root"], "inner"
    )
    return salted_join(fingerprints, assignments, ["fingerprint"], "inner").select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("leads"),
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the representative row of each group from `assign_near_duplicate_groups`.

    All columns are preserved regardless of name. If several rows share the representative's id and
    text, only one is kept.
    """
    groups = assign_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(*DOCUMENT_KEY, "leads").count()
    duplicate_keys = materialize_and_free_shuffle(
        key_counts.filter("NOT leads OR count > 1").drop("count")
    )
    rows = docs.select(*documents.document_key_columns(), documents.row_struct())
    deduplicated = null_safe_join(rows, duplicate_keys, DOCUMENT_KEY, "left_anti")
    repeated_representatives = duplicate_keys.filter("leads")
    if not repeated_representatives.isEmpty():
        repeated_rows = null_safe_join(
            rows, repeated_representatives, DOCUMENT_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("row.*")
