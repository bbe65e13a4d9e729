"""Remove passages that duplicate text in an earlier document, using recompression.

Consecutive windows with the same anchor (see `recompression`) form a passage. Identical windows can
only occur in passages with the same anchor, so passages are shuffled by anchor and classified:

- a passage that exactly matches one in an earlier document is a duplicate;
- a passage that is the only one remaining for its anchor is unique (the common case);
- the few others overlap at most partially, and are compared window by window.

The fast hashes used in parsing only generate candidates. Equality is checked using 128 bits of the
SHA-256 digest of the words themselves.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    inline_outer,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)
from xxhash import xxh3_64_intdigest

from branchvoice.llm import documents
from branchvoice.llm.batches import (
    Batches,
    group_start_mask,
    offsets,
    expand_ranges,
    slice_by_text_bytes,
    to_utf8_bytes,
)
from branchvoice.llm.documents import WHITE_SPACE, let, materialize_and_free_shuffle
from branchvoice.llm.recompression import combine_hashes, compute_window_anchors
from branchvoice.operators.joins import salted_join

_OPEN, _REPEAT, _DOUBTFUL = range(3)
_PASSAGE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("anchor", "digest_0", "digest_1", "age", "text_key")]
    + [("start", np.int32), ("windows", np.int32), ("state", np.int8)]
)
_PASSAGE_SCHEMA = (
    "anchor long, digest_0 long, digest_1 long, age long, text_key long, "
    "start int, windows int, state byte"
)
_DOCUMENT_JOIN_KEY = ["age", "text_key"]
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_PARSE_BATCH_BYTES = 2**18
_COMBINE_BATCH_BYTES = 2**24
_IS_WHITE_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def remove_duplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of `window` words that also appears in a document with a smaller ID.

    Returns one row per input row: doc_id, the remaining `text` with its whitespace preserved,
    n_words, n_removed, and the `removed` word ranges (zero-based, end-exclusive). Windows are
    matched against the original input, and words are compared without normalization.

    Null text is treated as empty, and text shorter than the window is unchanged. Matches between
    rows with the same ID or within one text are not duplicates; null IDs sort last. Other columns
    are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    doc_order = coalesce(documents.doc_id(), lit(2**63 - 1)).alias("age")
    texts = docs.select(
        *documents.document_key_columns(), doc_order, documents.text_or_empty()
    )
    resolved = materialize_and_free_shuffle(
        texts.drop("doc_id")
        .mapInArrow(
            partial(_extract_and_combine_passages, window=window), _PASSAGE_SCHEMA
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_resolve_sorted_passages, _PASSAGE_SCHEMA)
        .select(*_DOCUMENT_JOIN_KEY, "start", "windows", "state")
    )
    full_matches = resolved.filter(col("state") == _REPEAT).drop("state")
    partial_matches = _find_duplicate_windows(
        texts, resolved.filter(col("state") == _DOUBTFUL), window
    )
    return (
        texts.join(
            _group_by_document(full_matches.unionByName(partial_matches)),
            _DOCUMENT_JOIN_KEY,
            "left",
        )
        .select("doc_id", "text", "passages")
        .mapInArrow(partial(_remove_passages, window=window), _RESULT_SCHEMA)
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Parse the concatenated texts into passages. Windows and anchors never span two texts."""
    words_by_doc = [text.split() for text in to_utf8_bytes(batch["text"])]
    lengths = np.array([len(words) for words in words_by_doc])
    text_starts = offsets(lengths)[:-1]
    window_counts = np.maximum(lengths - window + 1, 0)
    if not window_counts.any():
        return np.zeros(0, _PASSAGE_DTYPE)
    words = list(chain.from_iterable(words_by_doc))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    window_starts = expand_ranges(text_starts, window_counts)
    anchors = compute_window_anchors(word_hashes, window)[window_starts]
    doc_indices = np.repeat(np.arange(len(words_by_doc)), window_counts)
    first_windows = np.flatnonzero(group_start_mask(anchors, doc_indices))
    starts = window_starts[first_windows]
    doc_indices = doc_indices[first_windows]

    passages = np.zeros(len(first_windows), _PASSAGE_DTYPE)
    passages["anchor"] = anchors[first_windows].view(np.int64)
    passages["start"] = starts - text_starts[doc_indices]
    passages["windows"] = np.diff(first_windows, append=len(window_starts))
    for name in _DOCUMENT_JOIN_KEY:
        passages[name] = batch[name].to_numpy()[doc_indices]
    ends = starts + passages["windows"] + window - 1
    passages["digest_0"], passages["digest_1"] = _compute_digests(words, starts, ends)
    return passages


def _compute_digests(
    words: list[bytes], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    joined = b" ".join([b"", *words, b""])
    space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    byte_ranges = zip(space_offsets[starts].tolist(), space_offsets[ends].tolist())
    digests = b"".join(
        [sha256(joined[start:end]).digest() for start, end in byte_ranges]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 4).T[:2]


def _resolve_passages(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split unresolved passages into resolved ones and a single unresolved row per anchor.

    This is valid for any subset of the passages, so it runs both before and after the shuffle,
    which prevents skew from hot anchors. If an anchor has `_DOUBTFUL` passages, its unresolved row
    is a placeholder that causes any passage later merged with it to be marked `_DOUBTFUL` too.
    """
    passages = passages.take(np.argsort(passages["anchor"]))
    is_group_start = group_start_mask(passages["anchor"])
    is_singleton = is_group_start & np.roll(is_group_start, -1)
    candidates = passages.compress(~is_singleton)
    sort_keys = [candidates[name] for name in ("age", "digest_1", "digest_0", "anchor")]
    candidates = candidates.take(np.lexsort(sort_keys))

    is_new_digest = group_start_mask(
        candidates["anchor"], candidates["digest_0"], candidates["digest_1"]
    )
    is_duplicate = (
        candidates["age"]
        > candidates["age"][is_new_digest][np.cumsum(is_new_digest) - 1]
    )
    is_new_anchor = group_start_mask(candidates["anchor"])
    anchor_indices = np.cumsum(is_new_anchor) - 1
    is_ambiguous = np.bincount(anchor_indices[~is_duplicate]) > 1
    candidates["state"] = np.select(
        [is_duplicate, is_ambiguous[anchor_indices]], [_REPEAT, _DOUBTFUL], _OPEN
    )

    placeholders = np.zeros(is_ambiguous.sum(), _PASSAGE_DTYPE)
    placeholders["anchor"] = candidates["anchor"][is_new_anchor][is_ambiguous]
    is_unresolved = candidates["state"] == _OPEN
    unresolved = np.concatenate(
        [
            passages.compress(is_singleton),
            candidates.compress(is_unresolved),
            placeholders,
        ]
    )
    return candidates.compress(~is_unresolved & (candidates["windows"] > 0)), unresolved


def _to_batch(passages: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(passages[name]) for name in _PASSAGE_DTYPE.names}
    )


def _extract_and_combine_passages(
    batches: Batches, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, _COMBINE_BATCH_BYTES):
        parsed = [
            _extract_passages(chunk, window)
            for chunk in slice_by_text_bytes([batch], _PARSE_BATCH_BYTES)
        ]
        resolved, unresolved = _resolve_passages(np.concatenate(parsed))
        # Resolved passages only pass through the shuffle, so rekey them to balance the partitions.
        position_keys = (resolved["text_key"] + resolved["start"]).view(np.uint64)
        resolved["anchor"] = combine_hashes(
            position_keys, resolved["age"].astype(np.uint64)
        ).view(np.int64)
        resolved["digest_0"] = resolved["digest_1"] = 0
        yield _to_batch(resolved)
        yield _to_batch(unresolved)


def _resolve_sorted_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Resolve batches sorted by anchor, carrying over only the last anchor's unresolved row."""
    carryover = np.zeros(0, _PASSAGE_DTYPE)
    for batch in batches:
        passages = np.zeros(batch.num_rows, _PASSAGE_DTYPE)
        for name in _PASSAGE_DTYPE.names:
            passages[name] = batch[name].to_numpy()
        is_unresolved = passages["state"] == _OPEN
        resolved, unresolved = _resolve_passages(
            np.concatenate([carryover, passages.compress(is_unresolved)])
        )
        carryover = unresolved[np.isin(unresolved["anchor"], passages["anchor"][-1:])]
        yield _to_batch(np.concatenate([passages.compress(~is_unresolved), resolved]))


def _group_by_document(passages: DataFrame) -> DataFrame:
    """Collect each document's passages into an array, whose size is bounded by the text length."""
    passage_set = collect_set(struct("start", "windows"))
    return passages.groupBy(*_DOCUMENT_JOIN_KEY).agg(passage_set.alias("passages"))


def _find_duplicate_windows(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the windows of candidate passages that also occur in an earlier document's candidates."""
    starts = flatten(
        transform(
            "passages", lambda p: sequence(p["start"], p["start"] + p["windows"] - 1)
        )
    )

    def hash_window(words, start):
        digest = unhex(sha2(concat_ws(" ", F.slice(words, start + 1, window)), 256))
        return struct(start.alias("start"), substring(digest, 1, 16).alias("digest"))

    window_digests = let(
        documents.split_words(col("text")),
        lambda words: transform(starts, lambda start: hash_window(words, start)),
    )
    windows = materialize_and_free_shuffle(
        texts.join(_group_by_document(candidates), _DOCUMENT_JOIN_KEY).select(
            *_DOCUMENT_JOIN_KEY, inline_outer(window_digests)
        )
    )
    shared_digests = (
        windows.groupBy("digest")
        .agg(F.min("age").alias("first"), F.max("age").alias("last"))
        .filter(col("first") < col("last"))
    )
    duplicates = salted_join(windows, shared_digests, ["digest"], "inner").filter(
        "age > first"
    )
    return duplicates.select(*_DOCUMENT_JOIN_KEY, "start", lit(1).alias("windows"))


def _remove_word_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int, int, list]:
    """Remove the given word ranges, including each word's trailing whitespace."""
    is_space = _IS_WHITE_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    if not len(starts):
        return text, len(word_starts), 0, []
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
    byte_offsets = np.append(word_starts, len(text))
    deduped_text = b"".join(
        text[a:b]
        for a, b in zip([0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)])
    )
    spans = list(zip(starts.tolist(), ends.tolist()))
    return deduped_text, len(word_starts), int((ends - starts).sum()), spans


def _remove_passages(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, _COMBINE_BATCH_BYTES):
        passages = batch["passages"].flatten()
        starts = passages.field("start").to_numpy()
        ends = starts + passages.field("windows").to_numpy() + (window - 1)
        bounds = offsets(batch["passages"].value_lengths().fill_null(0).to_numpy())
        rows = zip(to_utf8_bytes(batch["text"]), bounds, bounds[1:])
        deduped_texts, n_words, n_removed, spans = zip(
            *(_remove_word_ranges(text, starts[a:b], ends[a:b]) for text, a, b in rows)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "removed": pa.array(spans, _SPANS_TYPE),
            }
        )
