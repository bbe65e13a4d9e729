"""Recompression of word sequences, used to compute anchors for sliding windows of words.

Each round first replaces every run of equal symbols with a single symbol. It then partitions the
symbols into left and right classes and replaces each adjacent left-right pair with a new symbol.
Symbol ids and classes are derived from content hashes, so all tasks agree on them without sharing
a dictionary.

Identical passages may parse differently at their boundaries, but parse identically in the interior.
To determine exactly where, each symbol tracks its context: the range of words inspected to produce
it. Wherever those words occur, they produce the same symbol with the same context.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from branchvoice.llm.batches import group_start_mask

_LEVEL_BITS = 6
_BEFORE_ALL, _AFTER_ALL = -(2**40), 2**40


class ParseLevel(NamedTuple):
    """One parse level. `names` holds symbol ids, and `marks` hashes each symbol with its context."""

    names: np.ndarray
    marks: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single 64-bit hash."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def _build_next_level(
    prev_level: ParseLevel, symbol_ids: np.ndarray, first: np.ndarray, last: np.ndarray
) -> ParseLevel:
    """Build a level whose symbols each depend on symbols `first` through `last` of `prev_level`."""
    context_hashes = combine_hashes(
        prev_level.marks.take(first, mode="clip"), symbol_ids
    )
    return ParseLevel(
        symbol_ids,
        combine_hashes(context_hashes, prev_level.marks.take(last, mode="clip")),
        np.append(prev_level.context_starts, _BEFORE_ALL)[first],
        np.append(prev_level.context_ends, _AFTER_ALL)[last],
    )


def _compress_runs(prev_level: ParseLevel) -> ParseLevel:
    starts = np.flatnonzero(group_start_mask(prev_level.names))
    ends = np.append(starts[1:], len(prev_level.names))
    symbol_ids = prev_level.names[starts]
    runs = np.flatnonzero(ends - starts > 1)
    symbol_ids[runs] = combine_hashes(
        symbol_ids[runs], (ends[runs] - starts[runs]).astype(np.uint64)
    )
    return _build_next_level(prev_level, symbol_ids, starts - 1, ends)


def _compress_pairs(prev_level: ParseLevel, round_index: int) -> ParseLevel:
    is_left = combine_hashes(prev_level.names, round_index) >= np.uint64(2**63)
    is_pair_start = is_left & np.append(~is_left[1:], False)
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    symbol_ids = prev_level.names[starts]
    pairs = np.flatnonzero(is_pair_start[starts])
    symbol_ids[pairs] = combine_hashes(
        symbol_ids[pairs], prev_level.names[starts[pairs] + 1]
    )
    # Even when unpaired, a left symbol depends on its successor and a right one on its predecessor.
    last = starts + is_left[starts]
    return _build_next_level(prev_level, symbol_ids, last - 1, last)


def iter_parse_levels(word_hashes: np.ndarray) -> Iterator[ParseLevel]:
    """Yield the word level, then the level after each run or pair compression, indefinitely."""
    positions = np.arange(len(word_hashes))
    symbols = ParseLevel(word_hashes, word_hashes, positions, positions + 1)
    for round_index in count():
        yield symbols
        symbols = _compress_runs(symbols)
        yield symbols
        symbols = _compress_pairs(symbols, round_index)


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor: the context hash of its highest-level interior symbol.

    A symbol is interior if its context lies within the window, so identical windows have the same
    anchor regardless of surrounding text. Contexts are limited to half a window, which lets
    neighbouring windows share an anchor. Compression stops when no context is within that limit.
    """
    max_context = (window + 1) // 2
    span = window - max_context + 1
    # The value at position p is a candidate for the `span` windows that start at or just before p.
    candidates = np.zeros(len(word_hashes), dtype=np.uint64)
    for level, symbols in zip(range(2**_LEVEL_BITS), iter_parse_levels(word_hashes)):
        eligible = np.flatnonzero(
            symbols.context_ends - symbols.context_starts <= max_context
        )
        if not len(eligible):
            break
        ranked_hashes = symbols.marks[eligible] >> np.uint64(_LEVEL_BITS)
        ranked_hashes |= np.uint64(level << (64 - _LEVEL_BITS))
        np.maximum.at(candidates, symbols.context_starts[eligible], ranked_hashes)
        np.maximum.at(
            candidates,
            np.maximum(symbols.context_ends[eligible] - max_context, 0),
            ranked_hashes,
        )
    anchors = candidates[: len(word_hashes) - window + 1].copy()
    for shift in range(1, span):
        np.maximum(anchors, candidates[shift : shift + len(anchors)], out=anchors)
    return anchors
