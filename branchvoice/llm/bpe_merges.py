"""Exact BPE merging: merge each piece's leftmost lowest-rank pair until no merge applies."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from branchvoice.llm.batches import offsets, expand_ranges

# Each vectorised merge step is linear in the row width, so longer pieces use a heap instead.
_MAX_ROW_WIDTH = 48
_ID_BITS = 31
_EDGE = _NO_RANK = 2**_ID_BITS - 1


class MergeTable:
    """BPE merge rules: token id pairs in priority order, and the id each pair merges into."""

    def __init__(self, pairs: Sequence[tuple[int, int]], merged_ids: Sequence[int]):
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._merged = np.array(merged_ids, np.int32)
        self._keys = pd.Index(
            [left << _ID_BITS | right for left, right in self._ranks], np.int64
        )
        self._rank_of_key = np.array([*self._ranks.values(), _NO_RANK], np.int32)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
        """Return each piece's token ids, given the flattened `symbols` and the piece `lengths`.

        Pieces of equal length form the rows of a matrix. Each step merges one pair per row and
        carries the rows over to the next shorter length. A row with no mergeable pair is done.
        """
        ids = symbols.astype(np.int32)
        starts = offsets(lengths)[:-1]
        counts = lengths.copy()
        for piece in np.flatnonzero(lengths > _MAX_ROW_WIDTH):
            piece_view = ids[starts[piece] :][: lengths[piece]]
            merged = self._merge_long(piece_view.tolist())
            piece_view[: len(merged)], counts[piece] = merged, len(merged)

        max_width = min(lengths.max(initial=0), _MAX_ROW_WIDTH)
        pieces = np.zeros(0, np.int64)
        rows = np.zeros((0, max_width + 2), np.int32)
        ranks = rows[:, 1:]
        for width in range(max_width, 0, -1):
            new_pieces = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            new_rows = np.full((len(new_pieces), width + 2), _EDGE, np.int32)
            new_rows[:, 1:-1] = ids[starts[new_pieces, None] + columns]
            pieces = np.append(pieces, new_pieces)
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])])
            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == _NO_RANK
            ids[starts[pieces[done], None] + columns] = rows[done, 1:-1]
            counts[pieces[done]] = width
            pieces = pieces[~done]
            rows, ranks = self._merge_at(rows[~done], ranks[~done], merge_pos[~done])
        return pa.LargeListArray.from_arrays(
            offsets(counts), ids[expand_ranges(starts, counts)]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << _ID_BITS | right
        return self._rank_of_key[self._keys.get_indexer(keys.ravel())].reshape(
            keys.shape
        )

    def _merge_at(
        self, rows: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `merge_pos` in each row and rank the two new adjacent pairs."""
        row_idx = np.arange(len(rows))
        width = ranks.shape[1]
        rows[row_idx, merge_pos] = self._merged[ranks[row_idx, merge_pos]]
        keep_mask = np.ones(rows.shape, bool)
        keep_mask[row_idx, merge_pos + 1] = False
        rows = rows[keep_mask].reshape(len(row_idx), width)
        ranks = ranks[keep_mask[:, 1:]].reshape(len(row_idx), width - 1)
        for left in (merge_pos - 1, merge_pos):
            ranks[row_idx, left] = self._rank(
                rows[row_idx, left], rows[row_idx, left + 1]
            )
        return rows, ranks

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge a single piece in O(n log n) time using a heap."""
        get_rank = self._ranks.get
        ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(heap)
        # Symbols form a doubly linked list. None marks both ends and symbols removed by a merge.
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        symbols.append(None)
        while heap:
            rank, left = heappop(heap)
            right = next_pos[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = self._merged.item(rank), None
            next_pos[left] = right = next_pos[right]
            prev_pos[right] = left
            if (rank := get_rank((symbols[left], symbols[right]))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((symbols[prev_pos[left]], symbols[left]))) is not None:
                heappush(heap, (rank, prev_pos[left]))
        return [symbol for symbol in symbols if symbol is not None]
