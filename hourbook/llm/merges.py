"""Apply BPE merges to pre-tokenized pieces: lowest rank first, then leftmost, until no merge applies.

Each piece's symbols are stored in a doubly linked list, with candidate merges in a priority queue. The queue uses lazy
deletion: an entry is not removed when one of its symbols changes, but is detected as stale and skipped when popped.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.texts import to_list_array, utf8_bytes

_REMOVED_SYMBOL = -1
_NO_RANK = 2**24
_POSITION_BITS = 6
_MAX_VECTORIZED_LENGTH = 2**_POSITION_BITS - 2
_SYMBOLS_PER_BATCH = 2**16


class MergeTable:
    """BPE lookup tables: the token id of each byte, and the merged id of each token pair in rank order."""

    def __init__(self, byte_ids: list[int], merged_ids: Mapping[tuple[int, int], int]):
        self._byte_ids = np.array(byte_ids)
        self._merged = np.array(list(merged_ids.values()), np.int64)
        self._rank_of = {pair: rank for rank, pair in enumerate(merged_ids)}
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merged_ids], np.int64
        )

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one piece of any length n in O(n log n) using a binary heap. Removed symbols are returned as -1."""
        # The appended sentinel is the neighbour of both ends and never merges.
        symbols, heap = [*symbols, _REMOVED_SYMBOL], []
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def push_candidate(left: int, right: int) -> None:
            if (rank := self._rank_of.get((symbols[left], symbols[right]))) is not None:
                heapq.heappush(heap, (rank, left))

        for pos in range(len(symbols) - 1):
            push_candidate(pos, pos + 1)
        while heap:
            rank, pos = heapq.heappop(heap)
            removed = next_pos[pos]
            if self._rank_of.get((symbols[pos], symbols[removed])) == rank:
                symbols[pos], symbols[removed] = (
                    int(self._merged[rank]),
                    _REMOVED_SYMBOL,
                )
                next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
                push_candidate(prev_pos[pos], pos)
                push_candidate(pos, next_pos[pos])
        return symbols[:-1]

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, _NO_RANK, ranks)

    def merge_in_step(self, pieces: np.ndarray) -> np.ndarray:
        """Vectorized `merge_one` for short, equal-length pieces, one per row. Each iteration pops one entry per piece.

        The queues are short enough to store as array rows and scan for the minimum. A merge writes one new entry to the
        slot just popped, and the other to a slot reserved for the removed symbol.
        """
        n_pieces, width = len(pieces), pieces.shape[1] + 2
        symbols = np.pad(
            pieces, ((0, 0), (1, 1)), constant_values=_REMOVED_SYMBOL
        ).ravel()
        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        empty_entry = _NO_RANK << _POSITION_BITS
        queues = np.full((n_pieces, 2 * width), empty_entry, np.int32)
        queues[:, :width] = ranks.reshape(
            n_pieces, width
        ) << _POSITION_BITS | np.arange(width)
        slots, rows = queues.ravel(), np.arange(n_pieces)
        while len(rows):
            popped = rows * 2 * width + queues.take(rows, axis=0).argmin(axis=1)
            entries = slots[popped]
            slots[popped] = empty_entry
            positions = rows * width + (entries & 2**_POSITION_BITS - 1)
            is_active = entries < empty_entry
            valid = np.flatnonzero(
                is_active & (ranks[positions] == entries >> _POSITION_BITS)
            )
            pos = positions[valid]
            row_start = rows[valid] * width
            removed = next_pos[pos]
            merged_ids = self._merged[ranks[pos]]
            left, right = prev_pos[pos], next_pos[removed]
            symbols[pos], symbols[removed], ranks[removed] = (
                merged_ids,
                _REMOVED_SYMBOL,
                _NO_RANK,
            )
            next_pos[pos], prev_pos[right] = right, pos
            ranks[left], ranks[pos] = self._ranks(
                symbols[left], merged_ids
            ), self._ranks(merged_ids, symbols[right])
            slots[popped[valid]] = ranks[left] << _POSITION_BITS | left - row_start
            slots[row_start + width + removed] = (
                ranks[pos] << _POSITION_BITS | pos - row_start
            )
            rows = rows[is_active]
        return symbols.reshape(n_pieces, width)[:, 1:-1]

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        piece_indices, byte_values = utf8_bytes(pieces)
        symbols = self._byte_ids.take(byte_values)
        lengths = pc.binary_length(pieces).to_numpy()
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 1]).tolist():
            offsets = starts[lengths == length]
            for batch in np.array_split(
                offsets,
                min(len(offsets), len(offsets) * length // _SYMBOLS_PER_BATCH + 1),
            ):
                positions = batch[:, None] + np.arange(length)
                if length <= _MAX_VECTORIZED_LENGTH:
                    symbols[positions] = self.merge_in_step(symbols[positions])
                else:
                    symbols[positions] = [
                        self.merge_one(piece) for piece in symbols[positions].tolist()
                    ]
        mask = symbols != _REMOVED_SYMBOL
        return to_list_array(
            symbols[mask].astype(np.int32),
            np.bincount(piece_indices[mask], minlength=len(pieces)),
        )
