"""BPE merging of characters into the pieces of a scored vocabulary.

Every pair of adjacent symbols that forms a piece goes into a priority queue, ordered by piece score
and then by position. The top pair is merged and the two resulting pairs are enqueued, repeating
until the queue is empty.

Long segments use a heap as the queue. Short segments, the vast majority, each use one row of a
matrix, so a single vectorized NumPy step merges the top pair of every segment.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

_MATRIX_WIDTH = 48
_NO_SYMBOL = -1
_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules built from a mapping of vocabulary piece to (ID, score).

    A symbol is a piece ID, or `n_ids` plus the code point for an out-of-vocabulary character.
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]], n_ids: int) -> None:
        self._characters = np.arange(n_ids, n_ids + 0x110000, dtype=np.int32)
        for piece, (piece_id, _) in pieces.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = piece_id

        def lookup_symbol(text: str) -> int | None:
            if text in pieces:
                return pieces[text][0]
            return n_ids + ord(text) if len(text) == 1 else None

        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        self._merges: dict[int, tuple[int, int]] = {}
        for piece, (piece_id, score) in pieces.items():
            for split_idx in range(1, len(piece)):
                left = lookup_symbol(piece[:split_idx])
                right = lookup_symbol(piece[split_idx:])
                if left is not None and right is not None:
                    self._merges[left << 32 | right] = ranks[score], piece_id
        self._pairs = pd.Index(np.fromiter(self._merges, np.int64))
        ranks_and_ids = np.array(
            [*self._merges.values(), (_NO_RANK, _NO_SYMBOL)], np.int32
        )
        self._ranks, self._results = ranks_and_ids.T.copy()

    def merge(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each segment's code points and return the resulting symbols and segment offsets."""
        symbols = self._characters[code_points]
        merged = np.full(len(symbols), _NO_SYMBOL, np.int32)
        starts, lengths = offsets[:-1], np.diff(offsets)
        self._merge_short(symbols, starts, lengths, merged)
        is_long = lengths > _MATRIX_WIDTH
        for start, length in zip(starts[is_long], lengths[is_long]):
            span = slice(start, start + length)
            merged[span] = self._merge_long(symbols[span].tolist())
        valid_idx = np.flatnonzero(merged != _NO_SYMBOL)
        return merged[valid_idx], np.searchsorted(valid_idx, offsets)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's table index, or -1 (the trailing sentinel) if it cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Merge all short segments together in a matrix that shrinks by one column per step.

        A segment is added when the width reaches its length. Each row of `grid` holds one segment
        padded on both sides, and `ranks` holds the rank of each adjacent pair. Once a row has no
        mergeable pairs, it is written to `merged` and removed.
        """
        max_width = min(int(lengths.max(initial=0)), _MATRIX_WIDTH)
        row_starts = np.empty((0, 1), np.int64)
        grid = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width, np.newaxis]
            new_rows = np.full((len(new_starts), width + 2), _NO_SYMBOL, np.int32)
            new_rows[:, 1:-1] = symbols[new_starts + np.arange(width)]
            row_starts = np.vstack([row_starts, new_starts])
            grid = np.vstack([grid, new_rows])
            ranks = np.vstack(
                [ranks, self._ranks[self._find(new_rows[:, :-1], new_rows[:, 1:])]]
            )

            best_idx = ranks.argmin(axis=1)
            done = ranks[np.arange(len(best_idx)), best_idx] == _NO_RANK
            merged[row_starts[done] + np.arange(width)] = grid[done, 1:-1]
            row_starts = row_starts[~done]
            grid = grid[~done]
            ranks = ranks[~done]
            best_idx = best_idx[~done]

            rows = np.arange(len(best_idx))
            piece_ids = self._results[
                self._find(grid[rows, best_idx], grid[rows, best_idx + 1])
            ]
            is_left_of_merge = np.arange(width + 1) < best_idx[:, np.newaxis]
            grid = np.where(is_left_of_merge, grid[:, :-1], grid[:, 1:])
            ranks = np.where(is_left_of_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            grid[rows, best_idx] = piece_ids
            ranks[rows, best_idx - 1] = self._ranks[
                self._find(grid[rows, best_idx - 1], piece_ids)
            ]
            ranks[rows, best_idx] = self._ranks[
                self._find(piece_ids, grid[rows, best_idx + 1])
            ]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one segment using a linked list and a heap, skipping stale heap entries."""
        count = len(symbols)
        prev_idx = list(range(-1, count))
        next_idx = list(range(1, count + 1))
        heap: list[tuple[int, int, int]] = []

        def enqueue_pair(left: int) -> None:
            if left >= 0 and next_idx[left] < count:
                pair = symbols[left] << 32 | symbols[next_idx[left]]
                if pair in self._merges:
                    heapq.heappush(heap, (self._merges[pair][0], left, pair))

        for position in range(count):
            enqueue_pair(position)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if right < count and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._merges[pair][1], _NO_SYMBOL
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[right]] = left
                enqueue_pair(prev_idx[left])
                enqueue_pair(left)
        return symbols
