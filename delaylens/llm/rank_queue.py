"""A priority queue keyed by small integer ranks, where many positions can share a rank."""

from collections import defaultdict

import numpy as np

from delaylens.llm.arrays import run_offsets

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket of positions per rank, indexed by a hierarchy of 64-bit bitmaps.

    A set bit marks a non-empty bucket at the lowest level, and a non-zero child word at higher levels.
    Finding the minimum rank therefore takes one find-first-set per level: three for 262,144 ranks,
    regardless of queue size. Deletion is lazy: the caller must skip stale entries.
    """

    def __init__(self, n_ranks: int):
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = -(-n_ranks // _WORD_BITS)
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position by rank. Ranks beyond the queue's range are treated as infinite and skipped."""
        order = np.argsort(ranks)[: np.count_nonzero(ranks < self._n_ranks)]
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            if rank not in self._buckets:
                index = rank
                for words in self._levels:
                    index, bit = divmod(index, _WORD_BITS)
                    words[index] |= 1 << bit
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked non-empty bucket and return its rank and positions."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
