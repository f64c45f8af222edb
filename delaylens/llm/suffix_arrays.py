"""Suffix arrays, longest common prefixes (LCP) and longest previous factors (LPF) for a single task's suffixes."""

import numpy as np

_BYTE_PLACE_VALUES = np.uint64(256) ** np.arange(8, dtype=np.uint64)


def sort_suffixes(
    view: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes; ``view`` is the text's ``sliding_uint64_view``.

    Returns the suffix array, as indices into ``starts``, and each entry's LCP length with the previous
    entry. Each pass reads eight more bytes and re-sorts only the tied groups that differ in those bytes.
    """
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    for offset in range(0, depth, 8):
        key = view[starts[order] + offset].byteswap()
        if excess_bits := 8 * max(0, offset + 8 - depth):
            key = key >> excess_bits << excess_bits
        is_tied = lcp == depth
        is_boundary = is_tied[1:] & (key[1:] != key[:-1])
        if not is_boundary.any():
            continue
        group_ids = np.cumsum(is_tied == 0)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][is_boundary]] = True
        rows = np.flatnonzero(needs_sort[group_ids])
        by_key = rows[np.argsort(key[rows])]
        by_group_and_key = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(rows))) & 0xFFFFFFFF
        ]
        order[rows], key[rows] = order[by_group_and_key], key[by_group_and_key]
        boundaries = 1 + np.flatnonzero(is_tied[1:] & (key[1:] != key[:-1]))
        lcp[boundaries] = (
            offset
            + 8
            - np.searchsorted(
                _BYTE_PLACE_VALUES, key[boundaries] ^ key[boundaries - 1], "right"
            )
        )
    return order, lcp


def longest_previous_factors(
    lcp: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix array entry's longest match with a suffix at a smaller position.

    That match is with the previous or next smaller value of ``positions`` in suffix order (Crochemore and
    Ilie, 2008). Equal positions do not match each other, and matches shorter than ``min_length`` count as 0.
    """
    left_lengths = _match_with_previous_smaller(lcp, positions, min_length)
    right_lengths = _match_with_previous_smaller(
        np.roll(lcp, -1)[::-1], positions[::-1], min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(
    lcp: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each entry's LCP with the previous smaller position by a vectorised search of a min segment tree."""
    match_lengths = np.zeros_like(lcp)
    active = np.flatnonzero(lcp >= min_length)
    running_lcp = lcp[active]
    tree = [(positions, lcp)]
    while len(active):
        min_positions, min_lcp = tree[-1]
        left = (active >> (len(tree) - 1)) - 1
        is_sibling = (left & 1) == 0
        found = is_sibling & (min_positions[left] < positions[active])

        node = left[found]
        length = running_lcp[found]
        query_positions = positions[active[found]]
        for child_positions, child_lcp in reversed(tree[:-1]):
            right = 2 * node + 1
            skip_right = child_positions[right] >= query_positions
            length = np.where(skip_right, np.minimum(length, child_lcp[right]), length)
            node = right - skip_right
        match_lengths[active[found]] = np.where(length >= min_length, length, 0)

        running_lcp = np.where(
            is_sibling, np.minimum(running_lcp, min_lcp[left]), running_lcp
        )
        still_active = ~found & (running_lcp >= min_length)
        active = active[still_active]
        running_lcp = running_lcp[still_active]
        tree.append(tuple(np.minimum(level[:-1:2], level[1::2]) for level in tree[-1]))
    return match_lengths
