"""Helpers for converting between Arrow batches and flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the final element."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, each totalling less than ``limit`` excluding its last item."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def text_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of roughly ``max_bytes`` to bound a task's memory usage."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. The input must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end of ``data``."""
    return concat_with_uint64_view([data], len(data))[1]


def concat_with_uint64_view(
    chunks: Iterable[bytes | np.ndarray], n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``chunks`` totalling ``n_bytes``; return the bytes and their :func:`sliding_uint64_view`.

    Both arrays share the same buffer.
    """
    padded, end = np.zeros(n_bytes + 8, np.uint8), 0
    for chunk in chunks:
        padded[end : end + len(chunk)] = np.frombuffer(chunk, np.uint8)
        end += len(chunk)
    return padded[:n_bytes], np.ndarray(n_bytes + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)
