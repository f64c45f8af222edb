"""Vectorised word tokenisation of text batches, without creating a Python object per token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from delaylens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
)

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else _SPACE for code in range(256)
).lower()


class TokenizedBatch:
    """A batch of texts split into tokens: runs of digits, ASCII letters (lowercased) and non-ASCII characters.

    Tokens are indexed across the whole batch; text ``i`` spans token indices ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        self._data = np.frombuffer(
            data.tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self._data != _SPACE, prepend=False))
        self.offsets = np.searchsorted(self._edges[::2], text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._edges) // 2

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.offsets, token_indices, "right") - 1

    def spelled(self, token_indices: np.ndarray) -> pa.Array:
        """Return the normalised bytes of the given tokens."""
        return to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        ).take(2 * token_indices)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each token's length and first and last eight bytes, after truncating it to ``max_bytes`` if set."""
        starts, ends = self._edges[::2], self._edges[1::2]
        if max_bytes:
            ends = np.minimum(ends, starts + max_bytes)
        lengths = (ends - starts).astype(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        view = sliding_uint64_view(self._data)
        head = view[starts] << unused_bits
        tail = view[np.maximum(starts, ends - 8)] << unused_bits
        return mix64(mix64(head) + tail + lengths * GOLDEN_RATIO_64 + (max_bytes or 0))
