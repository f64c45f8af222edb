"""A size-bounded Bloom filter, built with a distributed aggregation and probed within tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

MAX_BITS = 2**28

_MIN_BITS = 2**20
_BITS_PER_KEY = 32
_SHIFTS = (0, 18, 36)


def build_bloom_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes.

    The size is capped at 32 MB; beyond that, more keys only increase the false positive rate.
    """
    n_bits = min(
        MAX_BITS, max(_MIN_BITS, 1 << (hashes.count() * _BITS_PER_KEY).bit_length())
    )
    bit_positions = array(
        *(shiftrightunsigned(column, shift).bitwiseAND(n_bits - 1) for shift in _SHIFTS)
    )
    bits = hashes.select(explode(bit_positions).alias("bit"))
    masks = bits.groupBy(shiftright("bit", 6).alias("word")).agg(
        expr("bit_or(shiftleft(1L, int(bit))) AS bits")
    )
    masks = masks.toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bitset


def probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the filter. There are no false negatives."""
    candidates = np.arange(len(hashes))
    for shift in _SHIFTS:
        bit = hashes >> shift & len(bitset) * 64 - 1
        is_set = (bitset[bit >> 6] >> (bit & 63) & 1).astype(bool)
        candidates = candidates[is_set]
        hashes = hashes[is_set]
    return candidates
