"""Byte-level BPE encoding and decoding as column functions that require no shuffle.

Each task splits a few megabytes of text into pre-tokens, deduplicates them and concatenates them into
one linked list. A :class:`RankQueue` returns all positions of the next merge at once, so runtime is
linear in the number of bytes, whether they form a million short pre-tokens or a single long one.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, size

from delaylens.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    list_lengths,
    lengths_to_offsets,
    chunk_slices,
    text_chunk_slices,
)
from delaylens.llm.rank_queue import RankQueue
from delaylens.schemas import require_columns
from delaylens.storage.folders import Folder

# GPT-2 pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY = 2**20

_CHUNK_BYTES = 4 * 2**20
_DECODE_BATCH_SIZE = 2**20


class Tokenizer:
    """A byte-level BPE tokenizer whose token ids are its merge ranks.

    The vocabulary is sent to every task, so its size is capped at :data:`MAX_VOCABULARY`.
    The pattern's character classes follow the Unicode version of the installed ``regex`` package.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        if (
            len(by_rank) < len(ranks)
            or not 0 <= min(by_rank) <= max(by_rank) < MAX_VOCABULARY
        ):
            raise ValueError(
                f"Ranks must be distinct numbers from 0 to {MAX_VOCABULARY - 1:,}"
            )
        self._pattern = pattern
        self._none = max(by_rank) + 1
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(self._none)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (2**62, self._none)]
        ).T.copy()

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array; special tokens are not recognised."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
                    yield self._encode(texts[chunk])
                    pa.default_memory_pool().release_unused()

        # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every expression using the ids.
        return encode.asNondeterministic()(
            make_valid_utf8(coalesce(text.cast("string"), lit("")))
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        tokens = self._tokens

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            chunks = chunk_slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                _DECODE_BATCH_SIZE,
            )
            return pa.concat_arrays(
                [_decode(tokens, id_lists[chunk]) for chunk in chunks]
            )

        return decode(ids)

    def _encode(self, texts: pa.Array) -> pa.Array:
        pretokenize = regex.compile(self._pattern).findall
        pretokens = pa.concat_arrays(
            [
                pa.array(
                    map(pretokenize, texts[chunk].to_pylist()), pa.list_(pa.binary())
                )
                for chunk in text_chunk_slices(texts, _CHUNK_BYTES // 64)
            ]
        )
        distinct = pretokens.flatten().dictionary_encode()
        encoded = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return to_list_array(encoded.values, encoded.offsets.take(pretokens.offsets))

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        """Encode each pre-token by direct vocabulary lookup, falling back to merging its bytes.

        A sentinel id separates pre-tokens so that merges never cross their boundaries.
        """
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        data, offsets = flatten_bytes(pc.if_else(vocab_ids >= 0, b"\0", pretokens))
        ids = self._byte_ids[data]
        ids[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        ids = self._merge(np.insert(ids, offsets, self._none))
        boundaries = np.flatnonzero(ids == self._none)
        return to_list_array(
            ids[ids != self._none], boundaries - np.arange(len(boundaries))
        )

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Repeatedly merge the lowest-rank pair, leftmost first, until no adjacent pair forms a token."""
        positions = np.arange(len(ids), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_rank = np.append(self._rank_of(ids[:-1], ids[1:]), self._none)
        queue = RankQueue(self._none)
        queue.push(pair_rank, positions)
        while queue:
            rank, pos = queue.pop()
            candidates = np.sort(pos[pair_rank[pos] == rank])
            if not len(candidates):
                continue
            pos = _drop_overlapping_pairs(candidates, next_pos)
            pred, succ = prev_pos[pos], next_pos[next_pos[pos]]
            left_ids = ids[pred]
            adjacent = 1 + np.flatnonzero(succ[:-1] == pos[1:])
            pred[adjacent], left_ids[adjacent] = pos[adjacent - 1], rank
            left, right = self._rank_of(left_ids, rank), self._rank_of(rank, ids[succ])

            # If a merge creates a lower-rank pair, requeue the remaining merges so that pair is merged first.
            # This does not occur with trained vocabularies.
            preempting = np.flatnonzero(np.minimum(left, right) < rank)
            if len(preempting):
                deferred = candidates[candidates > pos[preempting[0]]]
                queue.push(pair_rank[deferred], deferred)
                pos, pred, succ, left, right = (
                    x[: preempting[0] + 1] for x in (pos, pred, succ, left, right)
                )

            removed = next_pos[pos]
            ids[pos], ids[removed] = rank, -1
            next_pos[pos], prev_pos[succ] = succ, pos
            pair_rank[removed], pair_rank[pos], pair_rank[pred] = (
                self._none,
                right,
                left,
            )
            queue.push(np.concatenate((left, right)), np.concatenate((pred, pos)))
        return ids[ids >= 0]

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.int64(left) << 32 | right
        idx = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[idx] == pair_keys, self._pair_ranks[idx], self._none
        )


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. A path without a scheme is local to the driver."""
    if "://" in path:
        directory, _, filename = path.rpartition("/")
        fields = Folder(spark, directory).read_text(filename).split()
    else:
        fields = Path(path).read_text("ascii").split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names."""
    encoded = require_columns(docs, ["text"], "documents").withColumn(
        "token_ids", tokenizer.encode(col("text"))
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping pairs such as ``aaaaa``."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return positions[(index - run_start) % 2 == 0]


def _decode(vocab: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    tokens = vocab.take(
        pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab))), ids, None
        )
    )
    bounds = lengths_to_offsets(list_lengths(id_lists.fill_null([])))
    data, offsets = flatten_bytes(tokens.fill_null(b""))
    n_unknown = np.diff(
        lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[bounds]
    )
    return pc.if_else(
        pc.and_(id_lists.is_valid(), n_unknown == 0),
        to_binary_array(data, offsets[bounds]),
        None,
    )
