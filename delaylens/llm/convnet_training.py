"""Distributed training of a convolutional network by iterative parameter mixing (McDonald et al., 2010).

Each epoch trains one model replica per block of texts, then averages the replicas. Texts stay on the
executors. Only sparse vectors are merged, and their length is bounded by the size of the model state.
"""

import zlib
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from delaylens.llm.arrays import text_chunk_slices
from delaylens.llm.convnet import ConvNet, Learner, NetworkConfig, encode
from delaylens.operators.blocks import summarise_blocks

MERGE_FAN_IN = 8
CHUNK_BYTES = 2**18

_MAX_EPOCHS = 12
_EARLY_STOPPING_PATIENCE = 2
_PRIOR_TEXTS = 10


def train(
    blocks: DataFrame,
    n_blocks: int,
    n_train: int,
    n_positive: int,
    config: NetworkConfig,
    seed: int,
) -> ConvNet:
    """Train with early stopping and return the network with the lowest loss on the held-out ``kept_back`` rows.

    Each partition of ``blocks`` holds one ``block``, with its texts in ``data``. Of the ``n_train`` training texts,
    ``n_positive`` have ``label`` 1.
    """
    positive_rate = n_positive / n_train

    def compute_bucket_stats(block: pa.Table) -> np.ndarray:
        """Return each embedding bucket's document frequency and its observed minus expected positive count."""
        (texts, labels), stats = _encode_examples(
            block, config, kept_back=False
        ), np.zeros((2, config.buckets))
        for text, residual in zip(texts, labels - positive_rate):
            stats[0][text.ravel()] += 1
            stats[1][text.ravel()] += residual
        return stats.ravel()

    def compute_weighted_update(
        broadcast_state: Broadcast, epoch: int, block: pa.Table
    ) -> np.ndarray:
        (texts, labels), learner = _encode_examples(
            block, config, kept_back=False
        ), Learner(config, broadcast_state.value.copy())
        if texts:
            learner.learn(
                texts,
                labels,
                np.random.default_rng([seed, epoch, block["block"][0].as_py()]),
            )
        return (learner.values - broadcast_state.value) * (len(texts) / n_train)

    def compute_validation_loss(
        broadcast_state: Broadcast, block: pa.Table
    ) -> np.ndarray:
        texts, labels = _encode_examples(block, config, kept_back=True)
        logits = (
            Learner(config, broadcast_state.value).network.logits(texts)
            if texts
            else np.empty(0)
        )
        return (np.logaddexp(0, logits) - labels * logits).sum(keepdims=True)

    sum_over_blocks = partial(_sum_block_vectors, blocks, n_blocks)
    doc_freqs, residual_sums = sum_over_blocks(
        compute_bucket_stats, 2 * config.buckets
    ).reshape(2, -1)
    best_state = state = Learner.untrained(
        config, residual_sums / (doc_freqs + _PRIOR_TEXTS), positive_rate, seed
    ).values
    # Use a broadcast, which can be destroyed; a closure would leave every model version on each executor's disk.
    sc = blocks.sparkSession.sparkContext
    broadcast_state, losses = sc.broadcast(state), []
    for epoch in range(_MAX_EPOCHS):
        state = state + sum_over_blocks(
            partial(compute_weighted_update, broadcast_state, epoch), len(state)
        )
        broadcast_state.destroy()
        broadcast_state = sc.broadcast(state)
        losses.append(
            sum_over_blocks(partial(compute_validation_loss, broadcast_state), 1)[0]
        )
        epochs_since_best = len(losses) - 1 - np.argmin(losses)
        if epochs_since_best == 0:
            best_state = state
        elif epochs_since_best >= _EARLY_STOPPING_PATIENCE:
            break
    broadcast_state.destroy()
    return Learner(config, best_state).network


def _encode_examples(
    block: pa.Table, config: NetworkConfig, kept_back: bool
) -> tuple[list[np.ndarray], np.ndarray]:
    rows = block.filter(pc.equal(block["kept_back"], kept_back))
    chunks = (
        data[chunk_slice]
        for data in rows["data"].chunks
        for chunk_slice in text_chunk_slices(data, CHUNK_BYTES)
    )
    return [text for chunk in chunks for text in encode(chunk, config)], rows[
        "label"
    ].to_numpy()


def _sum_block_vectors(
    blocks: DataFrame,
    n_blocks: int,
    vector: Callable[[pa.Table], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``vector(block)`` over all blocks. Only the sum is collected, since each vector may be many megabytes."""

    def serialize_sparse(values: np.ndarray) -> bytes:
        nonzero_mask = values != 0
        return zlib.compress(
            np.packbits(nonzero_mask).tobytes()
            + values[nonzero_mask].astype(np.float32).tobytes(),
            1,
        )

    def deserialize_and_sum(payloads: Iterable[bytes]) -> np.ndarray:
        total = np.zeros(size, np.float32)
        for payload in map(zlib.decompress, payloads):
            nonzero_mask = np.unpackbits(
                np.frombuffer(payload, np.uint8), count=size
            ).view(bool)
            total[nonzero_mask] += np.frombuffer(payload[(size + 7) // 8 :], np.float32)
        return total

    def merge(payloads: list[bytes]) -> bytes:
        return serialize_sparse(deserialize_and_sum(payloads))

    merged = summarise_blocks(
        blocks,
        n_blocks,
        lambda block: serialize_sparse(vector(block)),
        merge,
        MERGE_FAN_IN,
        collected=1,
    )
    return deserialize_and_sum([merged])
