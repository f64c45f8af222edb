"""A convolutional text classifier (Kim, 2014) in NumPy: hashed embeddings, filters, max pooling, one output."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from delaylens.llm.arrays import lengths_to_offsets, chunk_slices
from delaylens.llm.training import sigmoid
from delaylens.llm.words import TokenizedBatch

_CHUNK_WORDS = 2**13
_BATCH_SIZE = 32
_MIN_STEPS_PER_EPOCH = 100
_ADAM_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.1
_DENSE_PARAMS = ("kernel", "bias", "output", "intercept")


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture hyperparameters. Model size is independent of the corpus: 8 MB by default."""

    buckets: int = 2**19
    dimensions: int = 4
    stem_bytes: tuple[int, ...] = (4, 6)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8


def encode(texts: pa.Array, config: NetworkConfig) -> list[np.ndarray]:
    """Encode each text as embedding indices per word: one for the full word and one for each stem length.

    Inflected forms thus share parameters, while unrelated words rarely collide on every index.
    Index 0 is the zero vector. It pads both ends, so every filter tap is applied to every word.
    """
    words = TokenizedBatch(texts)
    hashes = np.column_stack(
        [
            words.hashes(length).astype(np.uint32)
            for length in (None, *config.stem_bytes)
        ]
    )
    indices = 1 + hashes % np.uint32(config.buckets - 1)
    padding = np.zeros((max(config.widths), indices.shape[1]), np.uint32)
    return [
        np.concatenate((padding, text, padding))
        for text in np.split(indices, words.offsets[1:-1])
    ]


class ConvNet:
    """A text CNN whose filters share one kernel matrix, with taps beyond each filter's width masked to zero."""

    def __init__(self, config: NetworkConfig, rng: np.random.Generator):
        self.shape, self.span = config, max(config.widths)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.taps = np.repeat(
            np.arange(self.span) < widths[:, None], config.dimensions, axis=1
        )
        self.embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        self.kernel = (
            rng.normal(size=self.taps.shape) * self.taps / np.sqrt(widths[:, None])
        ).astype(np.float32)
        self.bias = np.zeros(len(widths), np.float32)
        self.output = rng.normal(0, 0.1, len(widths)).astype(np.float32)
        self.intercept = np.zeros(1, np.float32)

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return each encoded text's logit. Long texts are pooled over overlapping segments, with identical results."""
        starts = [range(0, len(text) - self.span + 1, _CHUNK_WORDS) for text in texts]
        segments = [
            text[start : start + _CHUNK_WORDS + self.span - 1]
            for text, text_starts in zip(texts, starts)
            for start in text_starts
        ]
        lengths = np.array([len(segment) for segment in segments])
        pooled = []
        for chunk in chunk_slices(lengths, _CHUNK_WORDS):
            offsets = lengths_to_offsets(lengths[chunk])
            pool_boundaries = np.column_stack(
                (offsets[:-1], offsets[1:] - self.span + 1)
            ).ravel()[:-1]
            feature_maps = (
                self.kernel @ self._windows(np.concatenate(segments[chunk])).T
            )
            pooled.append(
                np.maximum.reduceat(feature_maps, pool_boundaries, axis=1)[:, ::2].T
            )
        pooled = np.maximum.reduceat(
            np.concatenate(pooled),
            lengths_to_offsets([len(text_starts) for text_starts in starts])[:-1],
        )
        return (
            np.maximum(pooled + self.bias, 0).astype(float) @ self.output
            + self.intercept
        )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        """Backpropagate the mean log loss and return dense gradients by name, embedding indices and their gradients.

        For each filter and text, the gradient flows only through the window selected by max pooling.
        """
        indices = np.concatenate(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        windows = self._windows(indices)
        feature_maps = self.kernel @ windows.T
        stops = offsets[1:] - self.span + 1
        max_idx = np.array(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in zip(offsets, stops)
            ]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_idx] + self.bias, 0
        )

        logit_grads = (sigmoid(pooled @ self.output + self.intercept) - labels) / len(
            labels
        )
        conv_grads = logit_grads[:, None] * self.output * (pooled > 0)
        dense_grads = {
            "kernel": np.einsum("tf,tfw->fw", conv_grads, windows[max_idx]) * self.taps,
            "bias": conv_grads.sum(axis=0),
            "output": logit_grads @ pooled,
            "intercept": logit_grads.sum(keepdims=True),
        }
        word_grads = (conv_grads[:, :, None] * self.kernel).reshape(
            -1, self.shape.dimensions
        )
        embedding_idx = indices[max_idx[:, :, None] + np.arange(self.span)].ravel()
        return (
            dense_grads,
            embedding_idx[embedding_idx > 0],
            np.repeat(word_grads, indices.shape[1], axis=0)[embedding_idx > 0],
        )

    def _windows(self, indices: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(column, axis=0) for column in indices.T)
        embedding_dim = self.shape.dimensions
        return np.ascontiguousarray(
            sliding_window_view(vectors.ravel(), self.span * embedding_dim)[
                ::embedding_dim
            ]
        )


class Learner:
    """A network and its optimiser state, stored in the flat array ``values`` so that learners can be averaged.

    Dense parameters use Adam. Embeddings use plain SGD, so a rare word's embedding changes
    little and cannot memorise the labels of the few texts that contain it.
    """

    def __init__(self, config: NetworkConfig, values: np.ndarray):
        self.values = values
        self.network = ConvNet(config, np.random.default_rng(0))
        self._moments = {}
        self._steps, embeddings, remaining = np.split(
            values, [1, 1 + self.network.embeddings.size]
        )
        self.network.embeddings = embeddings.reshape(self.network.embeddings.shape)
        for name in _DENSE_PARAMS:
            template = getattr(self.network, name)
            param_state, remaining = np.split(remaining, [3 * template.size])
            parameter, *self._moments[name] = param_state.reshape(3, *template.shape)
            setattr(self.network, name, parameter)

    @classmethod
    def untrained(
        cls,
        config: NetworkConfig,
        target_encoding: np.ndarray,
        positive_rate: float,
        seed: int,
    ) -> "Learner":
        """Initialise a random network, using ``target_encoding`` for label 1 as the first embedding dimension.

        This steers max pooling, and therefore the gradient, towards informative words.
        """
        rng = np.random.default_rng(seed)
        network = ConvNet(config, rng)
        network.embeddings[1:] = rng.normal(0, 0.01, network.embeddings[1:].shape)
        network.embeddings[1:, 0] = target_encoding[1:]
        network.intercept[:] = np.log(positive_rate / (1 - positive_rate))
        dense_state = (
            np.outer([1, 0, 0], getattr(network, name)).ravel()
            for name in _DENSE_PARAMS
        )
        return cls(
            config,
            np.concatenate(
                ([0], network.embeddings.ravel(), *dense_state), dtype=np.float32
            ),
        )

    def learn(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train one epoch on shuffled mini-batches, repeating small datasets to reach the minimum step count."""
        n_repeats = math.ceil(_MIN_STEPS_PER_EPOCH * _BATCH_SIZE / len(texts))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(n_repeats)])
        for batch in np.array_split(order, len(order) // _BATCH_SIZE):
            dense_grads, embedding_idx, embedding_grads = self.network.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            np.subtract.at(
                self.network.embeddings,
                embedding_idx,
                (_EMBEDDING_LEARNING_RATE * embedding_grads).astype(np.float32),
            )
            self._steps += 1
            step = float(self._steps[0])
            for name, grad in dense_grads.items():
                exp_avg, exp_avg_sq = self._moments[name]
                exp_avg[:], exp_avg_sq[:] = (
                    0.9 * exp_avg + 0.1 * grad,
                    0.999 * exp_avg_sq + 0.001 * grad**2,
                )
                direction = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
                )
                getattr(self.network, name)[:] -= _ADAM_LEARNING_RATE * direction
