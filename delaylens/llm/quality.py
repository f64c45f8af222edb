"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good, the other on text labelled bad. The difference in
compressed size, normalised by text length, is calibrated into a probability.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from delaylens.llm.arrays import text_chunk_slices
from delaylens.llm.documents import to_utf8_bytes
from delaylens.llm.training import sample_labelled_texts, platt_weights, sigmoid

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 24 * 2**20
DICTIONARY_BYTES = 2**17
THRESHOLD = 0.5

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_SEGMENT_BYTES = 1024
_SHORT_TEXT_BYTES = 200
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for the good and bad classes, and the Platt scaling weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is good. Null is treated as empty (zero size difference)."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            chunks = text_chunk_slices(texts, _CHUNK_BYTES)
            features = np.concatenate(
                [
                    _compute_compression_features(
                        self.good, self.bad, texts[chunk].to_pylist()
                    )
                    for chunk in chunks
                ]
            )
            return pa.array(sigmoid(features @ self.weights[:-1] + self.weights[-1]))

        return quality(to_utf8_bytes(column))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Fit on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text; label 1 is good.

    A dictionary overfits its training texts, so calibration uses out-of-fold features.
    If the sample does not contain both classes, the model predicts a constant:
    the smoothed fraction of good labels, which is 0.5 if there are no labels.
    """
    sample = sample_labelled_texts(docs, labels, label_col, max_rows, max_bytes)
    return _fit(
        sample["data"].to_pylist(), sample["label"].to_numpy(), dictionary_bytes
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged. Rows are scored independently, without a shuffle."""
    return docs.filter(model.score() >= threshold)


def _fit(
    texts: Sequence[bytes], labels: np.ndarray, dictionary_bytes: int
) -> QualityModel:
    if len(set(labels)) < 2:
        return QualityModel(
            b"",
            b"",
            (0.0, 0.0, float(np.log((labels.sum() + 1) / ((labels == 0).sum() + 1)))),
        )
    cleaned_texts = _remove_boilerplate(texts)

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        good_texts, bad_texts = (
            list(compress(cleaned_texts, train_mask & (labels == label)))
            for label in (1, 0)
        )
        size = min(
            dictionary_bytes, sum(map(len, good_texts)), sum(map(len, bad_texts))
        )
        return _train_dictionary(good_texts, size), _train_dictionary(bad_texts, size)

    fold_ids = np.empty(len(texts), int)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(texts)) % _NUM_FOLDS
    features = np.empty((len(texts), 2))
    for holdout_mask in (fold_ids == fold for fold in range(_NUM_FOLDS)):
        features[holdout_mask] = _compute_compression_features(
            *train_dictionaries(~holdout_mask), list(compress(texts, holdout_mask))
        )
    return QualityModel(
        *train_dictionaries(fold_ids >= 0),
        tuple(platt_weights(features, labels).tolist()),
    )


def _remove_boilerplate(texts: Sequence[bytes]) -> list[bytes]:
    """Remove lines shared by multiple texts: they carry no quality signal but would dominate a dictionary."""
    doc_freq = Counter(
        hash(line) for text in set(texts) for line in set(text.split(b"\n"))
    )
    return [
        b"\n".join(line for line in text.split(b"\n") if doc_freq[hash(line)] == 1)
        or text
        for text in texts
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary of ``size`` bytes (same for both classes), falling back to raw text if there is too little."""
    segments = [segment for text in texts for segment in _split_into_segments(text)]
    try:
        return zstandard.train_dictionary(
            size, segments, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(segments)[:size]


def _split_into_segments(text: bytes) -> Iterator[bytes]:
    """Split text into equal segments. Compressed whole, a long text would match itself rather than the dictionary."""
    n_segments = max(1, round(len(text) / _SEGMENT_BYTES))
    return (
        text[len(text) * i // n_segments : len(text) * (i + 1) // n_segments]
        for i in range(n_segments)
    )


def _compute_compression_features(
    good_dict: bytes, bad_dict: bytes, texts: Sequence[bytes]
) -> np.ndarray:
    """Return two features per text: the normalised compressed size difference and a length-based confidence."""
    sizes = []
    for dictionary in (good_dict, bad_dict):
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        sizes.append(
            np.array(
                [
                    sum(map(len, map(compressor.compress, _split_into_segments(text))))
                    for text in texts
                ]
            )
        )
    lengths = np.array([len(text) for text in texts])
    return np.column_stack((sizes[1] - sizes[0], lengths)) / (
        lengths[:, None] + _SHORT_TEXT_BYTES
    )
