"""Toxicity classification using a small convolutional network over hashed words, with per-language thresholds."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    create_map,
    lit,
    tanh,
    xxhash64,
)

from delaylens.llm.arrays import text_chunk_slices
from delaylens.llm.convnet import ConvNet, NetworkConfig, encode
from delaylens.llm.convnet_training import CHUNK_BYTES, train
from delaylens.llm.documents import quoted_col, to_utf8_bytes
from delaylens.llm.training import (
    select_labelled_ids,
    platt_weights,
    sigmoid,
    partition_texts,
)
from delaylens.operators.ordering import magnitude_bucket, with_row_number
from delaylens.storage.scratch import materialize

BLOCK_ROWS = 10_000
BLOCK_BYTES = 16 * 2**20
THRESHOLD = 0.5

_CALIBRATION_MODULUS = 4
_MIN_EXAMPLES_PER_CLASS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A network with its Platt scaling slope and intercept, and a decision threshold per calibrated language."""

    network: ConvNet
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is toxic, based only on its words. Null is treated as empty."""
        slope, intercept = self.calibration
        return 0.5 + 0.5 * tanh(
            0.5
            * (slope * _predict_logit(self.network, to_utf8_bytes(column)) + intercept)
        )

    def threshold(self, language: Column) -> Column:
        """Return the language's inclusive decision threshold, or 0.5 for null and uncalibrated languages."""
        threshold = lit(THRESHOLD)
        if self.thresholds:
            threshold_map = create_map(
                *(lit(value) for entry in self.thresholds.items() for value in entry)
            )
            threshold = coalesce(threshold_map[language.cast("string")], threshold)
        return threshold


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    language: str = "lang",
    *,
    block_rows: int = BLOCK_ROWS,
    block_bytes: int = BLOCK_BYTES,
    config: NetworkConfig = NetworkConfig(),
    seed: int = 42,
) -> ToxicityModel:
    """Fit a toxicity model on all labelled documents, where label 1 means toxic.

    Each task is limited to roughly ``block_rows`` rows and ``block_bytes`` bytes. A quarter of each class
    is held out for early stopping, score calibration and choosing the threshold that maximises F1 for each
    language. If either class has fewer than five examples, the model always predicts the smoothed
    prior of the toxic class, which is 1/3 when there are no labels.
    """
    ids = with_row_number(
        select_labelled_ids(docs, labels, label),
        "place",
        ["label", xxhash64("doc_id"), "doc_id"],
    )
    ids = ids.withColumn("kept_back", col("place") % _CALIBRATION_MODULUS == 1)
    n_texts, n_toxic, n_train, n_train_toxic, total_bytes = ids.selectExpr(
        "count(*)",
        "count_if(label = 1)",
        "count_if(!kept_back)",
        "count_if(!kept_back AND label = 1)",
        "sum(size)",
    ).first()
    if min(n_toxic, n_texts - n_toxic) < _MIN_EXAMPLES_PER_CLASS:
        prior_logit = float(np.log((n_toxic + 1) / (n_texts - n_toxic + 2)))
        return ToxicityModel(
            ConvNet(config, np.random.default_rng(seed)), (0.0, prior_logit), {}
        )

    # Round-robin assignment stratifies the blocks by class and by train/holdout split.
    n_blocks = math.ceil(max(n_texts / block_rows, total_bytes / block_bytes))
    assignments = ids.selectExpr(
        "doc_id",
        "label",
        "kept_back",
        f"int(place DIV {_CALIBRATION_MODULUS} % {n_blocks}) AS block",
    )
    blocks = materialize(partition_texts(docs, assignments, n_blocks, language))
    network = train(blocks, n_blocks, n_train, n_train_toxic, config, seed)
    return ToxicityModel(
        network, *_fit_calibration(network, blocks.filter("kept_back"))
    )


def flag_toxic(
    docs: DataFrame, model: ToxicityModel, language: str = "lang"
) -> DataFrame:
    """Add ``score``, per-language ``threshold`` and ``flagged`` columns, replacing any with the same names.

    Rows are scored independently, in bounded chunks regardless of text length, without a shuffle.
    """
    scored = docs.withColumns(
        {"score": model.score(), "threshold": model.threshold(quoted_col(language))}
    )
    return scored.withColumn("flagged", col("score") >= col("threshold"))


def best_threshold(
    scores: np.ndarray, toxic: np.ndarray, counts: np.ndarray | None = None
) -> float:
    """Return the threshold that maximises F1, breaking ties in favour of the one closest to 0.5.

    Candidates are 0.5 and the midpoints of adjacent distinct scores. ``counts`` gives optional frequency weights.
    """
    counts = np.ones(len(scores)) if counts is None else counts
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    candidates = np.append((unique_scores[1:] + unique_scores[:-1]) / 2, THRESHOLD)
    predicted_positives, true_positives = (
        np.cumsum(np.bincount(inverse, weights, len(unique_scores) + 1)[::-1])[::-1][
            np.searchsorted(unique_scores, candidates)
        ]
        for weights in (counts, counts * toxic)
    )
    f1 = 2 * true_positives / (predicted_positives + counts @ toxic)
    return float(candidates[np.lexsort((np.abs(candidates - THRESHOLD), -f1))[0]])


def _predict_logit(network: ConvNet, data: Column) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = (
            encode(texts[chunk], network.shape)
            for chunk in text_chunk_slices(texts, CHUNK_BYTES)
        )
        return pa.array(np.concatenate([network.logits(batch) for batch in batches]))

    return toxicity(data)


def _fit_calibration(
    network: ConvNet, holdout: DataFrame
) -> tuple[tuple[float, float], dict[str, float]]:
    """Fit Platt scaling and thresholds on the full holdout set, averaging logits within buckets 0.07% wide."""
    predictions = materialize(
        holdout.select(
            "language", "label", _predict_logit(network, col("data")).alias("logit")
        )
    )

    def build_histogram(*group_cols: str) -> DataFrame:
        buckets = predictions.groupBy(
            *group_cols, "label", magnitude_bucket(col("logit")).alias("step")
        )
        return buckets.agg(avg("logit").alias("logit"), count("*").alias("count"))

    def to_sorted_arrays(table: pa.Table) -> list[np.ndarray]:
        ordered = table.sort_by([("step", "ascending"), ("label", "ascending")])
        return [ordered[name].to_numpy() for name in ("logit", "label", "count")]

    slope, intercept = platt_weights(
        *to_sorted_arrays(build_histogram().toArrow())
    ).tolist()

    def select_threshold(histogram: pa.Table) -> pa.Table:
        logits, toxic, counts = to_sorted_arrays(histogram)
        has_both_classes = (
            np.bincount(toxic, counts, 2).min() >= _MIN_EXAMPLES_PER_CLASS
        )
        threshold = (
            best_threshold(sigmoid(slope * logits + intercept), toxic, counts)
            if has_both_classes
            else None
        )
        return pa.table(
            {
                "language": histogram["language"][:1],
                "threshold": pa.array([threshold], pa.float64()),
            }
        )

    by_language = (
        build_histogram("language").dropna(subset="language").groupBy("language")
    )
    thresholds = (
        by_language.applyInArrow(select_threshold, "language string, threshold double")
        .dropna()
        .collect()
    )
    return (slope, intercept), dict(sorted(thresholds))
