"""Shared classifier utilities for selecting, partitioning and sampling labelled texts, and for score calibration."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from delaylens.llm.documents import select_ids_and_bytes, quoted_col, to_utf8_bytes
from delaylens.operators.lookup import broadcast_if_small
from delaylens.operators.small import create_local_dataframe
from delaylens.schemas import require_columns

_NEWTON_STEPS = 100
_RIDGE_PENALTY = 1e-6


def select_labelled_ids(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Return the ``doc_id``, ``label`` and ``size`` in bytes of every document usable for training.

    Labels other than 0 and 1, null ids and empty texts are excluded. Ids are deduplicated, with conflicting
    labels resolved to 1. Duplicate texts keep only the smallest id, to prevent leakage between the
    training and calibration sets.
    """
    valid_labels = require_columns(labels, ("doc_id", label), "labels").filter(
        quoted_col(label).cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(quoted_col(label).cast("int")).alias("label")
    )
    content_key = struct(
        octet_length("data").alias("size"), xxhash64("data").alias("hash")
    )
    doc_hashes = (
        select_ids_and_bytes(docs)
        .groupBy("doc_id")
        .agg(F.max(content_key).alias("content"))
        .filter("content.size > 0")
    )
    deduplicated = (
        doc_hashes.join(valid_labels, "doc_id")
        .groupBy("content")
        .agg(F.min(struct("doc_id", "label")).alias("first"))
    )
    return deduplicated.select("first.*", "content.size")


def partition_texts(
    docs: DataFrame, ids: DataFrame, n_blocks: int, language: str
) -> DataFrame:
    """Join each row of ``ids`` to its full text (``data``) and ``language``, and partition by ``block``."""
    fields = struct(
        to_utf8_bytes().alias("data"),
        quoted_col(language).cast("string").alias("language"),
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), fields.alias("fields")
    )
    partitioned = texts.join(broadcast_if_small(ids), "doc_id").repartitionById(
        n_blocks, "block"
    )
    deduplicated = partitioned.groupBy(*ids.columns).agg(
        F.max("fields").alias("fields")
    )
    return deduplicated.sortWithinPartitions("doc_id").select(*ids.columns, "fields.*")


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    extra_cols: Sequence[str] = (),
) -> pa.Table:
    """Sample full texts (``data``) with their ``label`` and ``extra_cols``, up to ``max_rows`` and ``max_bytes``.

    Ids from :func:`select_labelled_ids` are taken in hash order, so the sample is independent of
    partitioning and row order. Documents that exceed the remaining byte budget are skipped.
    """
    sampled_rows, remaining_bytes = [], max_bytes
    for row in (
        select_labelled_ids(docs, labels, label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .take(max_rows)
    ):
        if row["size"] <= remaining_bytes:
            remaining_bytes -= row["size"]
            sampled_rows.append(
                {
                    "doc_id": row["doc_id"],
                    "label": row["label"],
                    "draw": len(sampled_rows),
                }
            )
    sampled_ids = create_local_dataframe(
        docs.sparkSession,
        sampled_rows,
        {"doc_id": "long", "label": "int", "draw": "int"},
    )
    fields = struct(
        to_utf8_bytes().alias("data"),
        *(quoted_col(name).cast("string").alias(name) for name in extra_cols)
    )
    texts = docs.select("doc_id", fields.alias("fields")).join(
        broadcast(sampled_ids), "doc_id"
    )
    deduplicated = texts.groupBy("draw", "label").agg(F.max("fields").alias("fields"))
    return deduplicated.select("draw", "label", "fields.*").toArrow().sort_by("draw")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def platt_weights(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Fit a logistic regression and return one weight per column of ``features``, followed by the intercept.

    Targets are smoothed as in Platt (1999), so the weights stay finite for separable classes.
    ``counts`` gives an optional frequency weight for each row.
    """
    counts = np.ones(len(labels), int) if counts is None else counts
    positives = counts @ labels
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (counts.sum() - positives + 2),
    )
    design = np.column_stack((features, np.ones(len(labels))))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            counts * (np.logaddexp(0, logits) - targets * logits)
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (
            design.T * (counts * probs * (1 - probs))
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (counts * (probs - targets)) + _RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
