"""Tests for the quality and toxicity classifiers: held-out accuracy and scoring of edge-case rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from delaylens.llm.convnet import ConvNet, NetworkConfig, encode
from delaylens.llm.documents import read_corpus_table
from delaylens.llm.jobs import score_quality, score_toxicity
from delaylens.llm.quality import drop_low_quality, fit_quality_model
from delaylens.llm.toxicity import (
    ToxicityModel,
    best_threshold,
    fit_toxicity_model,
    flag_toxic,
)
from delaylens.llm.training import sample_labelled_texts, platt_weights, sigmoid
from tests.llm.corpora import collect_multiset, documents, prose

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "x"),
    (3, "x"),
    (None, "\0 😀"),
    (4, "long " * 300_000),
]
TINY_NETWORK_SHAPE = NetworkConfig(buckets=64, dimensions=3, filters_per_width=2)


def labels(spark, rows):
    return spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in rows],
        "doc_id long, quality int, toxic int",
    )


@pytest.mark.parametrize(
    ("job", "label", "floor"),
    [(score_quality, "quality", 0.9), (score_toxicity, "toxic", 0.8)],
)
def test_held_out_labels_are_predicted_with_calibrated_scores(
    spark, sample, job, label, floor
):
    scores = (
        job(spark, sample)
        .join(read_corpus_table(spark, sample, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scores) == read_corpus_table(spark, sample, "documents").count()
    assert (
        scores["score"].between(0, 1).all()
        and (scores["predicted"] == (scores["score"] >= 0.5)).all()
    )
    held_out = scores[scores["held_out"]].dropna(subset=label)
    assert (held_out["predicted"] == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() >= floor
    assert abs(held_out["score"].mean() - held_out[label].mean()) < 0.06


def test_sampling_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    rows = [(i, "x" * (i + 1)) for i in range(60)] + [
        (7, "x" * 8),
        (70, None),
        (None, "y"),
        (71, "z"),
    ]
    labels_df = labels(
        spark, [(i, i % 2) for i in range(71)] + [(71, None), (None, 1), (7, 0)]
    )

    def draw_sample(max_rows, max_bytes, partitions=3):
        return sample_labelled_texts(
            documents(spark, rows, partitions),
            labels_df,
            "quality",
            max_rows,
            max_bytes,
        ).to_pydict()

    assert sorted(map(len, draw_sample(1000, 10**6)["data"])) == list(range(1, 61))
    assert len(draw_sample(10, 10**6)["data"]) == 10 and draw_sample(
        10, 10**6
    ) == draw_sample(10, 10**6, partitions=7)
    assert 150 < sum(map(len, draw_sample(1000, 200)["data"])) <= 200


def test_platt_scaling_recovers_known_weights():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=20_000)
    targets = (rng.random(20_000) < sigmoid(2 * logits - 1)).astype(int)
    assert platt_weights(logits, targets) == pytest.approx([2, -1], abs=0.1)


def test_quality_score_uses_full_text(spark):
    def make_junk_text(seed, n_words):
        return " | ".join(map(str, random.Random(seed).choices(range(999), k=n_words)))

    rows = [(i, (prose if i % 2 else make_junk_text)(i, 80)) for i in range(120)]
    model = fit_quality_model(
        documents(spark, rows), labels(spark, [(i, i % 2) for i in range(120)])
    )
    test_rows = [
        (1, prose(500, 80)),
        (2, make_junk_text(501, 80)),
        (3, prose(502, 999) + make_junk_text(503, 90_000)),
    ]
    test_rows += [(4, make_junk_text(504, 999) + prose(505, 90_000))]
    assert set(
        collect_multiset(drop_low_quality(documents(spark, test_rows), model), "doc_id")
    ) == {(1,), (4,)}


@pytest.mark.parametrize("known", [[], [(3, 1)], [(3, 1), (4, 0), (1, 0), (2, None)]])
def test_scores_edge_case_rows_with_few_or_no_labels(spark, known):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    quality_model = fit_quality_model(docs_df, labels(spark, known))
    toxicity_model = fit_toxicity_model(docs_df, labels(spark, known))
    scores = (
        flag_toxic(docs_df, toxicity_model)
        .select("score", "threshold", quality_model.score())
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for row in scores for value in row
    )
    if not known:
        assert collect_multiset(
            drop_low_quality(docs_df, quality_model)
        ) == collect_multiset(docs_df)
        assert flag_toxic(docs_df, toxicity_model).where("flagged").count() == 0


def test_empty_tables(spark):
    docs_df = documents(spark, [])
    labels_df = labels(spark, [(1, 1)])
    assert (
        drop_low_quality(docs_df, fit_quality_model(docs_df, labels_df)).collect() == []
    )
    assert flag_toxic(docs_df, fit_toxicity_model(docs_df, labels_df)).collect() == []


def test_detects_toxic_term_anywhere_in_long_text(spark):
    # The toxic term is a nonsense word invented for this test.
    def make_neutral_text(seed, n_words):
        return " ".join(random.Random(seed).choices(prose(0, 300).split(), k=n_words))

    toxic_labels = {doc_id: int(doc_id % 5 == 0) for doc_id in range(600)}
    rows = [
        (
            doc_id,
            f"{make_neutral_text(doc_id, 20)} {'Zorbag! ' * label}{make_neutral_text(-doc_id, 9)}",
            ["en", "de"][doc_id % 3 > 0],
        )
        for doc_id, label in toxic_labels.items()
    ]
    model = fit_toxicity_model(
        documents(spark, rows), labels(spark, toxic_labels.items())
    )
    assert set(model.thresholds) == {"en", "de"}
    long_text = make_neutral_text(999, 60_000)
    test_df = documents(
        spark,
        [
            (1, long_text, "en"),
            (2, f"{long_text} zorbag", None),
            (3, "ZORBAG", "xx"),
            (4, None, "de"),
        ],
    )
    assert set(
        collect_multiset(flag_toxic(test_df, model).where("flagged"), "doc_id")
    ) == {(2,), (3,)}


def test_language_affects_threshold_but_not_score(spark):
    assert (
        best_threshold(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0, 0, 1, 1])) == 0.25
    )
    assert best_threshold(np.array([0.1, 0.1, 0.7, 0.7]), np.array([0, 0, 1, 1])) == 0.5
    model = ToxicityModel(
        ConvNet(TINY_NETWORK_SHAPE, np.random.default_rng(0)), (0.0, 0.0), {"de": 0.7}
    )
    flagged_df = flag_toxic(
        documents(spark, [(1, "same", "de"), (2, "same", "en")]), model
    )
    assert set(
        collect_multiset(flagged_df, "doc_id", "score", "threshold", "flagged")
    ) == {(1, 0.5, 0.7, False), (2, 0.5, 0.5, True)}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = ConvNet(TINY_NETWORK_SHAPE, rng)
    network.embeddings = np.vstack((np.zeros((1, 3)), rng.normal(size=(63, 3))))
    for name in ("kernel", "bias", "output", "intercept"):
        setattr(network, name, getattr(network, name).astype(float))
    network.bias += 0.1
    encoded_texts = encode(
        pa.array(["one two three four", "five six", ""]), TINY_NETWORK_SHAPE
    )
    targets = np.array([1, 0, 1])
    dense_grads, embedding_indices, embedding_grads = network.gradients(
        encoded_texts, targets
    )
    dense_grads["embeddings"] = np.zeros_like(network.embeddings)
    np.add.at(dense_grads["embeddings"], embedding_indices, embedding_grads)

    def compute_loss():
        logits = network.logits(encoded_texts)
        return (np.logaddexp(0, logits) - targets * logits).mean()

    for name, gradient in dense_grads.items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape) * (gradient != 0)
        base_loss = compute_loss()
        getattr(network, name)[:] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_model_and_thresholds_are_fitted_on_all_labelled_texts(spark):
    # The toxic terms are invented for this test. Each has its own language and appears only late in hash order.
    doc_ids = [row.id for row in spark.range(10_400).orderBy(xxhash64("id")).collect()]
    words = prose(0, 300).split()
    toxic_terms = {"xx": "zorbag", "yy": "quuxwit"}
    rows, toxic_labels = [], {}
    for position, doc_id in enumerate(doc_ids):
        language = "en" if position < 10_000 else "xx" if position < 10_200 else "yy"
        toxic_labels[doc_id] = int(language in toxic_terms and position % 2)
        doc_words = (
            random.Random(doc_id).choices(words, k=8)
            + [toxic_terms.get(language)] * toxic_labels[doc_id]
        )
        rows.append((doc_id, " ".join(doc_words), language))

    def fit(partitions):
        return fit_toxicity_model(
            documents(spark, rows, partitions),
            labels(spark, toxic_labels.items()),
            block_rows=1200,
        )

    model = fit(3)
    assert set(model.thresholds) == set(toxic_terms)
    test_df = documents(
        spark,
        [
            (1, " ".join(words[:8]), "en"),
            (2, f"{words[0]} zorbag", "xx"),
            (3, "quuxwit", "yy"),
        ],
    )
    assert set(
        collect_multiset(flag_toxic(test_df, model).where("flagged"), "doc_id")
    ) == {(2,), (3,)}
    np.testing.assert_array_equal(fit(5).network.embeddings, model.network.embeddings)


def test_calibration_with_sample_weights_matches_repeated_examples():
    scores = np.array([0.1, 0.2, 0.3, 0.4, 0.9])
    targets = np.array([0, 1, 0, 1, 1])
    counts = np.array([4, 1, 9, 2, 3])
    for fit in (best_threshold, platt_weights):
        assert fit(scores, targets, counts) == pytest.approx(
            fit(scores.repeat(counts), targets.repeat(counts))
        )
