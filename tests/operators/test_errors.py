"""Test regression metrics and the paired block bootstrap against NumPy."""

import numpy as np
import pytest

from delaylens.operators.errors import (
    paired_bootstrap,
    sum_paired_errors,
    compute_regression_metrics,
)
from tests import textbook
from tests.builders import table
from tests.comparing import assert_same_rows, index_by_key

PREDICTIONS_SCHEMA = "day int, actual double, pred_a double, pred_b double"


def run_paired_bootstrap(df):
    error_sums_df = sum_paired_errors(df, "actual", [("a", "b")], block="day")
    return index_by_key(paired_bootstrap(error_sums_df, block="day", seed=42), "metric")


def test_metrics_per_group_and_model(spark):
    groups = {
        1: [(1.0, 2.0, 0.0), (4.0, 2.5, 9.0), (-2.0, 0.0, -2.0)],
        2: [(3.0, 1.0, 3.0)] * 2,
        3: [(1.0, 1.0, 2.0)],
    }
    df = table(
        spark,
        PREDICTIONS_SCHEMA,
        [(day, *row) for day, rows in groups.items() for row in rows],
    )
    expected = []
    for day, rows in groups.items():
        actual, *predictions = zip(*rows)
        for model, predicted in zip("ab", predictions):
            metrics = textbook.regression_metrics(actual, predicted)
            expected.append(
                {"day": day, "model": model, "observations": len(rows), **metrics}
            )
    assert_same_rows(
        compute_regression_metrics(df, "actual", ["a", "b"], by=["day"]), expected
    )


def test_confidence_intervals_match_numpy_block_bootstrap(spark):
    rng = np.random.default_rng(1)
    blocks = [
        rng.normal([0, day / 4, 1], 1 + day / 5, size=(3 + 4 * day, 3))
        for day in range(9)
    ]
    df = table(
        spark,
        PREDICTIONS_SCHEMA,
        [(day, *row) for day, block in enumerate(blocks) for row in block.tolist()],
    )
    result = run_paired_bootstrap(df)
    resample_indices = rng.integers(len(blocks), size=(100_000, len(blocks)))
    block_sizes = np.array([len(block) for block in blocks])
    for metric, power in {"mae": 1, "rmse": 2}.items():
        error_sums = np.array(
            [
                (abs(block[:, 1:] - block[:, :1]) ** power).sum(axis=0)
                for block in blocks
            ]
        )
        scores_a, scores_b = (
            error_sums[resample_indices].sum(axis=1).T
            / block_sizes[resample_indices].sum(axis=1)
        ) ** (1 / power)
        point_estimates = (error_sums.sum(axis=0) / block_sizes.sum()) ** (1 / power)
        assert result[metric]["difference"] == pytest.approx(
            point_estimates[0] - point_estimates[1]
        )
        assert 0.01 < np.mean(scores_a - scores_b < result[metric]["ci_low"]) < 0.04
        assert 0.96 < np.mean(scores_a - scores_b < result[metric]["ci_high"]) < 0.99
    assert_same_rows(run_paired_bootstrap(df.repartition(7)).values(), result.values())


@pytest.mark.parametrize(("days", "bound"), [(5, -2.0), (4, None)])
def test_confidence_interval_requires_at_least_five_days(spark, days, bound):
    result = run_paired_bootstrap(
        table(spark, PREDICTIONS_SCHEMA, [(day, 0.0, 1.0, 3.0) for day in range(days)])
    )
    for row in result.values():
        assert (row["difference"], row["ci_low"], row["ci_high"], row["blocks"]) == (
            -2.0,
            bound,
            bound,
            days,
        )
