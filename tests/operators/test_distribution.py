"""Test exact quantiles, ranks, box plots and histograms against NumPy and hand-computed values."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from delaylens.operators import distribution
from tests.builders import table
from tests.comparing import assert_same_rows, index_by_key, records


@pytest.fixture(scope="module")
def groups():
    """Return value groups covering ties, a narrow range, widely varying magnitudes and a single value."""
    rng = random.Random(3)
    return {
        "tied": [rng.choice([-0.5, 0.0, -0.0, 0.1, 0.1, 7.0]) for _ in range(200)],
        "packed": [960 + rng.random() / 100 for _ in range(101)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 4) for _ in range(150)],
        "single": [4.2],
        None: [0.0, 6.0, 1.0, 2.0],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    values = [
        (name, value)
        for name, group_values in groups.items()
        for value in [*group_values, None]
    ]
    return table(
        spark, "name string, number double", [*values, ("only nulls", None)]
    ).repartition(5)


def test_quantiles_and_moments_match_numpy(rows, groups):
    percentiles = (0, 25, 50, 90, 100)
    summary_df = (
        distribution.value_counts(rows, "number", by=["name"])
        .groupBy("name")
        .agg(
            distribution.size().alias("size"),
            distribution.mean().alias("mean"),
            distribution.sum_squared_deviations().alias("squares"),
            distribution.share_pct(col("value") < 0).alias("negative"),
            *(
                distribution.quantile(percentile / 100).alias(f"p{percentile}")
                for percentile in percentiles
            ),
        )
    )
    expected = [
        {
            "name": name,
            "size": len(values),
            "mean": np.mean(values),
            "squares": np.var(values) * len(values),
            "negative": 100 * np.mean(np.less(values, 0)),
            **{
                f"p{percentile}": np.percentile(values, percentile)
                for percentile in percentiles
            },
        }
        for name, values in groups.items()
    ]
    assert_same_rows(summary_df, expected)


def test_ties_share_their_average_rank(rows, groups):
    counts_df = distribution.value_counts(rows, "number", by=["name"])
    ranks = index_by_key(
        counts_df.withColumn("rank", distribution.average_rank()), "name", "value"
    )
    assert {key: row["rank"] for key, row in ranks.items()} == {
        (name, value): sum(other < value for other in values)
        + (values.count(value) + 1) / 2
        for name, values in groups.items()
        for value in values
    }


def test_quantile_applies_frequency_weights(spark):
    weighted_df = table(
        spark,
        "number double, copies bigint",
        [(1.0, 3 * 10**12), (2.0, 10**12), (9.0, 4 * 10**12)],
    )
    median_df = distribution.value_counts(weighted_df, "number", weight="copies").agg(
        distribution.quantile(0.5)
    )
    assert median_df.first()[0] == 5.5


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    values = [-20.0, -4.0, 2.0, 3.0, 4.0, 5.0, 6.0, 11.0, 12.1]
    df = table(spark, "name string, number double", [("a", value) for value in values])
    (box,) = distribution.compute_box_statistics(df, "number", by=["name"]).collect()
    assert (box.q1, box.q2, box.q3) == (2.0, 4.0, 6.0)
    assert (box.whisker_low, box.whisker_high, box.outliers_low, box.outliers_high) == (
        -4.0,
        11.0,
        1,
        1,
    )


def histogram(spark, values, bins):
    df = table(spark, "number double", [(value,) for value in values])
    histogram_df = distribution.compute_histogram(
        df, col("number"), bins=bins, ticks_per_unit=1000
    )
    return [
        (row["bin_low"], row["bin_high"], row["observations"])
        for row in records(histogram_df.orderBy("bin"))
    ]


def test_histogram_bins_are_right_open_except_the_last(spark):
    bins = histogram(spark, [0.0, 0.3, 0.3, 0.5, None], bins=5)
    assert bins == [
        (0.0, 0.1, 1),
        (0.1, 0.2, 0),
        (0.2, 0.3, 0),
        (0.3, 0.4, 2),
        (0.4, 0.5, 1),
    ]


def test_histogram_pads_range_by_half_a_unit_for_constant_input(spark):
    assert histogram(spark, [2.0, 2.0], bins=2) == [(1.5, 2.0, 0), (2.0, 2.5, 2)]


def test_histogram_is_empty_for_all_null_input(spark):
    assert histogram(spark, [None], bins=4) == []


@pytest.mark.parametrize("q", [0.0, 0.5, 0.9, 1.0])
def test_pruned_and_full_value_counts_give_the_same_quantile(rows, q):
    def collect_quantiles(counts_df):
        return dict(counts_df.groupBy("name").agg(distribution.quantile(q)).collect())

    expected = collect_quantiles(distribution.value_counts(rows, "number", by=["name"]))
    assert (
        collect_quantiles(
            distribution.value_counts_near_quantile(rows, "number", q, by=["name"])
        )
        == expected
    )


def test_value_counts_near_quantile_prunes_high_cardinality_input(spark):
    errors_df = spark.range(1, 20_001).selectExpr("-ln(id / 20001) AS error")
    assert (
        distribution.value_counts_near_quantile(errors_df, "error", 0.9, by=[]).count()
        < 1000
    )
