"""Tests for the physical plan properties that let the jobs scale to very large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from delaylens.jobs import collection, exploration, integration
from delaylens.operators.ordering import magnitude_bucket
from tests.comparing import records

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        collection.collection_run_summary,
        collection.load_snapshot_files,
        exploration.delay_box_by_mode,
        exploration.delay_histogram,
        exploration.weather_variable_summary,
        integration.events_asof_context,
        integration.latest_weather_any_age,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_sample, plan, job):
    assert not re.findall(
        r"Cartesian|NestedLoop|EvalPython|InPandas|InArrow",
        plan(job(spark, small_sample)),
    )


def test_selection_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, small_sample, plan
):
    plan_text = plan(integration.select_departure_observations(spark, small_sample))
    assert re.search(r"PushedFilters:.*IsNotNull\(estimated_departure\)", plan_text)
    assert re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan_text, re.M) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]


@pytest.mark.parametrize(
    "job",
    [
        exploration.delay_box_by_mode,
        exploration.weather_variable_summary,
        integration.latest_weather_any_age,
    ],
)
def test_branching_plans_scan_departures_once(spark, small_sample, plan, job):
    result_df = job(spark, small_sample)
    result_df.collect()
    executed_plan = plan(result_df, "simple").partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*journey_ref", executed_plan)) == 1


def test_scans_prune_unused_columns(spark, small_sample, plan):
    plan_text = plan(exploration.approx_distinct_journeys(spark, small_sample))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", schema) == [
        "city",
        "station_id",
        "operating_day",
        "journey_ref",
    ]


def test_reports_on_leading_columns_prune_long_text_columns(spark, small_sample, plan):
    for job in (
        integration.selection_funnel,
        integration.latest_weather_any_age,
        exploration.sample_coverage,
    ):
        assert "destination" not in plan(job(spark, small_sample))


def test_each_response_is_parsed_once(spark, small_sample, plan):
    assert (
        plan(collection.collection_run_summary(spark, small_sample)).count("from_xml(")
        == 1
    )


def test_magnitude_bucket_distributes_large_group_across_buckets(spark):
    bucket_counts_df = (
        spark.range(-50_000, 250_000)
        .groupBy(magnitude_bucket(col("id") / 1000))
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 300
