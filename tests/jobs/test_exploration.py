"""Tests for the exploration jobs: stored outputs, empty input handling and approximation accuracy."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from delaylens.jobs import exploration
from delaylens.jobs.duckdb_sql import load_standalone_sql
from delaylens.plans.exploration import approximate_delay_quantiles
from delaylens.schemas import DELAY, JOURNEY_KEY
from delaylens.storage.results import ResultStore
from tests.builders import departure, history, read_rows, write_tables
from tests.comparing import assert_same_rows, query_duckdb, index_by_key, records


@pytest.fixture
def no_observations(tmp_path):
    return write_tables(
        tmp_path, **history(1, 1, 1) | {"departure_snapshots": [departure(None)]}
    )


def test_hourly_means_are_also_stored_pivoted_by_mode(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, **history(days=1, runs_per_day=4, rows_per_run=3))
    summary = index_by_key(
        exploration.hour_mode_summary(spark, data_dir, out_dir),
        "hour",
        "transport_mode",
    )
    hours, modes = map(set, zip(*summary))
    expected = [
        {
            "hour": hour,
            **{
                mode: summary.get((hour, mode), {}).get("avg_predicted_delay_min")
                for mode in modes
            },
        }
        for hour in hours
    ]
    assert len(summary) < len(hours) * len(modes)
    assert_same_rows(
        ResultStore(spark, out_dir).read("hour_mode_summary", "hour_mode_summary_wide"),
        expected,
    )


def test_map_includes_only_cities_with_one_valid_coordinate_pair(
    spark, tmp_path, out_dir
):
    coordinates = [
        ("Aldon", " 47.5 ", "8"),
        ("Brisk", "47", "8"),
        ("Brisk", "47", "8"),
        ("Côte", "46,2", "6"),
    ]
    data_dir = write_tables(
        tmp_path,
        departure_snapshots=[
            departure(city, city=city) for city in ("Aldon", "Brisk", "Côte", "aldon")
        ],
        hub_coordinates=[
            dict(zip(("city", "latitude", "longitude"), row)) for row in coordinates
        ],
    )
    assert exploration.map_city_delays(spark, data_dir, out_dir).count() == 4
    release = ResultStore(spark, out_dir).current(exploration.MAP_JOB)
    assert [
        tuple(row) for row in release.read("map").select("city", "latitude").collect()
    ] == [("Aldon", 47.5)]
    assert dict(release.read("unlocated_cities").collect()) == {
        "Brisk": "repeated coordinates",
        "Côte": "unreadable coordinates",
        "aldon": "missing coordinates",
    }


def assert_close_in_rank(estimates, delays):
    assert estimates["observations"] == len(delays)
    for q, name in {0.5: "median_delay_min", 0.9: "p90_delay_min"}.items():
        min_rank = math.floor((q - 0.001) * len(delays))
        max_rank = math.ceil((q + 0.001) * len(delays)) + 1
        assert (
            delays[max(min_rank, 1) - 1]
            <= estimates[name]
            <= delays[min(max_rank, len(delays)) - 1]
        )


def test_approximate_quantiles_are_within_rank_tolerance(spark, odd_sample):
    delays_by_group = defaultdict(list)
    for row in query_duckdb(
        load_standalone_sql("select_departure_observations"), odd_sample
    ):
        if row["transport_mode"] is not None:
            delays_by_group[row["city"], row["transport_mode"]].append(row[DELAY])
    estimates = index_by_key(
        exploration.approx_delay_quantiles(spark, odd_sample), "city", "transport_mode"
    )
    assert set(estimates) == set(delays_by_group)
    for key, delays in delays_by_group.items():
        assert_close_in_rank(estimates[key], sorted(delays))


def test_approximate_quantiles_stay_within_tolerance_after_sketch_compression(spark):
    n_rows = 300_000
    group_columns = (lit("one").alias(name) for name in ("city", "transport_mode"))
    df = spark.range(n_rows).select(
        *group_columns, (col("id") * 7919 % n_rows).cast("double").alias(DELAY)
    )
    assert_close_in_rank(*records(approximate_delay_quantiles(df)), range(n_rows))


def test_approximate_journey_counts_are_within_tolerance_and_ignore_duplicates(
    spark, odd_sample
):
    keys_by_scope = defaultdict(list)
    for row in read_rows(odd_sample, "departure_snapshots"):
        key = tuple(row[name] for name in JOURNEY_KEY)
        for scope in [("all", "*"), ("city", row["city"])]:
            if None not in (*key, *scope):
                keys_by_scope[scope].append(key)
    estimates = index_by_key(
        exploration.approx_distinct_journeys(spark, odd_sample), "scope", "city"
    )
    assert {
        scope: (row["raw_rows"], row["journey_stops"])
        for scope, row in estimates.items()
    } == {
        scope: (len(keys), pytest.approx(len(set(keys)), rel=0.03, abs=1))
        for scope, keys in keys_by_scope.items()
    }


def test_overall_journey_count_is_zero_without_journeys(spark, no_observations):
    rows = exploration.approx_distinct_journeys(spark, no_observations).collect()
    assert [tuple(row) for row in rows] == [("all", "*", 0, 0)]
