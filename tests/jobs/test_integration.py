"""Tests for the integration job: observation and reading selection, input validation and stored outputs."""

import pyarrow.parquet as pq
import pytest

from delaylens.jobs import integration
from delaylens.plans.dataset import join_weather
from delaylens.plans.observations import select_observations
from delaylens.plans.readings import best_readings, extract_snapshot_readings
from delaylens.schemas import ANALYSIS_DATASET_SCHEMA, DELAY, InputError
from delaylens.storage.results import ResultStore
from tests import odd_rows
from tests.builders import at, departure, history, input_table, write_tables
from tests.comparing import index_by_key


@pytest.fixture(scope="module")
def journeys(spark):
    observations_df = select_observations(
        input_table(spark, "departure_snapshots", odd_rows.DEPARTURES)
    )
    readings_df = best_readings(
        extract_snapshot_readings(
            input_table(spark, "weather_snapshots", odd_rows.READINGS)
        )
    )
    return index_by_key(join_weather(observations_df, readings_df), "journey_ref")


def test_lead_time_window_bounds_are_inclusive(journeys):
    assert {"shortest lead", "longest lead"} <= set(journeys)
    assert not {
        "too late",
        "too early",
        "no estimate",
        "without city",
        "without operating_day",
    } & set(journeys)


def test_ties_break_by_latest_then_smallest_row(journeys):
    assert journeys["equally near"][DELAY] == 2.0
    assert (
        journeys["split service"]["destination"],
        journeys["split service"]["cancelled"],
    ) == ("Ａ", True)


def test_negative_delays_are_preserved_and_five_minute_threshold_is_inclusive(journeys):
    assert journeys["awkward text"][DELAY] == -12.3
    assert journeys["copied"]["is_predicted_delayed_5min"]


def test_weather_join_uses_most_complete_version_of_latest_fresh_reading(journeys):
    def get_weather(journey_ref):
        row = journeys[journey_ref]
        return (
            row["weather_station_abbr"],
            row["reference_timestamp"],
            row["temperature_c"],
        )

    assert get_weather("fresh weather") == ("ALD", at("09:50"), 12.5)
    assert (
        get_weather("stale weather") == get_weather("two cities") == (None, None, None)
    )
    assert get_weather("weather at once") == ("ALE", at("12:00"), None)
    assert get_weather("weather of the day before") == ("ALD", at("23:50"), None)


def test_rebuild_replaces_dataset_and_report(spark, tmp_path, out_dir):
    for n_rows in (3, 2):
        tables = history(1, 1, 1) | {
            "departure_snapshots": [departure(f"J{i}") for i in range(n_rows)]
        }
        integration.build_analysis_dataset(
            spark, write_tables(tmp_path / str(n_rows), **tables), out_dir
        )
    store = ResultStore(spark, out_dir)
    assert integration.read_stored_dataset(store).dtypes == list(
        ANALYSIS_DATASET_SCHEMA.items()
    )
    assert integration.read_stored_dataset(store).count() == 2
    assert store.read(integration.JOB, "integration_report").first().joined_rows == 2


@pytest.mark.parametrize(
    ("emptied", "kind"),
    [("departure_snapshots", "departures"), ("weather_snapshots", "weather")],
)
def test_build_fails_without_departures_or_weather(
    spark, tmp_path, out_dir, emptied, kind
):
    with pytest.raises(InputError, match=f"no {kind}"):
        integration.build_analysis_dataset(
            spark, write_tables(tmp_path, **history(1, 1, 1) | {emptied: []}), out_dir
        )
    assert ResultStore(spark, out_dir).current(integration.JOB) is None


def test_input_error_lists_missing_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, **history(1, 1, 1))
    path = tmp_path / "departure_snapshots.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns(["city", "estimated_departure"]), path
    )
    with pytest.raises(
        InputError,
        match="departure_snapshots lacks required columns: city, estimated_departure",
    ):
        integration.build_analysis_dataset(spark, data_dir)
