"""Jobs that parse raw collector output into typed snapshots and load snapshot files from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from delaylens.jobs.inputs import Inputs
from delaylens.plans import collection
from delaylens.plans.observations import with_departure_fields
from delaylens.schemas import InputError
from delaylens.sources import boards, places, snapshot_files, weather_files
from delaylens.storage.csv_files import write_csv_per_run
from delaylens.storage.results import ResultStore
from delaylens.storage.scratch import materialize

DEPARTURES_JOB = "departure_snapshots"
WEATHER_JOB = "weather_snapshots"


def snapshot_departures(inputs: Inputs, store: ResultStore) -> DataFrame:
    """Pipeline stage: publish each run's departure snapshot and failures, and return the departures."""
    parsed_boards = materialize(
        boards.parse_boards(inputs["board_responses"], inputs["stops"])
    )
    departures = with_departure_fields(boards.extract_departures(parsed_boards))
    with store.publish(DEPARTURES_JOB) as release:
        write_csv_per_run(departures, release.attach("snapshots").path)
        release.write_all(
            {
                "failed_requests": collection.failed_requests(parsed_boards),
                "runs_without_rows": collection.runs_without_rows(
                    parsed_boards, departures
                ),
            }
        )
    return departures


def snapshot_weather(inputs: Inputs, store: ResultStore) -> DataFrame:
    """Pipeline stage: publish each run's weather snapshot and failures, and return the readings."""
    raw_downloads = weather_files.open_downloads(
        inputs["weather_files"], inputs["weather_stations"]
    )
    downloads = collection.flag_missing_core_measures(raw_downloads)
    snapshots = materialize(collection.select_latest_complete_readings(downloads))
    with store.publish(WEATHER_JOB) as release:
        write_csv_per_run(snapshots, release.attach("snapshots").path)
        failed_files = release.write(
            "failed_files", collection.find_failed_downloads(downloads, snapshots)
        )
        release.write(
            "runs_without_rows", collection.runs_without_rows(failed_files, snapshots)
        )
    return snapshots


def collect_departure_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the XML departure boards into typed rows and write one CSV snapshot per run.

    A failure at one stop does not affect the run's other stops. Runs with no rows produce no snapshot.
    Failed requests and empty runs are reported alongside the snapshots.
    """
    return snapshot_departures(Inputs(spark, data_dir), ResultStore(spark, out_dir))


def collect_weather_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the latest complete reading from each station download and write one CSV snapshot per run.

    Runs with no readings produce no snapshot. Failed files and empty runs are reported alongside the snapshots.
    """
    return snapshot_weather(Inputs(spark, data_dir), ResultStore(spark, out_dir))


def collection_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures, stops that returned rows, and rows per mode and city for each collection run."""
    inputs = Inputs(spark, data_dir)
    return collection.compute_run_counts(
        boards.parse_boards(inputs["board_responses"], inputs["stops"])
    )


def count_collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 30-minute intervals with no board rows per stop, since uneven coverage biases comparisons."""
    return collection.find_collection_gaps(
        Inputs(spark, data_dir)["departure_snapshots"]
    )


def parse_stop_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse name search responses into stops with modes and coordinates, and record failed searches."""
    searches = materialize(
        places.parse_searches(Inputs(spark, data_dir)["place_responses"])
    )
    with ResultStore(spark, out_dir).publish("stop_search") as release:
        release.write("failed_searches", places.failed_searches(searches))
    return places.extract_candidate_stops(searches)


def load_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all departure snapshot CSVs into one typed table, allowing for differing columns and column order."""
    files = Inputs(spark, data_dir)["snapshot_files"]
    if files.filter(
        snapshot_files.path_matches(snapshot_files.DEPARTURE_FILE_PATTERN)
    ).isEmpty():
        raise InputError("snapshot_files holds no departure_snapshot_*.csv")
    return snapshot_files.parse_departure_records(files)


def load_weather_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all ten-minute readings from the raw station downloads, and record the names of unreadable files."""
    inputs = Inputs(spark, data_dir)
    downloads = weather_files.open_downloads(
        inputs["weather_files"], inputs["weather_stations"]
    )
    with ResultStore(spark, out_dir).publish("weather_files") as release:
        release.write(
            "rejected_files", weather_files.find_rejected_downloads(downloads)
        )
    return weather_files.parse_readings(downloads).drop(
        "collection_timestamp", "record_number"
    )


def load_weather_snapshot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the compact weather snapshot CSVs, and record rejected files with their missing required columns."""
    files = Inputs(spark, data_dir)["snapshot_files"]
    with ResultStore(spark, out_dir).publish("weather_snapshot_files") as release:
        release.write(
            "rejected_files", snapshot_files.find_rejected_weather_files(files)
        )
    return snapshot_files.parse_weather_records(files)


def audit_snapshot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the malformed and missing values that become null when the snapshot files are loaded.

    The affected records are published in full to ``quarantine``, replacing any previous version.
    """
    invalid_records = snapshot_files.find_invalid_records(
        Inputs(spark, data_dir)["snapshot_files"]
    )
    with ResultStore(spark, out_dir).publish("snapshot_audit") as release:
        return release.write("quarantine", invalid_records).selectExpr(
            "source_file", "record_number", "inline(faults)"
        )
