"""End-to-end scheduled collection cycle: parse raw responses into snapshots and archive them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    format_string,
    isnull,
    when,
)

from delaylens.jobs.collection import (
    DEPARTURES_JOB,
    WEATHER_JOB,
    snapshot_departures,
    snapshot_weather,
)
from delaylens.jobs.inputs import Inputs
from delaylens.operators.lookup import join_lookup
from delaylens.operators.reshape import union_by_name
from delaylens.operators.small import create_local_dataframe
from delaylens.plans.archive import filter_files_by_runs
from delaylens.plans.cycle import (
    COUNT_COLUMNS,
    WEATHER_COUNT_COLUMNS,
    compute_departure_counts,
    compute_weather_counts,
    with_latest_weather_batch,
)
from delaylens.schemas import InputError
from delaylens.session import run_concurrently
from delaylens.storage.csv_files import read_run_files
from delaylens.storage.results import Release, ResultStore

JOB = "collection_archive"
MANIFEST_SCHEMA = {
    **dict.fromkeys(
        ("batch_id", "weather_batch_id", "departure_file", "weather_file"), "string"
    ),
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    "archived_at": "timestamp",
}


def run_collection_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build snapshots, archive each run once with the latest weather as of that run, and report on all runs.

    Runs that have no departures or predate all weather data are reported but not archived. Each release
    contains the newly added files and the full manifest, published atomically so restarts are idempotent.
    """
    inputs = Inputs(spark, data_dir)
    store = ResultStore(spark, out_dir)
    stages = {DEPARTURES_JOB: snapshot_departures, WEATHER_JOB: snapshot_weather}
    run_concurrently(
        spark, {job: partial(stage, inputs, store) for job, stage in stages.items()}
    )
    departures = _read_snapshots(store, DEPARTURES_JOB, "departure")
    weather = _read_snapshots(store, WEATHER_JOB, "weather")

    previous_manifest = (
        store.read(JOB, "manifest")
        if store.current(JOB)
        else create_local_dataframe(spark, [], MANIFEST_SCHEMA)
    )
    with store.publish(JOB) as release:
        runs = release.write(
            "runs", _determine_run_status(inputs, store, departures, weather)
        )
        manifest = _archive_new_runs(
            runs.filter("status = 'archived'"),
            departures.union(weather),
            previous_manifest,
            release,
        )
    archived_runs = manifest.selectExpr(
        "batch_id", "weather_batch_id AS archived_with", *COUNT_COLUMNS
    )
    return runs.join(archived_runs, "batch_id", "left").selectExpr(
        "batch_id",
        "requests",
        "failed_requests",
        "coalesce(archived_with, weather_batch_id) AS weather_batch_id",
        "status",
        *COUNT_COLUMNS,
    )


def read_archived_snapshots(store: ResultStore) -> DataFrame:
    """Read all archived snapshots in the ``snapshot_files`` schema, with one row per part file."""
    releases = list(store.history(JOB))
    if not releases:
        raise InputError(f"Nothing has been archived in {store.root.path}")
    return store.spark.read.parquet(
        *((release.folder / "files").path for release in releases)
    )


def _archive_new_runs(
    runs: DataFrame,
    snapshots: DataFrame,
    previous_manifest: DataFrame,
    release: Release,
) -> DataFrame:
    """Write the snapshots of new runs and the updated manifest. Shared weather files are stored only once."""
    new_runs = runs.join(previous_manifest, "batch_id", "left_anti")
    archived_weather = previous_manifest.select(
        "weather_file", *WEATHER_COUNT_COLUMNS
    ).distinct()
    new_weather_file = when(isnull("weather_rows"), col("weather_file"))
    runs_to_archive = join_lookup(
        new_runs, archived_weather, ["weather_file"]
    ).withColumn("weather_file", new_weather_file)
    files = release.write(
        "files",
        filter_files_by_runs(snapshots.select("file_path", "content"), runs_to_archive),
    )
    run_counts = join_lookup(
        new_runs, compute_departure_counts(files), ["departure_file"]
    )
    run_counts = join_lookup(
        run_counts,
        compute_weather_counts(files).union(archived_weather),
        ["weather_file"],
    )
    new_entries = run_counts.withColumn("archived_at", current_timestamp()).select(
        *MANIFEST_SCHEMA
    )
    return release.write("manifest", previous_manifest.union(new_entries))


def _read_snapshots(store: ResultStore, job: str, snapshot_type: str) -> DataFrame:
    files = read_run_files(store.current(job).folder / "snapshots")
    return files.withColumn(
        "file_path", format_string(f"{snapshot_type}_snapshot_%s.csv", "run")
    )


def _determine_run_status(
    inputs: Inputs, store: ResultStore, departures: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each run's request counts, snapshot file names and status, without reading snapshot contents."""
    failures = store.read(DEPARTURES_JOB, "failed_requests").selectExpr(
        "batch_id", "true AS failed"
    )
    requests = union_by_name(
        [inputs["board_responses"].select("batch_id"), failures]
    ).groupBy("batch_id")
    runs = requests.agg(
        count_if(isnull("failed")).alias("requests"),
        count("failed").alias("failed_requests"),
    )
    weather_runs = weather.selectExpr(
        "batch_id AS weather_batch_id", "file_path AS weather_file"
    ).distinct()
    runs = join_lookup(
        with_latest_weather_batch(runs, weather_runs),
        weather_runs,
        ["weather_batch_id"],
    )
    runs = runs.join(
        departures.selectExpr("batch_id", "file_path AS departure_file").distinct(),
        "batch_id",
        "left",
    )
    status = when(isnull("departure_file"), "no_departures").when(
        isnull("weather_file"), "no_weather"
    )
    return runs.withColumn("status", status.otherwise("archived"))
