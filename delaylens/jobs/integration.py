"""Build and audit the integrated dataset of observations and weather."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from delaylens.functions.times import minutes_between, from_utc_ntz
from delaylens.jobs.inputs import Inputs, SnapshotFileInputs
from delaylens.operators.asof import asof_join
from delaylens.plans import dataset, observations
from delaylens.schemas import (
    ANALYSIS_DATASET_SCHEMA,
    DELAY,
    DELAYED,
    JOURNEY_KEY,
    MEASURES,
    READING_KEY,
    require_columns,
)
from delaylens.sources.dataset_csv import read_dataset_csv
from delaylens.storage.csv_files import write_csv
from delaylens.storage.results import ResultStore
from delaylens.storage.scratch import materialize

JOB = "dataset"


def integrate_inputs(inputs: Inputs, store: ResultStore) -> DataFrame:
    """Stage: publish the dataset, the merged readings and the integration report; return the dataset."""
    inputs.require_rows("departures", "weather")
    with store.publish(JOB, inputs.source) as release:

        def build_dataset() -> DataFrame:
            return dataset.join_weather(
                inputs.observations, release.write("weather_readings", inputs.readings)
            )

        written = release.write_all(
            {"analysis_dataset": build_dataset, "input_counts": _count_inputs(inputs)}
        )
        report_inputs = (
            release.read(name)
            for name in ("input_counts", "weather_readings", "analysis_dataset")
        )
        release.write("integration_report", dataset.integration_report(*report_inputs))
    return written["analysis_dataset"]


def import_dataset(csv_path: str, store: ResultStore) -> DataFrame:
    """Stage: publish a CSV as the stored dataset. Downstream jobs pass ``csv_path`` as their ``data_dir``."""
    imported_df = read_dataset_csv(store.spark, csv_path)
    with store.publish(JOB, Inputs(store.spark, csv_path).source) as release:
        return release.write("analysis_dataset", imported_df)


def read_stored_dataset(store: ResultStore) -> DataFrame:
    """Read the published dataset and validate that it has the required columns."""
    return require_columns(
        store.read(JOB, "analysis_dataset"),
        ANALYSIS_DATASET_SCHEMA,
        "The stored dataset",
    )


def ensure_dataset_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ResultStore:
    """Return the result store for ``out_dir``, building the dataset first if none has been published.

    A dataset built from different inputs raises an error instead of being silently reused.
    """
    inputs = Inputs(spark, data_dir)
    store = ResultStore(spark, out_dir)
    if not store.has_current(JOB, inputs.source):
        integrate_inputs(inputs, store)
    return store


def load_or_derive_dataset(store: ResultStore, data_dir: str) -> DataFrame:
    """Return the dataset published in ``store``, or derive it lazily from ``data_dir`` if there is none."""
    inputs = Inputs(store.spark, data_dir)
    return (
        read_stored_dataset(store)
        if store.has_current(JOB, inputs.source)
        else inputs.dataset
    )


def build_analysis_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the dataset: one observation per journey and stop, as-of joined with weather."""
    return integrate_inputs(Inputs(spark, data_dir), ResultStore(spark, out_dir))


def build_dataset_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the dataset from per-run CSV snapshots, for archives never loaded into tables.

    Subsequent analyses with the same ``out_dir`` use this dataset.
    """
    return integrate_inputs(
        SnapshotFileInputs(spark, data_dir), ResultStore(spark, out_dir)
    )


def derive_departure_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive delay, lead time, local time and calendar columns for each raw departure board row."""
    departures = Inputs(spark, data_dir)["departure_snapshots"]
    return observations.with_departure_fields(
        departures.select("batch_id", *JOURNEY_KEY, *observations.TIMESTAMP_COLUMNS)
    )


def select_departure_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the estimate made closest to ten minutes before departure for each journey and stop."""
    return Inputs(spark, data_dir).observations


def merge_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw downloads and compact snapshots, keeping the most complete reading per station and timestamp."""
    return Inputs(spark, data_dir).readings


def integration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report of input, selected and weather-matched record counts."""
    inputs = Inputs(spark, data_dir)
    readings = materialize(inputs.readings.select(*READING_KEY))
    joined_df = materialize(
        dataset.join_weather(inputs.observed("city", "collection_timestamp"), readings)
    )
    return dataset.integration_report(_count_inputs(inputs), readings, joined_df)


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per city, the raw rows dropped at each selection step and the rows retained."""
    return observations.compute_selection_funnel(
        Inputs(spark, data_dir)["departure_snapshots"]
    )


def lead_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coverage and expected delay by lead time to evaluate the 5 to 15 minute window."""
    return observations.compute_lead_time_coverage(
        Inputs(spark, data_dir)["departure_snapshots"]
    )


def estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number and magnitude of delay estimate revisions per journey and stop."""
    return observations.summarise_estimate_revisions(
        Inputs(spark, data_dir)["departure_snapshots"]
    )


def latest_weather_any_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each observation's latest reading with no age limit, to measure how far it exceeds the join tolerance."""
    inputs = Inputs(spark, data_dir)
    return dataset.compute_weather_staleness(
        inputs.observed("city", "collection_timestamp"), inputs.readings
    )


def events_asof_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the user's latest view in the preceding 24 hours.

    Applies the same as-of join used for weather to a high-cardinality key with few rows per value.
    """
    events = Inputs(spark, data_dir)["events"].withColumn("at", from_utc_ntz("ts"))
    views = events.filter("event_type = 'view'").selectExpr(
        "user_id", "at AS viewed_at", "event_id AS view_event_id", "ts AS view_ts"
    )
    joined_df = asof_join(
        events.filter("event_type = 'purchase'"),
        views,
        on=["user_id"],
        time="at",
        context_time="viewed_at",
        tolerance=timedelta(days=1),
        prefer_greatest=["view_event_id"],
    )
    return joined_df.select(
        "event_id",
        "user_id",
        "ts",
        "view_event_id",
        "view_ts",
        col("viewed_at").isNotNull().alias("matched"),
        minutes_between("viewed_at", "at").alias("gap_minutes"),
    )


def reload_analysis_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the dataset as CSV for other tools, then read it back with its types restored.

    The export omits date, hour and weekday, which are recomputed on read.
    """
    with ResultStore(spark, out_dir).publish("dataset_export") as release:
        export_path = release.attach("csv").path
        write_csv(
            Inputs(spark, data_dir).dataset.drop("date", "hour", "weekday"), export_path
        )
    dimensions = ("city", "transport_mode", "train_number", "origin", "destination")
    timestamps = ("collection_timestamp", "scheduled_departure", "reference_timestamp")
    return read_dataset_csv(spark, export_path).select(
        *JOURNEY_KEY,
        *dimensions,
        *timestamps,
        DELAY,
        DELAYED,
        "weather_matched",
        *MEASURES,
        "date",
        "hour",
        "weekday"
    )


def _count_inputs(inputs: Inputs) -> DataFrame:
    return dataset.input_counts(
        inputs["departure_snapshots"],
        inputs["weather_files"],
        inputs["weather_snapshots"],
    )
