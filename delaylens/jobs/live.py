"""Entry points for updating the live tables from file streams or numbered incremental batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaylens.jobs.inputs import Inputs
from delaylens.plans.readings import extract_raw_readings, extract_snapshot_readings
from delaylens.schemas import InputError
from delaylens.streaming.departures import DelayWindows, LiveObservations, SnapshotLog
from delaylens.streaming.increments import read_input_stream
from delaylens.streaming.refresh import LiveDataset
from delaylens.streaming.weather import LiveReadings, LiveWeatherMatches

# Live table name -> (table class, streaming source tables).
LIVE_TABLES = {
    "snapshots": (SnapshotLog, ["departure_snapshots"]),
    "observations": (LiveObservations, ["departure_snapshots"]),
    "delay_windows": (DelayWindows, ["departure_snapshots"]),
    "readings": (LiveReadings, ["weather_snapshots"]),
    "weather_matches": (
        LiveWeatherMatches,
        ["departure_snapshots", "weather_snapshots"],
    ),
}


def start_landing_stream(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    out_dir: str,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream Parquet files from ``landing_dir/INPUT_TABLE`` into the live table ``out_dir/table_name``.

    The query resumes from its last checkpoint. Set ``max_files_per_trigger`` to split a backlog into micro-batches.
    """
    table_cls, sources = LIVE_TABLES[table_name]
    streams = [
        read_input_stream(
            spark, f"{landing_dir}/{source}", source, max_files_per_trigger
        )
        for source in sources
    ]
    return table_cls(spark, f"{out_dir}/{table_name}").follow(
        *streams, interval=interval
    )


def merge_incremental_batch(
    spark: SparkSession, batch_id: int, batch_dir: str, out_dir: str
) -> DataFrame:
    """Merge a batch into the live dataset in ``out_dir`` without a full rebuild, and return the updated dataset.

    ``batch_dir`` is a data directory containing one or more of: new departure snapshots, weather
    snapshots, or raw weather files with their station lookup table.
    """
    inputs = Inputs(spark, batch_dir)
    departures = (
        inputs["departure_snapshots"] if "departure_snapshots" in inputs else None
    )
    readings = []
    if "weather_snapshots" in inputs:
        readings.append(extract_snapshot_readings(inputs["weather_snapshots"]))
    if "weather_files" in inputs:
        readings.append(
            extract_raw_readings(inputs["weather_files"], inputs["weather_stations"])
        )
    if departures is None and not readings:
        raise InputError(f"{batch_dir} holds neither departures nor weather")
    dataset = LiveDataset(spark, f"{out_dir}/live_dataset")
    dataset.apply(batch_id, departures, readings)
    return dataset.read()
