"""Streaming jobs that consume departure board rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from delaylens.functions.times import MICROS_PER_MINUTE, micros_between
from delaylens.plans.observations import select_observations
from delaylens.schemas import DEPARTURE_SNAPSHOT_SCHEMA, OBSERVATION_SCHEMA, to_ddl
from delaylens.storage.daily import DayPartitionedTable
from delaylens.storage.folders import Folder
from delaylens.streaming import increments
from delaylens.streaming.tables import operating_day, utc_epoch_day

_WINDOW_KEY_SCHEMA = {
    "window_length": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "city": "string",
}
# Sum delays as integer microseconds so that the mean does not depend on micro-batch order.
_WINDOW_SUMS_SCHEMA = {
    "row_count": "bigint",
    "rows_with_delay": "bigint",
    "delay_micros": "decimal(38,0)",
}


class SnapshotLog:
    """Append-only log of departure board rows, written exactly once by Spark's transactional file sink."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def follow(
        self, departures_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that appends ``departures_df`` to the log."""
        writer = departures_df.writeStream.format("parquet").option(
            "path", (self.folder / "rows").path
        )
        return increments.start(writer, self.folder, interval)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self.folder.spark.read.schema(to_ddl(DEPARTURE_SNAPSHOT_SCHEMA)).parquet(
            (self.folder / "rows").path
        )

    def runs(self) -> DataFrame:
        """Summarise the rows received so far for each collection run."""
        return (
            self.read()
            .groupBy("batch_id")
            .agg(
                count("*").alias("row_count"),
                count("estimated_departure").alias("rows_with_estimate"),
                count_distinct("city").alias("cities"),
                count_distinct("station_id").alias("stations"),
                F.min("collection_timestamp").alias("first_collected"),
                F.max("collection_timestamp").alias("last_collected"),
            )
        )


class LiveObservations:
    """Incrementally updated table of the best observation per journey and stop.

    A journey is published in the micro-batch containing its first eligible row, which is collected
    at least five minutes before departure, and is updated whenever a better row arrives.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = DayPartitionedTable(
            Folder(spark, path),
            OBSERVATION_SCHEMA,
            operating_day(),
            select_observations,
        )

    def follow(
        self, departures_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts ``departures_df`` into the stored observations."""
        return increments.start_table_updates(
            self._table, departures_df, select_observations, interval
        )

    def read(self) -> DataFrame:
        """Read the current observations."""
        return self._table.read()


class DelayWindows:
    """Row counts and mean delay per city over hourly and daily tumbling windows of UTC collection time."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DayPartitionedTable(
            Folder(spark, path),
            {**_WINDOW_KEY_SCHEMA, **_WINDOW_SUMS_SCHEMA},
            utc_epoch_day("window_start"),
            _sum_by_window,
        )

    def follow(
        self, departures_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that aggregates ``departures_df`` by collection time, never dropping late rows."""
        return increments.start_table_updates(
            self._table, departures_df, _windows, interval
        )

    def read(self) -> DataFrame:
        """Read the current aggregates, including windows that are still open."""
        mean_delay = (
            try_divide(col("delay_micros").cast("double"), "rows_with_delay")
            / MICROS_PER_MINUTE
        )
        return (
            self._table.read()
            .withColumn("avg_predicted_delay_min", mean_delay)
            .drop("delay_micros")
        )


def _windows(increment: DataFrame) -> DataFrame:
    delay = micros_between("scheduled_departure", "estimated_departure")
    hourly_df = (
        increment.dropna(subset=["city", "collection_timestamp"])
        .groupBy(window("collection_timestamp", "1 hour").alias("hour"), "city")
        .agg(
            count("*").alias("row_count"),
            count(delay).alias("rows_with_delay"),
            F.sum(delay.cast("decimal(28,0)")).alias("delay_micros"),
        )
    )
    unpivot_expr = "stack(2, 'hour', hour.start, hour.end, 'day', day.start, day.end)"
    windowed_df = hourly_df.withColumn("day", window(col("hour")["start"], "1 day"))
    return _sum_by_window(
        windowed_df.selectExpr(
            f"{unpivot_expr} AS (window_length, window_start, window_end)",
            "city",
            *_WINDOW_SUMS_SCHEMA,
        )
    )


def _sum_by_window(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_WINDOW_KEY_SCHEMA).agg(
        *(F.sum(name).alias(name) for name in _WINDOW_SUMS_SCHEMA)
    )
