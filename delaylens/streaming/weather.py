"""Streaming jobs that consume weather snapshots."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lpad, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from delaylens.operators.reshape import union_by_name
from delaylens.plans.dataset import join_weather
from delaylens.plans.readings import best_readings, extract_snapshot_readings
from delaylens.schemas import (
    ANALYSIS_DATASET_SCHEMA,
    JOURNEY_KEY,
    MEASURES,
    SOURCED_READING_SCHEMA,
)
from delaylens.storage.daily import DayPartitionedTable
from delaylens.storage.folders import Folder
from delaylens.storage.scratch import materialize
from delaylens.streaming import increments
from delaylens.streaming.tables import (
    collect_candidate_reading_days,
    build_weather_match_table,
    read_rows_affected_by,
    utc_epoch_day,
)

BOARD_COLUMNS = ("batch_id", *JOURNEY_KEY, "city", "collection_timestamp")
_ROW_ID = "row_id"
_MATCH_COLUMNS = (
    "weather_station_abbr",
    "reference_timestamp",
    *MEASURES,
    "weather_matched",
    "weather_time_gap_minutes",
)


class LiveReadings:
    """Incrementally updated table that keeps the most complete version of each weather reading."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DayPartitionedTable(
            Folder(spark, path),
            SOURCED_READING_SCHEMA,
            utc_epoch_day("reference_timestamp"),
            best_readings,
        )

    def add(self, *candidate_dfs: DataFrame) -> DataFrame:
        """Idempotently upsert candidate readings, such as raw downloads, and return the deduplicated candidates."""
        deduplicated_df = materialize(best_readings(*candidate_dfs))
        self._table.append(deduplicated_df)
        return deduplicated_df

    def follow(
        self, weather_snapshots_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts ``weather_snapshots_df`` into the stored readings."""
        return increments.start_table_updates(
            self._table,
            extract_snapshot_readings(weather_snapshots_df),
            best_readings,
            interval,
        )

    def read(self, days: set[int] | None = None) -> DataFrame:
        """Read the current readings, optionally limited to the given UTC days."""
        return self._table.read(days)


class LiveWeatherMatches:
    """Streaming as-of join of each departure board row to the latest reading at or before its collection time.

    Rows are written immediately, matched or not, and rejoined when a reading that could match them
    arrives. Spark's stream-stream join is unsuitable here because it cannot retract a match.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        schema = {_ROW_ID: "string"} | {
            name: ANALYSIS_DATASET_SCHEMA[name]
            for name in (*BOARD_COLUMNS, *_MATCH_COLUMNS)
        }
        self._matches = build_weather_match_table(
            folder / "matches", schema, utc_epoch_day("collection_timestamp"), [_ROW_ID]
        )
        self._readings = LiveReadings(spark, (folder / "readings").path)

    def follow(
        self,
        departures_df: DataFrame,
        weather_snapshots_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Consume both streams in one query so that they share a checkpoint."""
        combined_df = union_by_name(
            [
                departures_df.select(*BOARD_COLUMNS, lit(True).alias("is_board_row")),
                extract_snapshot_readings(weather_snapshots_df).withColumn(
                    "is_board_row", lit(False)
                ),
            ]
        )
        return increments.start_table_updates(
            self._matches, combined_df, self._rematched, interval
        )

    def read(self) -> DataFrame:
        """Read the departure board rows with their current weather matches."""
        return self._matches.read().drop(_ROW_ID)

    def _rematched(self, batch_df: DataFrame) -> DataFrame:
        # Board rows can be exact duplicates, so each needs a surrogate key for later updates.
        # Only the prefix is random: sequential IDs compress well, while random ones take more space than the rest of the row.
        row_id = concat(
            lit(uuid.uuid4().hex[:16]),
            lpad(F.hex(monotonically_increasing_id()), 16, "0"),
        )
        batch_df = materialize(batch_df.withColumn(_ROW_ID, row_id))
        new_readings_df = self._readings.add(
            batch_df.filter("NOT is_board_row").select(*SOURCED_READING_SCHEMA)
        )
        affected_df = (
            read_rows_affected_by(new_readings_df, self._matches)
            .select(_ROW_ID, *BOARD_COLUMNS)
            .distinct()
        )
        departures_df = materialize(
            affected_df.union(
                batch_df.filter("is_board_row").select(*affected_df.columns)
            )
        )
        return join_weather(
            departures_df,
            self._readings.read(collect_candidate_reading_days(departures_df)),
        )
