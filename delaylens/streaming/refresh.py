"""Incrementally upsert new deliveries into the stored dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from delaylens.operators.lookup import broadcast_if_small
from delaylens.operators.reshape import union_by_name
from delaylens.plans.dataset import join_weather
from delaylens.plans.observations import deduplicate_departures, select_observations
from delaylens.schemas import (
    ANALYSIS_DATASET_SCHEMA,
    DELAY,
    DEPARTURE_SNAPSHOT_SCHEMA,
    JOURNEY_KEY,
    MEASURES,
)
from delaylens.storage.folders import Folder
from delaylens.storage.scratch import materialize
from delaylens.streaming.tables import (
    collect_candidate_reading_days,
    build_weather_match_table,
    operating_day,
    read_rows_affected_by,
)
from delaylens.streaming.weather import LiveReadings

HISTORY_SCHEMA = {"first_delivery": "int", "last_changed_delivery": "int"}

# Change detection compares only these columns, since they are the ones that affect the analyses.
TRACKED_COLUMNS = (
    "city",
    "transport_mode",
    "collection_timestamp",
    DELAY,
    "weather_station_abbr",
    "reference_timestamp",
    *MEASURES,
    "weather_matched",
)


class LiveDataset:
    """The integrated dataset across all deliveries, tracking which delivery inserted and last changed each row."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._dataset = build_weather_match_table(
            folder / "dataset",
            {**ANALYSIS_DATASET_SCHEMA, **HISTORY_SCHEMA},
            operating_day(),
            JOURNEY_KEY,
        )
        self._readings = LiveReadings(spark, (folder / "readings").path)

    def apply(
        self,
        delivery_id: int,
        departures_df: DataFrame | None = None,
        reading_dfs: Sequence[DataFrame] = (),
    ) -> None:
        """Upsert one delivery of raw departure board rows, candidate weather readings, or both.

        Only journeys that are in the delivery or could match one of its readings are written.
        Both upserts keep the best of the existing and incoming rows, so the operation is idempotent
        and a completed or interrupted delivery can safely be reapplied.
        """
        incoming_dfs = (
            []
            if departures_df is None
            else [materialize(deduplicate_departures(departures_df))]
        )
        affected_dfs = (
            [read_rows_affected_by(self._readings.add(*reading_dfs), self._dataset)]
            if reading_dfs
            else []
        )
        if not incoming_dfs and not affected_dfs:
            return
        keys_df = broadcast_if_small(
            union_by_name(
                df.select(*JOURNEY_KEY) for df in (*incoming_dfs, *affected_dfs)
            )
        )
        existing_df = self._dataset.read(self._dataset.days_of(keys_df), keys_df)
        observations_df = materialize(
            select_observations(_build_upsert_candidates(existing_df, incoming_dfs))
        )
        enriched_df = join_weather(
            observations_df,
            self._readings.read(collect_candidate_reading_days(observations_df)),
        )
        self._dataset.append(_with_history(enriched_df, delivery_id))

    def read(self) -> DataFrame:
        """Read the dataset as of the last completed delivery."""
        return self._dataset.read()


def _build_upsert_candidates(
    existing_df: DataFrame, incoming_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Union existing and incoming raw rows (at most two per key), with each key's previous state in ``earlier``."""
    previous_state = struct(
        *HISTORY_SCHEMA, struct(*TRACKED_COLUMNS).alias("watched")
    ).alias("earlier")
    candidates_df = union_by_name(
        [existing_df.select(*DEPARTURE_SNAPSHOT_SCHEMA, previous_state), *incoming_dfs]
    )
    return candidates_df.withColumn(
        "earlier", F.max("earlier").over(Window.partitionBy(*JOURNEY_KEY))
    )


def _with_history(df: DataFrame, delivery_id: int) -> DataFrame:
    is_unchanged = col("earlier.watched").eqNullSafe(struct(*TRACKED_COLUMNS))
    return df.withColumns(
        {
            "first_delivery": coalesce("earlier.first_delivery", lit(delivery_id)),
            "last_changed_delivery": when(
                is_unchanged, col("earlier.last_changed_delivery")
            ).otherwise(delivery_id),
        }
    )
