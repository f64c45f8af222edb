"""Build and audit the integrated dataset: observations joined to weather as of their collection time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from delaylens.functions.numbers import percentage_where
from delaylens.functions.times import minutes_between
from delaylens.operators import distribution
from delaylens.operators.asof import asof_join
from delaylens.operators.reshape import cross_join_summaries
from delaylens.plans.observations import delay_minutes, in_lead_window
from delaylens.schemas import JOURNEY_KEY

MAX_WEATHER_AGE = timedelta(minutes=30)
MAX_WEATHER_AGE_MINUTES = MAX_WEATHER_AGE / timedelta(minutes=1)


def join_weather(
    df: DataFrame, readings: DataFrame, max_age: timedelta | None = MAX_WEATHER_AGE
) -> DataFrame:
    """As-of join each row to its city's latest reading at or before the collection time.

    Timestamp ties are broken by the greatest station code. Rows without a reading within
    ``max_age`` are kept, with ``weather_matched`` set to false.
    """
    joined = asof_join(
        df,
        readings,
        on=["city"],
        time="collection_timestamp",
        context_time="reference_timestamp",
        tolerance=max_age,
        prefer_greatest=["weather_station_abbr"],
    )
    return joined.withColumns(
        {
            "weather_matched": col("reference_timestamp").isNotNull(),
            "weather_time_gap_minutes": minutes_between(
                "reference_timestamp", "collection_timestamp"
            ),
        }
    )


def compute_weather_staleness(
    observations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Join each observation's latest reading with no age limit to show how far unmatched rows exceed the tolerance."""
    observation_keys = observations.select(*JOURNEY_KEY, "city", "collection_timestamp")
    projected_readings = readings.select(
        "city",
        "weather_station_abbr",
        "reference_timestamp",
        "temperature_c",
        "precipitation_mm_10min",
    )
    return (
        join_weather(observation_keys, projected_readings, max_age=None)
        .drop("weather_matched")
        .withColumnRenamed("weather_time_gap_minutes", "gap_minutes")
        .withColumn(
            "within_tolerance",
            coalesce(col("gap_minutes") <= MAX_WEATHER_AGE_MINUTES, lit(False)),
        )
    )


def input_counts(
    departures: DataFrame, weather_files: DataFrame, weather_snapshots: DataFrame
) -> DataFrame:
    """Return a single row of raw table counts for :func:`integration_report`."""
    has_realtime = delay_minutes().isNotNull()
    return cross_join_summaries(
        departures.agg(
            count_distinct("batch_id").alias("snapshot_runs"),
            count("*").alias("raw_rows"),
            count_if(has_realtime).alias("rows_with_realtime"),
            count_if(has_realtime & in_lead_window()).alias("rows_in_window"),
        ),
        departures.agg(count_distinct(*JOURNEY_KEY).alias("unique_journey_stops")),
        weather_files.agg(count("*").alias("weather_raw_files")),
        weather_snapshots.agg(
            count_distinct("batch_id").alias("weather_snapshot_runs")
        ),
    )


def integration_report(
    raw_counts: DataFrame, readings: DataFrame, dataset: DataFrame
) -> DataFrame:
    """Combine ``raw_counts`` from :func:`input_counts` with selection and weather match statistics in one row."""
    is_matched = col("weather_matched")
    report = cross_join_summaries(
        raw_counts,
        readings.agg(count("*").alias("weather_unique_readings")),
        dataset.agg(
            count_distinct(*JOURNEY_KEY).alias("selected_journey_stops"),
            count("*").alias("joined_rows"),
            count_if(is_matched).alias("weather_matched_rows"),
            count_if(~is_matched).alias("weather_unmatched_rows"),
            coalesce(percentage_where(is_matched), lit(0.0)).alias(
                "weather_match_rate_pct"
            ),
        ),
        distribution.value_counts(dataset, "weather_time_gap_minutes").agg(
            distribution.quantile(0.5).alias("median_weather_gap_minutes"),
            F.max("value").alias("max_weather_gap_minutes"),
        ),
    )
    return report.select(
        "snapshot_runs",
        "raw_rows",
        "unique_journey_stops",
        "rows_with_realtime",
        "rows_in_window",
        "selected_journey_stops",
        "weather_raw_files",
        "weather_snapshot_runs",
        "weather_unique_readings",
        "joined_rows",
        "weather_matched_rows",
        "weather_unmatched_rows",
        "weather_match_rate_pct",
        "median_weather_gap_minutes",
        "max_weather_gap_minutes",
    )
