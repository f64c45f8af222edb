"""Match each collection run to its weather snapshot and compute counts for the archived files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, substring

from delaylens.operators.reshape import union_by_name
from delaylens.schemas import DELAY
from delaylens.sources.snapshot_files import (
    parse_departure_records,
    parse_weather_records,
)

WEATHER_COUNT_COLUMNS = ("weather_rows", "weather_cities")
COUNT_COLUMNS = (
    "departure_rows",
    "rows_with_delay",
    "departure_cities",
    "departure_stations",
    *WEATHER_COUNT_COLUMNS,
)

_DATE_PREFIX_LENGTH = 8


def with_latest_weather_batch(runs: DataFrame, weather_runs: DataFrame) -> DataFrame:
    """Add the latest ``weather_batch_id`` at or before each run's ``batch_id``, with no age limit.

    IDs have a date prefix. The window is partitioned by date and seeded with the latest ID from earlier dates.
    """
    date = substring("batch_id", 1, _DATE_PREFIX_LENGTH)
    weather = weather_runs.selectExpr(
        "weather_batch_id AS batch_id", "weather_batch_id"
    )
    timeline = union_by_name(
        [runs.withColumn("is_run", lit(True)), weather]
    ).withColumn("date", date)
    prior_dates_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = timeline.groupBy("date").agg(F.max("weather_batch_id").alias("newest"))
    seed_rows = seed_rows.select(
        "date", F.max("newest").over(prior_dates_window).alias("weather_batch_id")
    )
    latest_batch_id = F.max("weather_batch_id").over(
        Window.partitionBy("date").orderBy("batch_id")
    )
    return (
        union_by_name([timeline, seed_rows])
        .withColumn("weather_batch_id", latest_batch_id)
        .filter("is_run")
        .drop("is_run", "date")
    )


def compute_departure_counts(snapshot_files: DataFrame) -> DataFrame:
    """Count records, non-null delays, cities and stops per ``departure_file``, as parsed by its loader."""
    by_file = parse_departure_records(snapshot_files).groupBy(
        col("source_file").alias("departure_file")
    )
    return by_file.agg(
        count("*").alias("departure_rows"),
        count(DELAY).alias("rows_with_delay"),
        count_distinct("city").alias("departure_cities"),
        count_distinct("station_id").alias("departure_stations"),
    )


def compute_weather_counts(snapshot_files: DataFrame) -> DataFrame:
    """Count records and cities per ``weather_file``, as parsed by its loader."""
    by_file = parse_weather_records(snapshot_files).groupBy(
        col("source_file").alias("weather_file")
    )
    return by_file.agg(
        count("*").alias("weather_rows"), count_distinct("city").alias("weather_cities")
    )
