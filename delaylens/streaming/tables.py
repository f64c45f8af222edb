"""Table definitions and day-partitioning helpers shared by the incremental jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from delaylens.functions.times import to_micros, time_bucket
from delaylens.operators.lookup import broadcast_if_small
from delaylens.operators.selection import deduplicate_by_key
from delaylens.operators.small import MAX_DAYS, collect_bounded
from delaylens.plans.dataset import MAX_WEATHER_AGE
from delaylens.schemas import Schema
from delaylens.storage.daily import UPDATE_COLUMN, DayPartitionedTable
from delaylens.storage.folders import Folder

# Sentinel partition value for rows with a null or invalid date.
NULL_DAY_PARTITION = -9_999_999


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp`` as days since the epoch."""
    return coalesce(time_bucket(timestamp, timedelta(days=1)), lit(NULL_DAY_PARTITION))


def operating_day() -> Column:
    """Return the operating day as days since the epoch. It is part of the key, so a row never changes partition."""
    return coalesce(
        unix_date(col("operating_day").try_cast("date")), lit(NULL_DAY_PARTITION)
    )


def build_weather_match_table(
    folder: Folder, schema: Schema, partition_day: Column, key_columns: Sequence[str]
) -> DayPartitionedTable:
    """Build a table of weather-enriched rows that keeps the most recently written version of each key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, key_columns, [desc(UPDATE_COLUMN)])

    return DayPartitionedTable(
        folder,
        schema,
        partition_day,
        get_latest_records,
        span=utc_epoch_day("collection_timestamp"),
    )


def read_rows_affected_by(
    readings_df: DataFrame, table: DayPartitionedTable
) -> DataFrame:
    """Read the stored row versions that could match ``readings_df``, pruning layers outside the affected days."""
    days = _collect_days_spanned(
        readings_df, col("reference_timestamp"), MAX_WEATHER_AGE
    )
    reading_bucket = time_bucket("reference_timestamp", MAX_WEATHER_AGE)
    join_keys_df = readings_df.select(
        "city", explode(array(reading_bucket, reading_bucket + 1)).alias("slice")
    ).distinct()
    existing_df = table.versions_within(days).withColumn(
        "slice", time_bucket("collection_timestamp", MAX_WEATHER_AGE)
    )
    return existing_df.join(
        broadcast_if_small(join_keys_df), ["city", "slice"], "left_semi"
    )


def collect_candidate_reading_days(df: DataFrame) -> set[int]:
    """Collect the UTC days whose weather readings could match a row in ``df``."""
    return _collect_days_spanned(df, col("collection_timestamp"), -MAX_WEATHER_AGE)


def _collect_days_spanned(df: DataFrame, start: Column, offset: timedelta) -> set[int]:
    end = timestamp_micros(unix_micros(start) + to_micros(offset))
    days_df = df.select(
        explode(sequence(utc_epoch_day(start), utc_epoch_day(end)))
    ).distinct()
    return {day for (day,) in collect_bounded(days_df, MAX_DAYS, "days")}
