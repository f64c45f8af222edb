"""Deduplicate weather readings by station and timestamp.

Stations publish a reading before all its values are available, and the same reading appears in several
downloads and snapshots. The most complete version is kept; values are never merged across versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from delaylens.functions.numbers import count_non_null
from delaylens.functions.parsing import finite
from delaylens.operators.reshape import union_by_name
from delaylens.operators.selection import deduplicate_by_key, ascending_nulls_last
from delaylens.schemas import MEASURES, READING_KEY, SOURCED_READING_SCHEMA
from delaylens.sources.weather_files import parse_readings, open_downloads


def extract_raw_readings(
    weather_files: DataFrame, weather_stations: DataFrame
) -> DataFrame:
    """Parse readings from the raw station downloads and label them with their source."""
    readings = parse_readings(open_downloads(weather_files, weather_stations))
    return readings.withColumn("weather_source_type", lit("raw")).select(
        *SOURCED_READING_SCHEMA
    )


def extract_snapshot_readings(weather_snapshots: DataFrame) -> DataFrame:
    """Extract readings with a non-null timestamp from the compact snapshots and label them with their source."""
    return (
        weather_snapshots.filter("reference_timestamp IS NOT NULL")
        .withColumns(
            {
                **{name: finite(col(name)) for name in MEASURES},
                "weather_source_type": lit("snapshot"),
                "weather_source_batch": col("batch_id"),
            }
        )
        .select(*SOURCED_READING_SCHEMA)
    )


def best_readings(*candidates: DataFrame) -> DataFrame:
    """Keep the most complete reading per station and time; on ties prefer snapshots, then the latest batch."""
    order_by = [
        count_non_null(MEASURES).desc(),
        (col("weather_source_type") == "snapshot").desc(),
        desc("weather_source_batch"),
        *ascending_nulls_last([*MEASURES, "weather_station_name"]),
    ]
    return deduplicate_by_key(union_by_name(candidates), READING_KEY, order_by)
