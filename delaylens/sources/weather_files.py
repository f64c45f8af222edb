"""Parse raw downloads of ten-minute weather station readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    lit,
    regexp_extract,
    substring_index,
    upper,
    when,
)

from delaylens.functions.parsing import parse_day_first_time, parse_number
from delaylens.operators.lookup import join_lookup
from delaylens.operators.reshape import with_columns_no_pushdown
from delaylens.schemas import MEASURES, READING_SCHEMA
from delaylens.sources.delimited import Dialect
from delaylens.sources.tables import repartition_for_parsing

DIALECT = Dialect(separator=";", loose_header=True)
PATH_PATTERN = r"^([^/]+)/([^/]*)\.csv\z"

# Accepted timestamp headers, in priority order, and the source parameter code for each measure.
TIME_HEADERS = ("reference_timestamp", "REFERENCE_TS")
MEASURE_CODES = {
    "temperature_c": "tre200s0",
    "precipitation_mm_10min": "rre150z0",
    "relative_humidity_pct": "ure200s0",
    "wind_speed_kmh_10min": "fu3010z0",
    "wind_gust_kmh": "fu3010z1",
    "station_pressure_hpa": "prestas0",
}


def is_download() -> Column:
    """Check whether ``file_path`` matches the download path format ``RUN/NAME.csv``."""
    return col("file_path").rlike(PATH_PATTERN)


def open_downloads(weather_files_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return one row per file with its batch ID, station, text, header and any rejection reason in ``problem``."""
    station_code = upper(
        substring_index(regexp_extract("file_path", PATH_PATTERN, 2), "_", 1)
    )
    batch_id = when(is_download(), regexp_extract("file_path", PATH_PATTERN, 1))
    files_df = repartition_for_parsing(weather_files_df).withColumns(
        {"weather_source_batch": batch_id, "weather_station_abbr": station_code}
    )
    error_reason = (
        when(~is_download(), "unexpected path")
        .when(col("city").isNull(), "unknown station")
        .when(~arrays_overlap("header", lit(list(TIME_HEADERS))), "no time column")
    )
    return DIALECT.open(
        join_lookup(files_df, stations_df, ["weather_station_abbr"])
    ).withColumn("problem", error_reason)


def parse_readings(downloads_df: DataFrame) -> DataFrame:
    """Parse decoded downloads into typed readings, dropping rows without a valid timestamp. Duplicates are kept."""
    lineage_columns = ["file_path", "weather_source_batch", "collection_timestamp"]
    records_df = DIALECT.records(
        downloads_df.filter("problem IS NULL"),
        keep=[*lineage_columns, "city", "weather_station_abbr", "weather_station_name"],
        columns={
            "reference_timestamp": TIME_HEADERS,
            **{name: [code] for name, code in MEASURE_CODES.items()},
        },
    )
    return (
        with_columns_no_pushdown(
            records_df,
            {"reference_timestamp": parse_day_first_time(col("reference_timestamp"))},
        )
        .filter("reference_timestamp IS NOT NULL")
        .withColumns({name: parse_number(col(name)) for name in MEASURES})
        .select(*lineage_columns, "record_number", *READING_SCHEMA)
    )


def find_rejected_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed, with the rejection reason."""
    return downloads_df.filter("problem IS NOT NULL").selectExpr(
        "file_path", "problem AS reason"
    )
