"""Collection run outputs: weather snapshots, failures, run counts and per-stop collection gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    inline,
    lag,
    lit,
    size,
    struct,
    transform,
    when,
)

from delaylens.functions.numbers import count_non_null
from delaylens.functions.times import minutes_between, time_bucket
from delaylens.operators.selection import deduplicate_by_key
from delaylens.schemas import MISSING_LABEL, READING_SCHEMA
from delaylens.sources.weather_files import MEASURE_CODES, parse_readings

# A reading is provisional if any of these measures is missing.
CORE_MEASURES = (
    "temperature_c",
    "precipitation_mm_10min",
    "relative_humidity_pct",
    "wind_speed_kmh_10min",
)
COLLECTION_INTERVAL = timedelta(minutes=30)


def flag_missing_core_measures(downloads: DataFrame) -> DataFrame:
    """Set ``problem``, if not already set, on opened downloads whose header contains no core measure."""
    has_core_measure = arrays_overlap(
        "header", lit([MEASURE_CODES[name] for name in CORE_MEASURES])
    )
    return downloads.withColumn(
        "problem", coalesce("problem", when(~has_core_measure, "no core measure"))
    )


def select_latest_complete_readings(downloads: DataFrame) -> DataFrame:
    """Select each download's latest reading with the most core measures, since the newest rows are provisional."""
    core_count = col("weather_core_parameter_count")
    is_complete = core_count == len(CORE_MEASURES)
    readings = parse_readings(downloads).withColumn(
        "weather_core_parameter_count", count_non_null(CORE_MEASURES)
    )
    order_by = [core_count.desc(), desc("reference_timestamp"), desc("record_number")]
    return deduplicate_by_key(readings, ["file_path"], order_by).select(
        "file_path",
        col("weather_source_batch").alias("batch_id"),
        "collection_timestamp",
        *READING_SCHEMA,
        when(is_complete, "latest_core_complete")
        .otherwise("latest_best_available")
        .alias("weather_selection_method"),
        is_complete.alias("weather_core_complete"),
        core_count,
        minutes_between("reference_timestamp", "collection_timestamp").alias(
            "weather_age_minutes"
        ),
    )


def find_failed_downloads(downloads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return downloads with no matching row in ``snapshots``, along with the failure reason."""
    reason = coalesce("problem", lit("no reading")).alias("reason")
    files = downloads.select(
        "file_path", col("weather_source_batch").alias("batch_id"), reason
    )
    return files.join(snapshots, "file_path", "left_anti")


def failed_requests(boards: DataFrame) -> DataFrame:
    """Return failed departure board requests with their stop and failure reason."""
    failed = boards.filter("problem IS NOT NULL")
    return failed.selectExpr(
        "request_id",
        "batch_id",
        "station_id",
        "city",
        "station_name",
        "problem AS reason",
    )


def runs_without_rows(attempts: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the batch IDs present in ``attempts`` but missing from ``rows``."""
    attempted_runs, non_empty_runs = (
        df.select("batch_id").dropna().distinct() for df in (attempts, rows)
    )
    return attempted_runs.join(non_empty_runs, "batch_id", "left_anti")


def compute_run_counts(boards: DataFrame) -> DataFrame:
    """Count each run's requests, failures, stops with departures, and rows in total, per mode and per city.

    Each board emits all its counters in one pass, so the XML is parsed only once.
    """

    def build_counter(measure: str, n: Column, label: Column | None = None) -> Column:
        label = lit("all") if label is None else coalesce(label, lit(MISSING_LABEL))
        return struct(
            lit(measure).alias("measure"),
            label.alias("label"),
            n.cast("bigint").alias("n"),
        )

    def build_mode_counter(departure: Column) -> Column:
        mode = departure["transport_mode"]
        return build_counter("mode", lit(1), when(mode != "", mode))

    departure_count = size("departures")
    board_counters = array(
        build_counter("requests", lit(1)),
        build_counter("failed_requests", col("problem").isNotNull()),
        build_counter("observations", departure_count),
        build_counter("successful_stations", departure_count),
        build_counter("city", departure_count, col("city")),
    )
    return (
        boards.select(
            "batch_id",
            "station_id",
            inline(concat(board_counters, transform("departures", build_mode_counter))),
        )
        .filter("n > 0 OR measure != 'city'")
        .groupBy("batch_id", "measure", "label", "station_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("batch_id", "measure", "label")
        .agg(
            expr("sum(if(measure = 'successful_stations', least(n, 1), n))").alias("n")
        )
    )


def find_collection_gaps(departures: DataFrame) -> DataFrame:
    """Count observed and missing 30-minute buckets between each stop's first and last collection.

    Rows are deduplicated by bucket first, so each stop's sort size is bounded by the time range.
    """
    observed_slots = departures.select(
        "station_id",
        time_bucket("collection_timestamp", COLLECTION_INTERVAL).alias("slot"),
    )
    previous_slot = lag("slot").over(Window.partitionBy("station_id").orderBy("slot"))
    return (
        observed_slots.dropna()
        .distinct()
        .withColumn("missed", coalesce(col("slot") - previous_slot - 1, lit(0)))
        .groupBy("station_id")
        .agg(
            count("*").alias("half_hours_seen"),
            F.sum("missed").alias("half_hours_missed"),
            count_if(col("missed") > 0).alias("gaps"),
            F.max("missed").alias("longest_gap_half_hours"),
        )
    )
