"""Select files to archive and validate archived inputs before analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sha2,
    when,
    xxhash64,
)

from delaylens.functions.text import file_safe
from delaylens.operators.lookup import broadcast_if_small, join_lookup
from delaylens.operators.reshape import union_by_name
from delaylens.operators.small import fill_missing_labels
from delaylens.sources.snapshot_files import (
    DEPARTURE_FILE_PATTERN,
    DIALECT,
    WEATHER_FILE_PATTERN,
    path_matches,
    extract_batch_id,
)
from delaylens.sources.tables import repartition_for_parsing
from delaylens.sources.weather_files import is_download
from delaylens.sources.xml_records import HTTP_OK
from delaylens.storage.scratch import materialize

RUN_COUNT_COLUMNS = (
    "departure_rows",
    "departure_cities",
    "departure_stations",
    "weather_rows",
    "weather_cities",
)
INPUT_GROUPS = ("departures", "weather", "coordinates")

_TASKS_PER_RUN = 256


def build_response_files(board_responses: DataFrame, stops: DataFrame) -> DataFrame:
    """Assign each successful response the path ``RUN/CITY_TYPE_STOP.xml`` and keep the latest response per path.

    Each successful response body is shuffled once and returned as ``content``. Each run is hashed into a
    fixed number of buckets: a single task would be a bottleneck for a large run, while using all tasks
    would make every one of them create the run's directory.
    """
    file_stem = concat_ws(
        "_", file_safe(col("city")), "station_type", file_safe(col("station_name"))
    )
    successful = board_responses.filter(
        (col("http_status") == HTTP_OK) & col("body").isNotNull()
    )
    responses = join_lookup(
        successful, stops.select("station_id", file_stem.alias("name")), ["station_id"]
    ).dropna(subset="name")
    file_window = Window.partitionBy("batch_id", "share", "name")
    latest_first = file_window.orderBy(desc("collection_timestamp"), desc("request_id"))
    unbounded_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        responses.withColumn("share", pmod(xxhash64("name"), lit(_TASKS_PER_RUN)))
        .repartition("batch_id", "share")
        .withColumns(
            {
                "place": row_number().over(latest_first),
                "responses": count("*").over(unbounded_window),
            }
        )
        .filter("place = 1")
        .selectExpr(
            "concat(batch_id, '/', name, '.xml') AS file_path",
            "request_id",
            "responses",
            "bigint(octet_length(body)) AS byte_count",
            "binary(body) AS content",
        )
    )


def filter_files_by_runs(snapshot_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter ``snapshot_files`` to those listed as a ``departure_file`` or ``weather_file`` in ``runs``."""
    paths = runs.select(
        explode(array("departure_file", "weather_file")).alias("file_path")
    )
    return snapshot_files.join(broadcast_if_small(paths), "file_path", "left_semi")


def decide_archive_status(snapshot_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each run as ``already_archived``, ``refused`` or ``archived``, with counts for ``archived`` runs.

    A run is refused unless both its files exist and contain at least one record. Only the files of pending
    runs are parsed, so the cost scales with the new runs rather than the size of the archive.
    """

    def select_run_paths(pattern: str, output_col: str) -> DataFrame:
        matching_files = snapshot_files.filter(path_matches(pattern))
        return matching_files.select(
            extract_batch_id(pattern).alias("run"), col("file_path").alias(output_col)
        )

    runs = materialize(
        select_run_paths(DEPARTURE_FILE_PATTERN, "departure_file")
        .join(select_run_paths(WEATHER_FILE_PATTERN, "weather_file"), "run", "left")
        .join(
            manifest.select("departure_file", lit(True).alias("listed")),
            "departure_file",
            "left",
        )
    )
    pending_runs = runs.filter("listed IS NULL AND weather_file IS NOT NULL")
    run_counts = _compute_run_counts(
        filter_files_by_runs(repartition_for_parsing(snapshot_files), pending_runs)
    )
    status = (
        when(col("listed"), "already_archived")
        .when(col("departure_rows").isNull(), "refused")
        .otherwise("archived")
    )
    valid_runs = run_counts.filter("departure_rows > 0 AND weather_rows > 0")
    return runs.join(valid_runs, "run", "left").select(
        "departure_file", "weather_file", status.alias("status"), *RUN_COUNT_COLUMNS
    )


def _compute_run_counts(files: DataFrame) -> DataFrame:
    """Count records, distinct cities and stops in each run's two files; a count is null if its column is missing."""
    is_departures = path_matches(DEPARTURE_FILE_PATTERN)
    file_metadata = {
        "run": when(is_departures, extract_batch_id(DEPARTURE_FILE_PATTERN)).otherwise(
            extract_batch_id(WEATHER_FILE_PATTERN)
        ),
        "is_departures": is_departures,
        "has_city": array_contains("header", "city"),
        "has_station_id": array_contains("header", "station_id"),
    }
    opened_files = DIALECT.open(files).withColumns(file_metadata)
    records = DIALECT.records(
        opened_files,
        list(file_metadata),
        {"city": ["city"], "station_id": ["station_id"]},
    )

    def count_distinct_in_file(column: str, in_file: Column) -> Column:
        return when(
            bool_or(in_file & col(f"has_{column}")),
            count_distinct(when(in_file, col(column))),
        )

    in_departure_file = col("is_departures")
    in_weather_file = ~col("is_departures")
    return records.groupBy("run").agg(
        count_if(in_departure_file).alias("departure_rows"),
        count_distinct_in_file("city", in_departure_file).alias("departure_cities"),
        count_distinct_in_file("station_id", in_departure_file).alias(
            "departure_stations"
        ),
        count_if(in_weather_file).alias("weather_rows"),
        count_distinct_in_file("city", in_weather_file).alias("weather_cities"),
    )


def select_input_files(
    snapshot_files: DataFrame, weather_files: DataFrame
) -> DataFrame:
    """Return the analysis input files tagged with their ``input_group``, excluding unrecognised files."""
    group = when(path_matches(DEPARTURE_FILE_PATTERN), "departures").when(
        path_matches(WEATHER_FILE_PATTERN), "weather"
    )
    snapshots = snapshot_files.withColumns(
        {"input_group": group, "is_snapshot": lit(True)}
    )
    downloads = weather_files.filter(is_download()).selectExpr(
        "file_path", "content", "'weather' AS input_group", "false AS is_snapshot"
    )
    return union_by_name([snapshots.filter("input_group IS NOT NULL"), downloads])


def compute_input_digests(
    snapshot_files: DataFrame, weather_files: DataFrame
) -> DataFrame:
    """Compute the ``sha256`` of each file from :func:`select_input_files` without shuffling its content."""
    return select_input_files(snapshot_files, weather_files).select(
        "file_path", sha2("content", 256).alias("sha256")
    )


def readiness(file_sizes: DataFrame, hub_coordinates: DataFrame) -> DataFrame:
    """Report whether each input group has at least one entry and no empty files, based on ``byte_count``."""
    entries = union_by_name(
        [file_sizes, hub_coordinates.select(lit("coordinates").alias("input_group"))]
    )
    group_stats = entries.groupBy("input_group").agg(
        count("*").alias("entries"),
        count_if(col("byte_count") == 0).alias("empty_files"),
        F.max(when(col("is_snapshot"), col("file_path"))).alias("newest_snapshot"),
    )
    all_groups = fill_missing_labels(
        group_stats, "input_group", INPUT_GROUPS, {"entries": 0, "empty_files": 0}
    )
    return all_groups.withColumn("ready", expr("entries > 0 AND empty_files = 0"))
