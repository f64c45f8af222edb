"""Parse and validate the departure and weather CSV files written by each collection run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    expr,
    regexp_extract,
    size,
    when,
)

from delaylens.functions.parsing import parse_columns
from delaylens.functions.times import minutes_between
from delaylens.operators.reshape import with_columns_no_pushdown
from delaylens.schemas import (
    DELAY,
    DEPARTURE_SNAPSHOT_SCHEMA,
    JOURNEY_KEY,
    MEASURES,
    READING_SCHEMA,
    Schema,
)
from delaylens.sources.delimited import Dialect, missing_header_columns
from delaylens.sources.tables import repartition_for_parsing

DIALECT = Dialect()
DEPARTURE_FILE_PATTERN = r"^departure_snapshot_([^/]*)\.csv\z"
WEATHER_FILE_PATTERN = r"^weather_snapshot_([^/]*)\.csv\z"

_LEAD_TIME_COLUMN = "minutes_until_departure"
_DEPARTURE_FILE_SCHEMA = {
    **DEPARTURE_SNAPSHOT_SCHEMA,
    DELAY: "double",
    _LEAD_TIME_COLUMN: "double",
}
_REQUIRED_DEPARTURE_FIELDS = (
    *JOURNEY_KEY,
    "city",
    "collection_timestamp",
    "scheduled_departure",
)
_REQUIRED_WEATHER_COLUMNS = [name for name in READING_SCHEMA if name not in MEASURES]


def path_matches(pattern: str) -> Column:
    """Check ``file_path`` against ``pattern``: :data:`DEPARTURE_FILE_PATTERN` or :data:`WEATHER_FILE_PATTERN`."""
    return col("file_path").rlike(pattern)


def extract_batch_id(pattern: str) -> Column:
    """Extract the collection run's batch ID from ``file_path``."""
    return regexp_extract("file_path", pattern, 1)


def parse_departure_records(snapshot_files_df: DataFrame) -> DataFrame:
    """Parse departure files into typed rows, computing the lead time for files that lack that column."""
    files_df = _open(snapshot_files_df, DEPARTURE_FILE_PATTERN).withColumn(
        "has_lead", array_contains("header", _LEAD_TIME_COLUMN)
    )
    records_df = DIALECT.records(
        files_df,
        ["source_file", "has_lead"],
        {name: [name] for name in _DEPARTURE_FILE_SCHEMA},
    )
    computed_lead_time = minutes_between("collection_timestamp", "scheduled_departure")
    return (
        with_columns_no_pushdown(records_df, parse_columns(_DEPARTURE_FILE_SCHEMA))
        .withColumn(
            _LEAD_TIME_COLUMN,
            when(col("has_lead"), col(_LEAD_TIME_COLUMN)).otherwise(computed_lead_time),
        )
        .select("source_file", *_DEPARTURE_FILE_SCHEMA)
    )


def parse_weather_records(snapshot_files_df: DataFrame) -> DataFrame:
    """Parse weather files into typed readings.

    Files missing required columns and records without a valid timestamp are skipped.
    """
    lineage_columns = ["source_file", "weather_source_batch"]
    files_df = _open_weather_files(snapshot_files_df).filter(
        size("missing_columns") == 0
    )
    records_df = DIALECT.records(
        files_df, lineage_columns, {name: [name] for name in READING_SCHEMA}
    )
    typed_df = with_columns_no_pushdown(records_df, parse_columns(READING_SCHEMA))
    return typed_df.filter("reference_timestamp IS NOT NULL").select(
        *lineage_columns, *READING_SCHEMA
    )


def find_rejected_weather_files(snapshot_files_df: DataFrame) -> DataFrame:
    """Return the weather files that lack required columns, with the missing column names."""
    return (
        _open_weather_files(snapshot_files_df)
        .filter(size("missing_columns") > 0)
        .select("source_file", "missing_columns")
    )


def find_invalid_records(snapshot_files_df: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their ``header``, original ``fields`` and ``faults``.

    ``faults`` reports unparseable timestamps, numbers and booleans as ``unreadable``, and null
    required fields as ``missing``.
    """
    invalid_departures_df = _find_invalid_in_files(
        _open(snapshot_files_df, DEPARTURE_FILE_PATTERN),
        _DEPARTURE_FILE_SCHEMA,
        _REQUIRED_DEPARTURE_FIELDS,
    )
    return invalid_departures_df.union(
        _find_invalid_in_files(
            _open(snapshot_files_df, WEATHER_FILE_PATTERN),
            READING_SCHEMA,
            _REQUIRED_WEATHER_COLUMNS,
        )
    )


def _find_invalid_in_files(
    files_df: DataFrame, schema: Schema, required_columns: Sequence[str]
) -> DataFrame:
    def build_error(name: str, reason: str) -> Column:
        return expr(
            f"struct('{name}' AS column_name, '{reason}' AS problem, {name} AS raw_value)"
        )

    typed_columns = parse_columns(schema)
    errors = array(
        *(
            when(col(name).isNull(), build_error(name, "missing"))
            for name in required_columns
        ),
        *(
            when(
                col(name).isNotNull() & typed_columns[name].isNull(),
                build_error(name, "unreadable"),
            )
            for name in typed_columns
        ),
    )
    records_df = DIALECT.records(
        files_df, ["source_file", "header"], {name: [name] for name in schema}
    )
    validated_df = with_columns_no_pushdown(
        records_df, {"faults": array_compact(errors)}
    )
    record_number = col("record_number").cast("bigint")
    return validated_df.filter(size("faults") > 0).select(
        "source_file", record_number, "header", "fields", "faults"
    )


def _open(snapshot_files_df: DataFrame, pattern: str) -> DataFrame:
    return DIALECT.open(
        repartition_for_parsing(snapshot_files_df.filter(path_matches(pattern)))
    ).withColumn("source_file", col("file_path"))


def _open_weather_files(snapshot_files_df: DataFrame) -> DataFrame:
    return _open(snapshot_files_df, WEATHER_FILE_PATTERN).withColumns(
        {
            "weather_source_batch": extract_batch_id(WEATHER_FILE_PATTERN),
            "missing_columns": missing_header_columns(_REQUIRED_WEATHER_COLUMNS),
        }
    )
