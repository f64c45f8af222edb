"""Column names and types of the tables that the library reads and writes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

JOURNEY_KEY = ("operating_day", "journey_ref", "station_id")
READING_KEY = ("city", "weather_station_abbr", "reference_timestamp")
DELAY = "predicted_delay_minutes"
DELAYED = "is_predicted_delayed_5min"
DELAY_THRESHOLD_MINUTES = 5
MEASURES = (
    "temperature_c",
    "precipitation_mm_10min",
    "relative_humidity_pct",
    "wind_speed_kmh_10min",
    "wind_gust_kmh",
    "station_pressure_hpa",
)
MISSING_LABEL = "<missing>"

DEPARTURE_SNAPSHOT_SCHEMA = {
    "batch_id": "string",
    "collection_timestamp": "timestamp",
    "city": "string",
    "station_type": "string",
    "station_id": "string",
    "station_name": "string",
    "stop_point_ref": "string",
    "operating_day": "string",
    "journey_ref": "string",
    "transport_mode": "string",
    "product_category": "string",
    "public_code": "string",
    "line": "string",
    "train_number": "string",
    "origin": "string",
    "destination": "string",
    "planned_platform": "string",
    "estimated_platform": "string",
    "scheduled_departure": "timestamp",
    "estimated_departure": "timestamp",
    "cancelled": "boolean",
}

READING_SCHEMA = {
    "city": "string",
    "weather_station_abbr": "string",
    "weather_station_name": "string",
    "reference_timestamp": "timestamp",
    **dict.fromkeys(MEASURES, "double"),
}
WEATHER_SNAPSHOT_SCHEMA = {
    "batch_id": "string",
    "collection_timestamp": "timestamp",
    **READING_SCHEMA,
}
SOURCED_READING_SCHEMA = {
    **READING_SCHEMA,
    "weather_source_type": "string",
    "weather_source_batch": "string",
}

OBSERVATION_SCHEMA = {
    **DEPARTURE_SNAPSHOT_SCHEMA,
    DELAY: "double",
    "minutes_until_departure": "double",
    DELAYED: "boolean",
    "date": "date",
    "hour": "int",
    "weekday": "string",
    "weekend": "boolean",
}
ANALYSIS_DATASET_SCHEMA = {
    **OBSERVATION_SCHEMA,
    **SOURCED_READING_SCHEMA,
    "weather_matched": "boolean",
    "weather_time_gap_minutes": "double",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "departure_snapshots": DEPARTURE_SNAPSHOT_SCHEMA,
    "weather_snapshots": WEATHER_SNAPSHOT_SCHEMA,
    "board_responses": {
        "request_id": "bigint",
        "batch_id": "string",
        "station_id": "string",
        "collection_timestamp": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "place_responses": {
        "search_id": "bigint",
        "search_name": "string",
        "http_status": "int",
        "body": "string",
    },
    "weather_files": {
        "file_path": "string",
        "collection_timestamp": "timestamp",
        "content": "binary",
    },
    "snapshot_files": {"file_path": "string", "content": "binary"},
    "collection_manifest": {
        "departure_file": "string",
        "weather_file": "string",
        "archived_at": "timestamp",
    },
    "recorded_inputs": {"file_path": "string", "sha256": "string"},
    "stops": {
        "station_id": "string",
        "city": "string",
        "station_type": "string",
        "station_name": "string",
    },
    "weather_stations": {
        "weather_station_abbr": "string",
        "city": "string",
        "weather_station_name": "string",
    },
    "hub_coordinates": {
        "city": "string",
        "latitude": "string",
        "longitude": "string",
        "reference_stop": "string",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
    },
}

# Input columns are optional unless they identify a row or hold its event timestamps.
_REQUIRED_DEPARTURE_COLUMNS = (
    *JOURNEY_KEY,
    "city",
    "collection_timestamp",
    "scheduled_departure",
    "estimated_departure",
)
OPTIONAL_COLUMNS = {
    "departure_snapshots": tuple(
        name
        for name in DEPARTURE_SNAPSHOT_SCHEMA
        if name not in _REQUIRED_DEPARTURE_COLUMNS
    ),
    "weather_snapshots": ("collection_timestamp", *MEASURES),
}


class InputError(ValueError):
    """Raised when the input is invalid or insufficient for the requested job."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], label: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`InputError` listing all missing required columns."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise InputError(
            f"{label} lacks required columns: {', '.join(missing_columns)}"
        )
    return df
