"""Builders for small test rows and tables. All places, journeys and readings are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from delaylens.operators.small import create_local_dataframe
from delaylens.schemas import DEPARTURE_SNAPSHOT_SCHEMA, MEASURES, TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
MICROSECOND = timedelta(microseconds=1)
NO_MEASURES = dict.fromkeys(MEASURES)


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return the UTC timestamp at ``time_of_day``, ``day`` days after Monday, 6 October 2025."""
    return datetime.fromisoformat(f"2025-10-06T{time_of_day}").replace(
        tzinfo=timezone.utc
    ) + timedelta(days=day)


def minutes(count: float) -> timedelta:
    """Return a duration of ``count`` minutes."""
    return timedelta(minutes=count)


def departure(
    journey_ref: str | None = "J1",
    collected: datetime = at("10:00"),
    lead: timedelta = minutes(10),
    delay: float | None = 1.0,
    **overrides,
) -> dict:
    """Build a board row collected ``lead`` before its scheduled departure, with an estimated ``delay`` in minutes."""
    scheduled = collected + lead
    return {
        **dict.fromkeys(DEPARTURE_SNAPSHOT_SCHEMA),
        "batch_id": f"{collected:%Y%m%d_%H%M%S}",
        "collection_timestamp": collected,
        "city": "Aldon",
        "station_type": "rail",
        "station_id": "S1",
        "station_name": "Aldon Central",
        "operating_day": f"{scheduled:%Y-%m-%d}",
        "journey_ref": journey_ref,
        "transport_mode": "rail",
        "product_category": "Express",
        "scheduled_departure": scheduled,
        "estimated_departure": None if delay is None else scheduled + minutes(delay),
        **overrides,
    }


def reading(measured_at: datetime | None = at("09:50"), **overrides) -> dict:
    """Build a fully populated ``weather_snapshots`` row with its own collection run."""
    collected = (measured_at or at("00:00")) + minutes(7)
    return {
        "batch_id": f"{collected:%Y%m%d_%H%M%S}",
        "collection_timestamp": collected,
        "city": "Aldon",
        "weather_station_abbr": "ALD",
        "weather_station_name": "Aldon Hill",
        "reference_timestamp": measured_at,
        **dict(zip(MEASURES, (12.5, 0.0, 70.0, 9.0, 15.0, 960.0))),
        **overrides,
    }


def history(
    days: int, runs_per_day: int, rows_per_run: int, seed: int = 1
) -> dict[str, list[dict]]:
    """Generate input tables with missing data and long-tailed delays driven by mode, city, evening peak and rain."""
    rng = random.Random(seed)
    city_effects = {"Aldon": 0.0, "Brisk": 0.8, "Côte": 0.3}
    mode_effects = {"rail": 0.0, "bus": 2.0, "tram": 1.0, None: 1.0}
    departures, readings = [], []
    for run in range(days * runs_per_day):
        day, run_of_day = divmod(run, runs_per_day)
        collected = at("04:00", day) + run_of_day * timedelta(hours=16) / runs_per_day
        rain = {city: rng.choice([0.0, 0.0, 0.4, 1.2]) for city in city_effects}
        readings += [
            reading(
                collected - minutes(10),
                city=city,
                weather_station_abbr=city[:1] * 3,
                precipitation_mm_10min=rain[city],
                temperature_c=rng.choice([None, math.nan, *range(-2, 20)]),
                relative_humidity_pct=round(
                    60 + 25 * rain[city] + rng.uniform(0, 5), 1
                ),
            )
            for city in city_effects
            if rng.random() < 0.95
        ]
        for journey in range(rows_per_run):
            city, mode = (
                rng.choice(list(city_effects)),
                rng.choices(list(mode_effects), [10, 10, 10, 1])[0],
            )
            base_delay = (
                city_effects[city]
                + mode_effects[mode]
                + 1.5 * rain[city]
                + (14 <= collected.hour <= 16)
            )
            delay = round(
                base_delay
                + rng.gauss(-0.5, 0.3)
                + (rng.random() < 0.02) * rng.uniform(3, 9),
                1,
            )
            departures.append(
                departure(
                    f"J{run_of_day}-{journey}",
                    collected,
                    delay=delay,
                    city=city,
                    transport_mode=mode,
                )
            )
    return {
        "departure_snapshots": departures,
        "weather_snapshots": readings,
        "weather_files": [],
        "weather_stations": [],
        "hub_coordinates": [
            {
                "city": "Aldon",
                "latitude": "47.1",
                "longitude": "8.2",
                "reference_stop": "Central",
            }
        ],
    }


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"name string, size int"``."""
    schema = dict(column.split() for column in schema_ddl.split(", "))
    return create_local_dataframe(
        spark, (dict(zip(schema, row)) for row in rows), schema
    )


def input_table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``; missing fields are null."""
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[name])


def write_rows(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the schema of the input table ``name``."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables by name and return their data folder."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(TABLE_SCHEMAS[name])
    ).to_pylist()
