"""Synthetic test rows covering boundary conditions and other edge cases."""

import math
from datetime import datetime
from pathlib import Path

from delaylens.schemas import MEASURES, TABLE_SCHEMAS
from tests.builders import (
    MICROSECOND,
    NO_MEASURES,
    at,
    departure,
    minutes,
    read_rows,
    reading,
    write_tables,
)

_NULLABLE_COLUMNS = (
    "batch_id",
    "operating_day",
    "journey_ref",
    "city",
    "collection_timestamp",
    "scheduled_departure",
)

DEPARTURES = [
    departure("shortest lead", lead=minutes(5)),
    departure("longest lead", lead=minutes(15)),
    departure("too late", lead=minutes(5) - MICROSECOND),
    departure("too early", lead=minutes(15) + MICROSECOND),
    departure("no estimate", delay=None),
    departure("equally near", at("09:58"), lead=minutes(12), delay=1),
    departure("equally near", at("10:02"), lead=minutes(8), delay=2),
    departure("split service", destination=None, cancelled=False),
    departure("split service", destination="\U0001f68b", cancelled=None),
    departure("split service", destination="Ａ", cancelled=True),
    departure("two cities", city="Brisk", lead=minutes(11)),
    departure("two cities", city="Côte"),
    *[departure("copied", delay=5)] * 300,
    *(
        departure(f"without {name}", **{name: None})
        for name in (*_NULLABLE_COLUMNS, "transport_mode", "station_type")
    ),
    departure(
        "", city="", transport_mode="", operating_day="", origin="", train_number="007"
    ),
    departure(
        "awkward text",
        transport_mode=" Rail",
        origin=' "A", \\B\\',
        destination="one\r\ntwo\n",
        delay=-12.3,
    ),
    departure("fresh weather", at("10:20")),
    departure("stale weather", at("10:20") + MICROSECOND),
    departure("weather at once", at("12:00")),
    departure("weather of the day before", at("00:05", day=1)),
    departure("first half past two", at("00:20", day=20), delay=900),
    departure("second half past two", at("01:20", day=20)),
]

READINGS = [
    reading(at("09:50")),
    reading(at("09:50"), batch_id="99999999_000000", temperature_c=math.nan),
    reading(at("10:25")),
    *[reading(at("12:00"))] * 3,
    reading(at("12:00"), weather_station_abbr="ALE", **NO_MEASURES),
    reading(at("23:50"), **dict(zip(MEASURES, [math.inf, -math.inf, -0.0]))),
    reading(at("10:00"), city="côte", weather_station_abbr="COT"),
    reading(None),
]

EVENTS = [
    dict(zip(("event_id", "user_id", "event_type", "ts"), row))
    for row in [
        (-1, -1, "view", datetime(2025, 4, 6, 3, 0)),
        (-2, -1, "view", datetime(2025, 4, 6, 3, 0)),
        (-3, -1, "purchase", datetime(2025, 4, 7, 3, 0)),
        (-3, -1, "purchase", datetime(2025, 4, 7, 3, 0)),
        (-3, -1, "purchase", datetime(2025, 4, 7, 3, 0, 0, 1)),
        (-4, -1, "purchase", None),
        (-5, None, "view", datetime(2025, 4, 7)),
        (-6, None, "purchase", datetime(2025, 4, 7)),
    ]
]


def copy_with_edge_cases(data_dir: str, out_dir: Path) -> str:
    """Copy the tables in ``data_dir`` to ``out_dir``, appending the edge-case rows."""
    edge_cases = {
        "departure_snapshots": DEPARTURES,
        "weather_snapshots": READINGS,
        "events": EVENTS,
    }
    return write_tables(
        out_dir,
        **{
            name: read_rows(data_dir, name) + edge_cases.get(name, [])
            for name in TABLE_SCHEMAS
        },
    )
