"""Unit tests for column expressions. The malformed strings are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, struct

from delaylens.functions import numbers, parsing, text, times
from tests.builders import MICROSECOND, at, table
from tests.comparing import records


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies an expression to values of one data type and maps each input to its result."""

    def evaluate(expression, data_type, values):
        df = table(spark, f"value {data_type}", [(value,) for value in values])
        results = records(df.select(expression(col("value")).alias("result")))
        return {
            value: row["result"] for value, row in zip(values, results, strict=True)
        }

    return evaluate


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = {"1.5": 1.5, " -2 ": -2.0, "+.5": 0.5, "3.": 3.0, "1e3": 1000.0, "007": 7.0}
    invalid = [
        "1,5",
        "",
        "-",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1f",
        "2d",
        "0x1p3",
        "1 2",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.parse_number, "string", expected) == expected


def test_nan_and_infinities_become_null(evaluate):
    results = evaluate(
        parsing.finite, "double", [math.nan, math.inf, -math.inf, None, -1e308, 0.0]
    )
    assert list(results.values()) == [None, None, None, None, -1e308, 0.0]


def test_parse_iso_time_defaults_to_utc_without_offset(evaluate):
    valid = {
        "2025-10-06T10:00:00Z": at("10:00"),
        "2025-10-06 10:00:00": at("10:00"),
        "2025-10-06T10:00": at("10:00"),
        "2025-10-06T12:00+02:00": at("10:00"),
        "2025-10-06T06:30:00-0330": at("10:00"),
        "2025-10-06T10:00:00.000001+00:00": at("10:00") + MICROSECOND,
    }
    invalid = [
        "2025-10-06",
        "2025",
        "10:00:00",
        "2025-02-30T10:00:00Z",
        "2025-10-06T25:00:00",
        "now",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.parse_iso_time, "string", expected) == expected


def test_parse_day_first_time_returns_null_for_invalid_timestamps(evaluate):
    invalid = [
        "31.11.2025 10:00",
        "06.10.2025 24:00",
        "6.10.2025 10:00",
        "2025-10-06 10:00",
        "06.10.2025",
        None,
    ]
    expected = {"06.10.2025 10:00": at("10:00")} | dict.fromkeys(invalid)
    assert evaluate(parsing.parse_day_first_time, "string", expected) == expected


def test_parse_flag_accepts_digits_only_when_enabled(evaluate):
    expected = {
        "true": True,
        " FALSE\n": False,
        "1": True,
        "0": False,
        "yes": None,
        "t": None,
        "": None,
        None: None,
    }
    assert evaluate(parsing.parse_flag, "string", expected) == expected
    strict = evaluate(
        lambda flag: parsing.parse_flag(flag, digits=False), "string", expected
    )
    assert strict == expected | {"1": None, "0": None}


def test_decode_text_falls_back_from_utf8_to_latin1(evaluate):
    encoded = ["Zoë".encode(encoding) for encoding in ("utf-8", "utf-8-sig", "latin-1")]
    expected = dict.fromkeys(encoded, "Zoë") | {b"": ""}
    assert evaluate(text.decode_text, "binary", expected) == expected


def test_file_safe_replaces_only_listed_characters(evaluate):
    expected = {
        "MÜHLE, Süd/Öst": "muehle_sued_oest",
        "Prés à Vève": "pres_a_veve",
        "Çà & Lô.": "ça_&_lô.",
    }
    assert evaluate(text.file_safe, "string", expected) == expected


def test_dst_end_repeats_local_time_without_affecting_durations(evaluate):
    before = at("00:30", day=20)
    after = at("01:30", day=20)
    assert set(evaluate(times.local_clock, "timestamp", [before, after]).values()) == {
        datetime(2025, 10, 26, 2, 30)
    }
    elapsed = evaluate(
        lambda end: times.minutes_between(lit(before), end), "timestamp", [after, None]
    )
    assert elapsed == {after: 60.0, None: None}


def test_calendar_fields_roll_over_at_local_midnight(evaluate):
    def build_calendar_struct(timestamp):
        return struct(
            *(
                column.alias(name)
                for name, column in times.calendar_fields(timestamp).items()
            )
        )

    expected = {
        at("22:00", day=4) - MICROSECOND: (date(2025, 10, 10), 23, "Friday", False),
        at("22:00", day=4): (date(2025, 10, 11), 0, "Saturday", True),
        at("22:30", day=20): (date(2025, 10, 26), 23, "Sunday", True),
        None: (None, None, None, None),
    }
    assert {
        key: tuple(row.values())
        for key, row in evaluate(build_calendar_struct, "timestamp", expected).items()
    } == expected


def test_utc_timestamps_round_trip_and_format_without_fractional_seconds(evaluate):
    timestamps = [at("10:00:59.999999"), at("23:59:59.5", day=-25_000)]
    round_trip = evaluate(
        lambda timestamp: times.from_utc_ntz(times.to_utc_ntz(timestamp)),
        "timestamp",
        timestamps,
    )
    assert list(round_trip.values()) == timestamps
    formatted = evaluate(times.utc_text, "timestamp", timestamps)
    assert list(formatted.values()) == [
        f"{timestamp:%Y-%m-%d %H:%M:%S}" for timestamp in timestamps
    ]


def test_time_bucket_floors_pre_epoch_timestamps(evaluate):
    epoch = datetime.fromisoformat("1970-01-01T00:00+00:00")
    expected = {epoch - MICROSECOND: -1, epoch: 0, epoch + timedelta(hours=1): 1}
    assert (
        evaluate(
            lambda timestamp: times.time_bucket(timestamp, timedelta(hours=1)),
            "timestamp",
            expected,
        )
        == expected
    )


def test_day_period_bounds_are_inclusive(evaluate):
    boundary_hours = {
        "off_peak": (5, 19),
        "morning_peak": (6, 8),
        "daytime": (9, 15),
        "evening_peak": (16, 18),
    }
    expected = {
        hour: period for period, bounds in boundary_hours.items() for hour in bounds
    } | {None: "missing"}
    assert evaluate(times.day_period, "int", expected) == expected


def test_improvement_pct_is_null_for_zero_baseline(evaluate):
    expected = {1.0: 50.0, 0.25: -100.0, 0.0: None}
    assert (
        evaluate(
            lambda baseline: numbers.improvement_pct(baseline, lit(0.5)),
            "double",
            expected,
        )
        == expected
    )
