"""Column expressions for durations and calendar fields, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    get,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    to_timestamp_ntz,
    unix_micros,
    weekday,
    when,
)

LOCAL_TIMEZONE = "Europe/Zurich"
MICROS_PER_MINUTE = 60_000_000
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive range of local hours for each day period; all other hours are off-peak.
DAY_PERIODS = {"morning_peak": (6, 8), "daytime": (9, 15), "evening_peak": (16, 18)}

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed fractional minutes from ``start`` to ``end``, unaffected by DST transitions."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``instant``, counted from the Unix epoch."""
    epoch_micros = unix_micros(instant)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert ``instant`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr(_EPOCH_NTZ) + expr(_MICROSECOND) * unix_micros(instant)


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to an instant; the inverse of :func:`to_utc_ntz`."""
    since_epoch = to_timestamp_ntz(timestamp_ntz) - expr(_EPOCH_NTZ)
    return timestamp_micros(call_function("div", since_epoch, expr(_MICROSECOND)))


def utc_text(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return substring_index(to_utc_ntz(instant).cast("string"), ".", 1)


def local_clock(instant: Column | str) -> Column:
    """Convert ``instant`` to a ``TIMESTAMP_NTZ`` in local time."""
    return to_utc_ntz(_shift_to_local(instant))


def local_date(instant: Column | str) -> Column:
    """Return the local calendar date of ``instant``."""
    return date_from_unix_date(
        time_bucket(_shift_to_local(instant), timedelta(days=1)).cast("int")
    )


def weekday_name(iso_weekday: Column) -> Column:
    """Return the English name of an ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return get(lit(list(WEEKDAYS)), iso_weekday - 1)


def calendar_fields(instant: Column | str) -> dict[str, Column]:
    """Derive the local ``date``, ``hour``, ``weekday`` and ``weekend`` columns from ``instant``."""
    date = local_date(instant)
    iso_weekday = weekday(date) + 1
    return {
        "date": date,
        "hour": pmod(
            time_bucket(_shift_to_local(instant), timedelta(hours=1)), 24
        ).cast("int"),
        "weekday": weekday_name(iso_weekday),
        "weekend": iso_weekday >= 6,
    }


def day_period(hour: Column) -> Column:
    """Map a local hour to its day period name."""
    period = when(hour.isNull(), "missing")
    for name, (first_hour, last_hour) in DAY_PERIODS.items():
        period = period.when(hour.between(first_hour, last_hour), name)
    return period.otherwise("off_peak")


def _shift_to_local(instant: Column | str) -> Column:
    """Shift ``instant`` by the local UTC offset so that its UTC fields represent local time."""
    return from_utc_timestamp(instant, LOCAL_TIMEZONE)
