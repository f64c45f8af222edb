"""Parse untrusted strings into typed values. Malformed input yields null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, rint, when

from delaylens.schemas import Schema

_DECIMAL_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
_ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_DAY_FIRST_PATTERN = r"^(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``1f``, ``0x1p3`` and ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. Assume UTC if it has no offset, regardless of the session time zone."""
    with_seconds = regexp_replace(text, f"^({_ISO_MINUTE_PATTERN})(?!:)", "$1:00")
    normalized = regexp_replace(
        with_seconds, rf"^{_ISO_MINUTE_PATTERN}{_SECONDS_PATTERN}\z", "$0Z"
    )
    is_full_format = text.rlike(
        rf"^{_ISO_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
    )
    is_supported_format = text.rlike(
        rf"^{_ISO_MINUTE_PATTERN}({_SECONDS_PATTERN})?{_UTC_OFFSET_PATTERN}?\z"
    )
    return (
        when(is_full_format, text)
        .when(is_supported_format, normalized)
        .try_cast("timestamp")
    )


def parse_day_first_time(text: Column) -> Column:
    """Parse ``dd.MM.yyyy HH:mm`` as a UTC timestamp. Invalid dates and times yield null."""
    iso = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1T$4:00Z")
    return when(text.rlike(_DAY_FIRST_PATTERN), iso.try_cast("timestamp"))


def parse_flag(text: Column, *, digits: bool = True) -> Column:
    """Parse ``true`` or ``false``, ignoring case and padding. If ``digits`` is set, also accept ``1`` and ``0``."""
    true_regex, false_regex = ("true|1", "false|0") if digits else ("true", "false")
    return when(text.rlike(rf"(?i)^\s*({true_regex})\s*\z"), True).when(
        text.rlike(rf"(?i)^\s*({false_regex})\s*\z"), False
    )


def _parse_int(text: Column) -> Column:
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


_PARSERS = {
    "double": parse_number,
    "int": _parse_int,
    "boolean": parse_flag,
    "timestamp": parse_iso_time,
    "date": lambda text: text.try_cast("date"),
}


def parse_columns(schema: Schema) -> dict[str, Column]:
    """Build ``withColumns`` expressions that parse string columns into the types declared in ``schema``."""
    return {
        name: _PARSERS[dtype](col(name))
        for name, dtype in schema.items()
        if dtype != "string"
    }
