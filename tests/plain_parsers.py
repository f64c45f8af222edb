"""The input formats read with Python's standard library, one document at a time, to compare the sources with."""

import csv
import io
import math
import re
from datetime import datetime, timezone
from xml.etree import ElementTree


def number(text: str | None) -> float | None:
    """A finite number, or none."""
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def instant(text: str | None) -> datetime | None:
    """An ISO date and time, in UTC unless it has an offset, or none."""
    try:
        parsed = datetime.fromisoformat(
            text if re.match(r"[\d-]{10}[T ]\d\d:", text) else ""
        )
    except (TypeError, ValueError):
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def flag(text: str | None) -> bool | None:
    """A boolean written as a word or a digit, or none."""
    return {"true": True, "1": True, "false": False, "0": False}.get(
        (text or "").strip().lower()
    )


def cast_record(record: dict, schema: dict[str, str]) -> dict:
    """The fields of ``schema`` in their types; absent and empty ones are none."""
    parsers = {
        "string": lambda text: text or None,
        "double": number,
        "timestamp": instant,
        "boolean": flag,
    }
    return {name: parsers[kind](record.get(name)) for name, kind in schema.items()}


def parse_csv(content: bytes) -> tuple[list[str], list[dict]]:
    """The header and the records of a UTF-8 CSV file."""
    lines = [
        fields
        for fields in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if fields
    ]
    header, *records = lines or [[]]
    return header, [dict(zip(header, fields)) for fields in records]


def parse_xml_response(response: dict) -> ElementTree.Element | None:
    """The body of a successful, well-formed response with its namespaces removed, or none."""
    try:
        root = ElementTree.fromstring(response["body"] or "")
    except ElementTree.ParseError:
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root if response["http_status"] == 200 else None
