"""Helpers for operators built entirely from native Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimiser constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it, even inside a lambda."""
    return transform(array(value), func)[0]
