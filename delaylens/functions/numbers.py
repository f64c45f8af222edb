"""Arithmetic column expressions shared by the reports."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

COMPARISON_DECIMALS = 9


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(add, columns)


def count_non_null(column_names: Iterable[str]) -> Column:
    """Count the non-null values in each row across the given columns."""
    return sum_columns(col(name).isNotNull().cast("int") for name in column_names)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(100.0 * numerator, denominator)


def percentage_where(condition: Column) -> Column:
    """Aggregate function: return the percentage of rows matching ``condition``, or null if there are no rows."""
    return percentage(count_if(condition), count("*"))


def improvement_pct(baseline: Column, error: Column) -> Column:
    """Return the percentage reduction of ``error`` relative to ``baseline``, or null if the baseline is zero."""
    return percentage(baseline - error, baseline)


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error so that mathematically equal values compare equal."""
    return F.round(value, COMPARISON_DECIMALS)
