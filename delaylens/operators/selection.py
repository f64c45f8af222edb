"""Deduplicate rows by key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``.

    Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle. Each map task
    emits one row per key, so even a heavily skewed key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for breaking ties independently of input order."""
    return [asc_nulls_last(name) for name in columns]
