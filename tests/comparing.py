"""Compare tables regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from delaylens.schemas import TABLE_SCHEMAS

Rows = DataFrame | Iterable[Mapping]


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dictionary keyed by ``key_columns``, asserting that the key is unique."""
    rows = records(df)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_columns} is not unique"
    return by_key


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both sides have the same columns and the same rows, in any order."""
    actual_rows, expected_rows = (
        records(side) if isinstance(side, DataFrame) else list(side)
        for side in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_row_sort_key), sorted(expected_rows, key=_row_sort_key)
    ):
        assert set(actual_row) == set(
            expected_row
        ), f"columns differ: {set(actual_row) ^ set(expected_row)}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name], tolerance)
        }
        assert not differences, f"{differences} in {actual_row}"


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return _normalise_value(left) == _normalise_value(right)


def _normalise_value(value):
    return (
        value.astimezone(timezone.utc)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _row_sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [
        repr(_normalise_value(value))
        for value in values
        if not isinstance(value, float)
    ]
    return non_float_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]
