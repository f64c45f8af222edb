"""Median imputation and standardisation of numeric features.

MLlib's ``Imputer`` approximates the median and fails on an all-null column, and its ``StandardScaler``
uses the sample standard deviation. This module derives both steps from one exact distribution per column.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count

from delaylens.operators import distribution
from delaylens.schemas import DELAY

_MIN_STDDEV = 1e-12
_SHORT_NAMES = {
    DELAY: "delay",
    "temperature_c": "temperature",
    "precipitation_mm_10min": "precipitation",
    "relative_humidity_pct": "humidity",
    "wind_speed_kmh_10min": "wind_speed",
    "wind_gust_kmh": "wind_gust",
    "station_pressure_hpa": "pressure",
}


def standardised_name(column: str) -> str:
    """Return the name of a feature's standardised column."""
    return f"{_SHORT_NAMES.get(column, column)}_z"


@dataclass(frozen=True)
class ScalingParams:
    """Imputation and scaling parameters for one column; ``mean`` and ``deviation`` are post-imputation statistics."""

    column: str
    observed: int = 0
    fill: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    @property
    def varies(self) -> bool:
        """Whether the column is non-constant, ignoring floating-point noise."""
        return self.deviation >= _MIN_STDDEV

    def sql(self) -> str:
        """Return a SQL expression that imputes and standardises the column. Constant columns are only centred."""
        divisor = self.deviation if self.varies else 1.0
        return f"(coalesce(double(`{self.column}`), {self.fill!r}D) - {self.mean!r}D) / {divisor!r}D"


def count_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-column value counts, including nulls, as ``column``, ``number`` and ``count``."""
    numeric_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    return (
        numeric_df.unpivot([], list(columns), "column", "number")
        .groupBy("column", "number")
        .count()
    )


def standardise_counts(
    counts_df: DataFrame, scalings: Sequence[ScalingParams]
) -> DataFrame:
    """Convert raw counts from :func:`count_numeric_values` to value counts for each standardised ``column``."""
    name_cases = " ".join(
        f"WHEN '{scaling.column}' THEN '{standardised_name(scaling.column)}'"
        for scaling in scalings
    )
    score_cases = " ".join(
        f"WHEN '{scaling.column}' THEN {replace(scaling, column='number').sql()}"
        for scaling in scalings
    )
    standardised_df = counts_df.selectExpr(
        f"CASE `column` {name_cases} END AS `column`",
        f"CASE `column` {score_cases} END AS z",
        "count",
    )
    return distribution.value_counts(
        standardised_df, "z", by=["column"], weight="count"
    )


def fit_scalings(
    df: DataFrame, columns: Sequence[str], row_count: int
) -> list[ScalingParams]:
    """Fit scaling parameters for each of ``columns`` on ``df``, which has ``row_count`` rows."""
    return (
        fit_scalings_from_counts(count_numeric_values(df, columns), columns, row_count)
        if columns
        else []
    )


def fit_scalings_from_counts(
    counts_df: DataFrame, columns: Sequence[str], row_count: int
) -> list[ScalingParams]:
    """Fit scaling parameters from the output of :func:`count_numeric_values`."""
    summary_df = (
        distribution.value_counts(counts_df, "number", by=["column"], weight="count")
        .groupBy("column")
        .agg(
            distribution.size().alias("observed"),
            distribution.quantile(0.5).alias("median"),
            distribution.mean().alias("mean"),
            distribution.sum_squared_deviations().alias("squares"),
            (count("*") == 1).alias("is_constant"),
        )
    )
    scalings_by_column = {
        row.column: _compute_imputed_scaling(row, row_count)
        for row in summary_df.collect()
    }
    return [scalings_by_column.get(name, ScalingParams(name)) for name in columns]


def _compute_imputed_scaling(summary: Row, row_count: int) -> ScalingParams:
    """Combine the moments of the observed and median-imputed values, avoiding a pass over the imputed data."""
    if summary.is_constant:
        return ScalingParams(
            summary.column, summary.observed, fill=summary.median, mean=summary.median
        )
    imputed_fraction = 1 - summary.observed / row_count
    delta = summary.median - summary.mean
    sum_of_squares = summary.squares + delta**2 * summary.observed * imputed_fraction
    mean = summary.mean + delta * imputed_fraction
    return ScalingParams(
        summary.column,
        summary.observed,
        summary.median,
        mean,
        math.sqrt(sum_of_squares / row_count),
    )
