"""Fit a linear regression per group using a single aggregation."""

import sys
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
    when,
)

MIN_ROWS = 50
MIN_EIGENVALUE = 1e-6

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_by_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Fit OLS per group and return ``observations``, ``fitted``, ``coefficient`` and ``r2`` for each ``feature``.

    Features and target must be finite. A feature that is constant within a group is excluded from its fit.
    A group is not fitted if it is too small, its target or all its features are constant, or its features
    are collinear. Covariances are aggregated map-side, so no task holds an entire group in memory.
    """
    columns = [*features, target]
    moments = df.groupBy(*by).agg(
        count("*").alias("observations"),
        array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
        array(
            *(covar_pop(*pair) for pair in combinations_with_replacement(columns, 2))
        ).alias("covariances"),
    )

    @arrow_udf("array<double>")
    def solve(varies: pa.Array, covariances: pa.Array) -> pa.Array:
        return pa.array(
            map(_solve_normal_equations, varies.to_pylist(), covariances.to_pylist()),
            pa.list_(pa.float64()),
        )

    fits = moments.withColumn(
        "fit", when(col("observations") >= min_rows, solve("varies", "covariances"))
    )
    return fits.select(
        "*", posexplode(lit(list(features))).alias("place", "feature")
    ).selectExpr(
        *by,
        "feature",
        "observations",
        "fit IS NOT NULL AS fitted",
        "fit[place] AS coefficient",
        "element_at(fit, -1) AS r2",
    )


def _solve_normal_equations(
    varies: list[bool], upper_triangle: list[float]
) -> list[float | None] | None:
    """Solve the normal equations on the correlation matrix, whose conditioning is independent of feature scale."""
    active_indices = np.flatnonzero(varies)
    if not varies[-1] or len(active_indices) < 2:
        return None
    covariance = np.empty((len(varies), len(varies)))
    covariance[np.triu_indices(len(varies))] = covariance.T[
        np.triu_indices(len(varies))
    ] = upper_triangle
    stddev = np.sqrt(covariance.diagonal()[active_indices])
    correlation = covariance[np.ix_(active_indices, active_indices)] / np.outer(
        stddev, stddev
    )
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(feature_corr)[0] < MIN_EIGENVALUE
    ):
        return None
    standardised_coefs = np.linalg.solve(feature_corr, target_corr)
    coefs = dict(zip(active_indices, standardised_coefs * stddev[-1] / stddev[:-1]))
    return [*map(coefs.get, range(len(varies) - 1)), standardised_coefs @ target_corr]
