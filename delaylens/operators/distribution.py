"""Exact quantiles, ranks and moments computed from a frequency table.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module counts
rows per value first, so skewed groups and values are partially aggregated before the shuffle, and
then ranks the distinct values with a blockwise running total. Every group statistic is a regular
aggregate over the resulting table::

    value_counts(df, "delay", by=["city"]).groupBy("city").agg(size(), mean(), quantile(0.9))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
)

from delaylens.functions.numbers import percentage
from delaylens.operators.lookup import broadcast_if_small, join_lookup
from delaylens.operators.ordering import magnitude_bucket, with_running_total

WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9
_BUCKETS_PER_DOUBLING = 4


def value_counts(
    df: DataFrame, value_col: str, *, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Build a frequency table with one row per group and distinct non-null ``value``.

    ``ties`` counts the rows with that value and ``before`` the rows with a smaller one. ``group_size`` and
    ``group_sum`` are the group's row count and sum. ``weight`` optionally names a column of frequency weights.
    """
    value, frequency = col("value"), col("ties")
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*by, col(value_col).alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("ties"))
    )
    sums = {"group_size": frequency, "group_sum": frequency * value.cast("double")}
    return with_running_total(
        counts,
        frequency,
        order=[value],
        block=magnitude_bucket(value),
        by=by,
        group_sums=sums,
    )


def size(condition: Column | None = None) -> Column:
    """Return an aggregate that counts rows, optionally only those whose ``value`` meets ``condition``."""
    frequency = col("ties") if condition is None else when(condition, col("ties"))
    return coalesce(F.sum(frequency), lit(0))


def share_pct(condition: Column) -> Column:
    """Return an aggregate for the percentage of rows whose ``value`` meets ``condition``."""
    return percentage(size(condition), size())


def mean() -> Column:
    """Return an aggregate for the arithmetic mean."""
    return expr("max(group_sum / group_size)")


def sum_squared_deviations() -> Column:
    """Return an aggregate for the sum of squared deviations from the mean."""
    return expr("sum(ties * pow(value - group_sum / group_size, 2))")


def quantile(q: float) -> Column:
    """Return an aggregate for quantile ``q``, linearly interpolated at sorted position ``q * (n - 1)``."""
    position = q * (col("group_size") - 1)
    lower = F.max(when(col("before") <= floor(position), col("value")))
    upper = F.max(when(col("before") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def value_counts_near_quantile(
    df: DataFrame, value_col: str, q: float, *, by: Sequence[str] = ()
) -> DataFrame:
    """Build cheaper :func:`value_counts` for high-cardinality data, valid only for the exact :func:`quantile` ``q``.

    Coarse bucket counts give lower and upper bounds on each group's quantile. Values are clipped to those
    bounds, which preserves the ranks between them and leaves few distinct values to shuffle and sort.
    """
    value, size = col(value_col), col("size")
    non_null_df = df.dropna(subset=[value_col])
    buckets = non_null_df.groupBy(
        *by, magnitude_bucket(value, _BUCKETS_PER_DOUBLING)
    ).agg(
        count("*").alias("size"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    window = Window.partitionBy(*by)
    ranks = {
        "before": F.sum(size).over(window.orderBy("low")) - size,
        "position": q * (F.sum(size).over(window) - 1),
    }
    bounds = broadcast_if_small(
        buckets.withColumns(ranks)
        .filter("before <= ceil(position) AND before + size > floor(position)")
        .groupBy(*by)
        .agg(F.min("low").alias("_low"), F.max("high").alias("_high"))
    )
    joined = (
        join_lookup(non_null_df, bounds, by) if by else non_null_df.crossJoin(bounds)
    )
    return value_counts(
        joined.withColumn(value_col, least(greatest(value, "_low"), "_high")),
        value_col,
        by=by,
    )


def average_rank() -> Column:
    """Return the 1-based rank of each value in a frequency table, using the average rank for ties."""
    return expr("before + (ties + 1) / 2")


def centred_rank() -> Column:
    """Return the average rank of each value in a frequency table minus the mean rank of its group."""
    return average_rank() - expr("(group_size + 1) / 2")


def compute_box_statistics(
    df: DataFrame, value_col: str, *, by: Sequence[str]
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of a Tukey box plot for each group."""
    counts = value_counts(df, value_col, by=by)
    quartiles = counts.groupBy(*by).agg(
        *(quantile(quartile / 4).alias(f"q{quartile}") for quartile in (1, 2, 3))
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_distance = WHISKER_IQR_MULTIPLIER * (q3 - q1) + _FENCE_TOLERANCE
    is_low_outlier = value < q1 - fence_distance
    is_high_outlier = value > q3 + fence_distance
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        join_lookup(counts, quartiles, by)
        .groupBy(*by, "group_size", "q1", "q2", "q3")
        .agg(
            least(F.min(inlier_value), q1).alias("whisker_low"),
            greatest(F.max(inlier_value), q3).alias("whisker_high"),
            size(is_low_outlier).alias("outliers_low"),
            size(is_high_outlier).alias("outliers_high"),
        )
        .withColumnRenamed("group_size", "observations")
    )


def compute_histogram(
    df: DataFrame, value: Column, *, bins: int, ticks_per_unit: int
) -> DataFrame:
    """Compute an equal-width histogram of ``value`` from its minimum to its maximum, including empty bins.

    Values are rounded to integer ticks and binned by integer division, so a value on a bin edge
    always falls into the upper bin; only the last bin includes its upper edge. If all values are
    equal, the range is padded by half a unit on each side.
    """
    tick = rint(value * ticks_per_unit).alias("tick")
    counts = (
        df.groupBy(tick)
        .count()
        .dropna()
        .selectExpr("CAST(tick AS DECIMAL(30)) AS tick", "count")
    )
    padding = when(
        F.min("tick") == F.max("tick"), expr(f"{ticks_per_unit} * 0.5")
    ).otherwise(0)
    extent = counts.filter("count > 0").agg(
        (F.min("tick") - padding).alias("low"),
        (F.max("tick") - F.min("tick") + 2 * padding).alias("span"),
    )
    low = extent.select("low").scalar()
    span = extent.select("span").scalar()
    bin_id = least(
        call_function("div", (col("tick") - low) * bins, span) + 1, lit(bins)
    )
    bin_counts = (
        counts.withColumn("bin", bin_id.cast("int"))
        .groupBy("bin")
        .agg(F.sum("count").alias("observations"))
    )

    def bin_edge(edge_index: Column) -> Column:
        return (col("low") * bins + col("span") * edge_index).cast("double") / (
            bins * ticks_per_unit
        )

    return (
        extent.dropna()
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            "bin",
            bin_edge(col("bin") - 1).alias("bin_low"),
            bin_edge(col("bin")).alias("bin_high"),
        )
        .join(bin_counts, "bin", "left")
        .fillna({"observations": 0})
    )
