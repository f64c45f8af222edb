"""Backward as-of join: match each row to the latest context row at or before its timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from delaylens.functions.times import to_micros, micros_between, time_bucket
from delaylens.operators.lookup import join_lookup
from delaylens.operators.reshape import union_by_name

BUCKET_WIDTH = timedelta(hours=1)


def asof_join(
    left_df: DataFrame,
    context_df: DataFrame,
    *,
    on: Sequence[str],
    time: str,
    context_time: str,
    tolerance: timedelta | None = None,
    prefer_greatest: Sequence[str] = (),
    bucket_width: timedelta = BUCKET_WIDTH,
) -> DataFrame:
    """Join each ``left_df`` row to the latest ``context_df`` row with the same key at or before its timestamp.

    ``tolerance`` is inclusive. Timestamp ties are broken by the greatest ``prefer_greatest`` values,
    then by the remaining context columns. Unmatched rows, including those with a null key or
    timestamp, get null context columns; no rows are added or dropped.

    To avoid generating candidate pairs, the distinct timestamps of both sides are unioned into one
    timeline and the context is forward-filled. The timeline is partitioned into buckets of ``bucket_width``
    to spread hot keys across tasks, and duplicate rows are aggregated before the first shuffle.
    """
    context_cols = [name for name in context_df.columns if name not in on]
    conflicting_cols = sorted(set(context_cols) & set(left_df.columns))
    if conflicting_cols:
        raise ValueError(
            f"Both sides of the as-of join have the columns {', '.join(conflicting_cols)}"
        )

    context_struct = struct(
        *dict.fromkeys([context_time, *prefer_greatest, *context_cols])
    )
    context_events_df = context_df.select(
        *on, col(context_time).alias(time), context_struct.alias("_context")
    )
    left_events_df = left_df.select(*on, time, lit(True).alias("_asked"))
    timeline_df = _deduplicate_timeline(
        union_by_name([context_events_df, left_events_df]).dropna(subset=[*on, time]),
        *on,
        time,
    )
    if tolerance is not None and tolerance <= bucket_width:
        bucketed_df = _bucket_with_overlap(timeline_df, time, tolerance, bucket_width)
    else:
        bucketed_df = _bucket_with_carry_forward(timeline_df, on, time, bucket_width)

    fill_window = (
        Window.partitionBy(*on, "_slice")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches_df = bucketed_df.withColumn(
        "_context", last("_context", ignorenulls=True).over(fill_window)
    ).filter("_asked")
    if tolerance is not None:
        matches_df = matches_df.filter(
            micros_between(col("_context")[context_time], time) <= to_micros(tolerance)
        )
    return join_lookup(
        left_df,
        matches_df.select(*on, time, *(f"_context.{name}" for name in context_cols)),
        [*on, time],
    )


def _deduplicate_timeline(events_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per key with the highest-ranked context and a flag for whether any left row needs a match."""
    return events_df.groupBy(*key_cols).agg(
        F.max("_asked").alias("_asked"), F.max("_context").alias("_context")
    )


def _bucket_with_overlap(
    timeline_df: DataFrame, time: str, tolerance: timedelta, width: timedelta
) -> DataFrame:
    """Assign time buckets, replicating each context row into the next bucket if it is within ``tolerance`` of it."""
    first_bucket = time_bucket(time, width)
    last_bucket = time_bucket(
        timestamp_micros(unix_micros(time) + to_micros(tolerance)), width
    )
    buckets = sequence(
        first_bucket,
        when(col("_context").isNull(), first_bucket).otherwise(last_bucket),
    )
    exploded_df = timeline_df.withColumn("_slice", explode(buckets))
    return exploded_df.withColumn(
        "_asked", col("_asked") & (col("_slice") == first_bucket)
    )


def _bucket_with_carry_forward(
    timeline_df: DataFrame, on: Sequence[str], time: str, width: timedelta
) -> DataFrame:
    """Assign time buckets and seed each with the latest context from earlier buckets.

    The per-key window processes one row per bucket, so its size is bounded by the time range.
    Seed rows have a null timestamp and therefore sort first.
    """
    bucketed_df = timeline_df.withColumn("_slice", time_bucket(time, width))
    preceding_window = (
        Window.partitionBy(*on)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        _deduplicate_timeline(bucketed_df, *on, "_slice")
        .withColumn(
            "_context", last("_context", ignorenulls=True).over(preceding_window)
        )
        .filter("_asked AND _context IS NOT NULL")
        .drop("_asked")
    )
    return union_by_name([bucketed_df, seed_df])
