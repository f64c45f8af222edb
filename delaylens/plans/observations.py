"""Deduplicate departure board snapshots to one observation per journey and stop.

A journey appears on a stop's board in successive runs, each with an updated estimate. Counting
every row would overweight journeys that stay on a board longest, so the analysis keeps only the
estimate collected closest to ten minutes before departure.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    when,
)

from delaylens.functions.times import (
    calendar_fields,
    local_clock,
    to_micros,
    micros_between,
    minutes_between,
    time_bucket,
)
from delaylens.operators.reshape import union_by_name
from delaylens.operators.selection import deduplicate_by_key, ascending_nulls_last
from delaylens.schemas import (
    DELAY,
    DELAYED,
    DELAY_THRESHOLD_MINUTES,
    DEPARTURE_SNAPSHOT_SCHEMA,
    JOURNEY_KEY,
)

# Allowed range and target for lead time, measured from collection to scheduled departure.
MIN_LEAD_TIME = timedelta(minutes=5)
TARGET_LEAD_TIME = timedelta(minutes=10)
MAX_LEAD_TIME = timedelta(minutes=15)
LEAD_BIN_MINUTES = 5

TIMESTAMP_COLUMNS = (
    "collection_timestamp",
    "scheduled_departure",
    "estimated_departure",
)
_REQUIRED_COLUMNS = (
    *JOURNEY_KEY,
    "city",
    "collection_timestamp",
    "scheduled_departure",
)


def delay_minutes() -> Column:
    """Return estimated minus scheduled departure in minutes, or null (not zero) if there is no estimate."""
    return minutes_between("scheduled_departure", "estimated_departure")


def lead_minutes() -> Column:
    """Return the minutes from collection to scheduled departure."""
    return minutes_between("collection_timestamp", "scheduled_departure")


def in_lead_window() -> Column:
    """Check whether a row was collected 5 to 15 minutes, inclusive, before the scheduled departure."""
    return _lead_micros().between(to_micros(MIN_LEAD_TIME), to_micros(MAX_LEAD_TIME))


def with_departure_fields(departures: DataFrame) -> DataFrame:
    """Add delay, lead time, local times and calendar fields to raw board rows."""
    return departures.withColumns(
        {
            "has_realtime": col("estimated_departure").isNotNull(),
            DELAY: delay_minutes(),
            **{f"{name}_local": local_clock(name) for name in TIMESTAMP_COLUMNS},
            **calendar_fields("scheduled_departure"),
            "minutes_until_departure": lead_minutes(),
        }
    )


def deduplicate_departures(departures: DataFrame) -> DataFrame:
    """Keep the eligible raw row closest to the target lead time for each journey and stop.

    Deduplicating a union of partial results is equivalent to deduplicating the full input, so this
    can also merge new batches into stored results incrementally.
    """
    return _deduplicate_eligible_rows(departures, tie_break=DEPARTURE_SNAPSHOT_SCHEMA)


def select_deduplicated_columns(departures: DataFrame, *columns: str) -> DataFrame:
    """Return only the key and raw ``columns`` of :func:`deduplicate_departures`, at a fraction of the cost.

    Ties are broken in schema order, so columns after the last requested one cannot change the result.
    Excluding them from the comparison lets Spark prune them from the scan, including long text columns.
    """
    column_order = list(DEPARTURE_SNAPSHOT_SCHEMA)
    return _deduplicate_eligible_rows(
        departures, tie_break=column_order[: max(map(column_order.index, columns)) + 1]
    ).select(*JOURNEY_KEY, *columns)


def select_observations(departures: DataFrame) -> DataFrame:
    """Return one observation per journey and stop, with its delay and local calendar fields."""
    delay = delay_minutes()
    return deduplicate_departures(departures).withColumns(
        {
            DELAY: delay,
            "minutes_until_departure": lead_minutes(),
            DELAYED: delay >= DELAY_THRESHOLD_MINUTES,
            **calendar_fields("scheduled_departure"),
        }
    )


def compute_selection_funnel(departures: DataFrame) -> DataFrame:
    """Count the raw rows dropped at each selection step and the rows selected, per city."""
    status = (
        when(~_all_not_null(*_REQUIRED_COLUMNS), "missing_fields")
        .when(col("estimated_departure").isNull(), "no_estimate")
        .when(~in_lead_window(), "outside_window")
        .otherwise("eligible")
    )
    row_statuses = union_by_name(
        [
            departures.select("city", status.alias("fate")),
            select_deduplicated_columns(departures, "city").select(
                "city", lit("selected").alias("fate")
            ),
        ]
    )

    def count_status(name: str) -> Column:
        return count_if(col("fate") == name)

    return row_statuses.groupBy("city").agg(
        (count("*") - count_status("selected")).alias("raw_rows"),
        *(
            count_status(name).alias(name)
            for name in ("missing_fields", "no_estimate", "outside_window")
        ),
        (count_status("eligible") - count_status("selected")).alias("superseded"),
        count_status("selected").alias("selected"),
    )


def compute_lead_time_coverage(departures: DataFrame) -> DataFrame:
    """Compute journey stop counts, estimate coverage and mean delay per five-minute lead time bin.

    Each journey stop counts once per bin, using its mean delay in that bin, regardless of snapshot count.
    """
    lead_bin = floor(lead_minutes() / LEAD_BIN_MINUTES) * LEAD_BIN_MINUTES
    return (
        departures.filter(_all_not_null(*_REQUIRED_COLUMNS))
        .groupBy(lead_bin.alias("lead_from_minutes"), *JOURNEY_KEY)
        .agg(avg(delay_minutes()).alias("delay"))
        .groupBy("lead_from_minutes")
        .agg(
            count("*").alias("journey_stops"),
            count("delay").alias("journey_stops_with_estimate"),
            avg("delay").alias("avg_predicted_delay_min"),
        )
    )


def summarise_estimate_revisions(departures: DataFrame) -> DataFrame:
    """Summarise changes in the delay estimate between consecutive snapshots, per journey and stop.

    Snapshots are aggregated within each hour and then across hours to limit skew: no single task
    has to sort every snapshot of a journey that stays on a board for months.
    """
    snapshots = (
        departures.filter(_all_not_null(*JOURNEY_KEY, *TIMESTAMP_COLUMNS))
        .groupBy(*JOURNEY_KEY, "collection_timestamp")
        .agg(F.max(delay_minutes()).alias("delay"))
        .selectExpr(
            *JOURNEY_KEY,
            "1 AS snapshots",
            "collection_timestamp AS first_collected",
            "collection_timestamp AS last_collected",
            "delay AS first_delay",
            "delay AS last_delay",
            "0 AS revisions",
            "double(NULL) AS largest_step",
        )
        .withColumn("hour", time_bucket("first_collected", timedelta(hours=1)))
    )
    return _merge_snapshot_segments(
        _merge_snapshot_segments(snapshots, *JOURNEY_KEY, "hour"), *JOURNEY_KEY
    )


def _deduplicate_eligible_rows(
    departures: DataFrame, tie_break: Iterable[str]
) -> DataFrame:
    eligible = departures.filter(
        _all_not_null(*_REQUIRED_COLUMNS, "estimated_departure") & in_lead_window()
    )
    tie_break_columns = (
        name for name in tie_break if name not in (*JOURNEY_KEY, "collection_timestamp")
    )
    distance_to_target = F.abs(_lead_micros() - to_micros(TARGET_LEAD_TIME))
    return deduplicate_by_key(
        eligible,
        JOURNEY_KEY,
        [
            distance_to_target,
            desc("collection_timestamp"),
            *ascending_nulls_last(tie_break_columns),
        ],
    )


def _merge_snapshot_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive snapshot segments into one row per key, counting revisions at segment boundaries."""
    window = Window.partitionBy(*keys).orderBy("first_collected")
    delay_change = F.abs(col("first_delay") - lag("last_delay").over(window))
    return (
        segments.withColumn("step", delay_change)
        .groupBy(*keys)
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.min("first_collected").alias("first_collected"),
            F.max("last_collected").alias("last_collected"),
            min_by("first_delay", "first_collected").alias("first_delay"),
            max_by("last_delay", "last_collected").alias("last_delay"),
            (F.sum("revisions") + count_if(col("step") > 0)).alias("revisions"),
            F.max(greatest("largest_step", "step")).alias("largest_step"),
        )
    )


def _lead_micros() -> Column:
    return micros_between("collection_timestamp", "scheduled_departure")


def _all_not_null(*columns: str) -> Column:
    # Unlike dropna, separate IS NOT NULL predicates are pushed down to the Parquet scan.
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
