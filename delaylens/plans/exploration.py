"""Descriptive statistics for observations and their weather. Values are not rounded or clipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from delaylens.functions.numbers import round_for_comparison, percentage_where
from delaylens.functions.times import MICROS_PER_MINUTE, WEEKDAYS, day_period
from delaylens.operators import distribution, profile
from delaylens.operators.lookup import join_lookup
from delaylens.operators.ordering import with_sort_order
from delaylens.operators.reshape import complete_grid, melt, cross_join_summaries
from delaylens.operators.small import fill_missing_labels
from delaylens.schemas import (
    DELAY,
    DELAYED,
    DELAY_THRESHOLD_MINUTES,
    JOURNEY_KEY,
    MEASURES,
)

HISTOGRAM_BINS = 40
GROUP_VARIABLES = ("transport_mode", "city")
SCATTER_MEASURES = ("temperature_c", "precipitation_mm_10min")
COVERAGE_FIELDS = ("operating_day", "station_id", "city", "transport_mode")

# Rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY of a group's rows. Distinct
# counts use 2 ** SKETCH_BITS HyperLogLog registers, for a standard error of about 0.8%.
QUANTILE_ACCURACY = 10_000
SKETCH_BITS = 14


def compute_delay_distribution(observations: DataFrame, *by: str) -> DataFrame:
    """Compute each group's delay count, mean, exact median and p90, maximum, and late and early percentages."""
    delay = col("value")
    return (
        distribution.value_counts(observations, DELAY, by=by)
        .groupBy(*by)
        .agg(
            distribution.size().alias("observations"),
            distribution.mean().alias("mean"),
            distribution.quantile(0.5).alias("median"),
            distribution.quantile(0.9).alias("p90"),
            F.max(delay).alias("max"),
            distribution.share_pct(delay >= DELAY_THRESHOLD_MINUTES).alias(
                "delayed_5min_share_pct"
            ),
            distribution.share_pct(delay < 0).alias("negative_delay_share_pct"),
        )
    )


def unpivot_mode_and_city(observations: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the mode and city columns into ``group_variable`` and ``group_value``."""
    return melt(
        observations, id_columns, GROUP_VARIABLES, "group_variable", "group_value"
    )


def overview(dataset: DataFrame) -> DataFrame:
    """Summarise the dataset's coverage, delay distribution and weather match rate in one row."""
    group_stats = dataset.groupBy("city", "transport_mode").agg(
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        count("*").alias("row_count"),
        count_if("weather_matched").alias("matched"),
    )
    coverage = group_stats.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "count(DISTINCT city) AS cities",
        "count(DISTINCT transport_mode) AS transport_modes",
        "min(date_min) AS date_min",
        "max(date_max) AS date_max",
        "100 * sum(matched) / sum(row_count) AS weather_match_rate_pct",
    )
    return cross_join_summaries(
        coverage, compute_delay_distribution(dataset)
    ).selectExpr(
        "row_count",
        "cities",
        "transport_modes",
        "date_min",
        "date_max",
        *(f"{name} AS delay_{name}_min" for name in ("mean", "median", "p90", "max")),
        "negative_delay_share_pct",
        "delayed_5min_share_pct",
        "weather_match_rate_pct",
    )


def city_mode_summary(observations: DataFrame) -> DataFrame:
    """Summarise delays per city and non-null mode."""
    return _summarise_delays(_filter_known_mode(observations), "city", "transport_mode")


def summarise_delays_by_condition(dataset: DataFrame) -> DataFrame:
    """Summarise delays separately by station type, day type, day period, rain and week, excluding null labels."""
    rain = col("precipitation_mm_10min")
    date = col("date")
    dimensions = {
        "station_type": col("station_type"),
        "day_type": when(col("weekend"), "weekend").when(~col("weekend"), "workday"),
        "day_period": day_period(col("hour")),
        "rain": when(rain > 0, "wet").when(rain <= 0, "dry"),
        "week": date_sub(date, weekday(date)).cast("string"),
    }
    unpivoted = melt(
        dataset.withColumns(dimensions),
        [DELAY],
        list(dimensions),
        "circumstance",
        "label",
    )
    return _summarise_delays(unpivoted, "circumstance", "label")


def hour_mode_summary(observations: DataFrame) -> DataFrame:
    """Compute the mean delay and percentage delayed per local hour and non-null mode."""
    return (
        _filter_known_mode(observations)
        .groupBy("hour", "transport_mode")
        .agg(_observation_count(), _mean_delay(), _delayed_share())
    )


def weather_summary(dataset: DataFrame) -> DataFrame:
    """Summarise each weather measure, counting a reading once per matched observation."""
    values = melt(dataset, [], MEASURES, "variable", "measured")
    summary = (
        distribution.value_counts(values, "measured", by=["variable"])
        .groupBy("variable")
        .agg(
            distribution.size().alias("observations"),
            distribution.mean().alias("mean_value"),
            distribution.quantile(0.5).alias("median_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            sqrt(
                try_divide(
                    distribution.sum_squared_deviations(), distribution.size() - 1
                )
            ).alias("std_value"),
        )
    )
    return fill_missing_labels(summary, "variable", MEASURES, {"observations": 0})


def rankings(observations: DataFrame) -> DataFrame:
    """Rank modes by percentage delayed and cities by mean delay."""
    score = when(col("group_variable") == "city", avg(DELAY)).otherwise(
        percentage_where(col(DELAYED))
    )
    groups = unpivot_mode_and_city(observations, DELAY, DELAYED).groupBy(
        "group_variable", "group_value"
    )
    scored = groups.agg(_observation_count(), score.alias("score"))
    return with_sort_order(
        scored,
        round_for_comparison(col("score")),
        tie_break="group_value",
        by=["group_variable"],
    )


def compute_duration_histogram(df: DataFrame, minutes: Column) -> DataFrame:
    """Count durations given in minutes in 40 equal-width bins, with microsecond precision."""
    return distribution.compute_histogram(
        df, minutes, bins=HISTOGRAM_BINS, ticks_per_unit=MICROS_PER_MINUTE
    )


def delay_histogram(observations: DataFrame) -> DataFrame:
    """Count delays in 40 equal-width bins."""
    return compute_duration_histogram(observations, col(DELAY))


def delay_boxes(observations: DataFrame) -> DataFrame:
    """Compute box plot statistics of delay per non-null mode."""
    return distribution.compute_box_statistics(
        _filter_known_mode(observations), DELAY, by=["transport_mode"]
    )


def weekday_city_grid(observations: DataFrame) -> DataFrame:
    """Compute the percentage delayed for every weekday and city, with null for empty combinations."""
    group_stats = observations.groupBy("city", "weekday").agg(
        _observation_count(), _delayed_share()
    )
    weekday_number = (
        array_position(lit(list(WEEKDAYS)), col("weekday"))
        .cast("int")
        .alias("weekday_number")
    )
    grid = complete_grid(group_stats, "city", "weekday").fillna({"observations": 0})
    return grid.select(
        "weekday", weekday_number, "city", "observations", "delayed_5min_share_pct"
    )


def daily_summary(observations: DataFrame) -> DataFrame:
    """Compute the sample size and mean delay per local date."""
    return observations.groupBy("date").agg(_observation_count(), _mean_delay())


def sample_balance(observations: DataFrame) -> DataFrame:
    """Count observations for every city and non-null mode, with zero for empty combinations."""
    counts = (
        _filter_known_mode(observations)
        .groupBy("city", "transport_mode")
        .agg(_observation_count())
    )
    return complete_grid(counts, "city", "transport_mode").fillna({"observations": 0})


def weather_delay_pairs(dataset: DataFrame) -> DataFrame:
    """Return all points for the delay vs. weather scatter plots, flagging constant measures."""
    pairs = melt(
        dataset, [*JOURNEY_KEY, DELAY], SCATTER_MEASURES, "variable", "weather_value"
    )
    is_constant = F.min("weather_value") == F.max("weather_value")
    measure_flags = pairs.groupBy("variable").agg(is_constant.alias("no_variation"))
    flagged = join_lookup(pairs, broadcast(measure_flags), ["variable"])
    return flagged.select(
        "variable", *JOURNEY_KEY, "weather_value", DELAY, "no_variation"
    )


def sample_coverage(observations: DataFrame) -> DataFrame:
    """List the distinct days, stops, cities and modes in the sample."""
    return profile.list_distinct_labels(observations, COVERAGE_FIELDS)


def approximate_delay_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the median and p90 delay per city and non-null mode in one shuffle, using mergeable sketches."""
    quantiles = percentile_approx(DELAY, [0.5, 0.9], QUANTILE_ACCURACY)
    groups = _filter_known_mode(observations).groupBy("city", "transport_mode")
    return groups.agg(
        _observation_count(),
        quantiles[0].alias("median_delay_min"),
        quantiles[1].alias("p90_delay_min"),
    )


def approximate_journey_stop_counts(departures: DataFrame) -> DataFrame:
    """Estimate distinct journey stops in the raw rows, per city and overall, from one HyperLogLog sketch per city."""
    city_sketches = (
        departures.dropna(subset=list(JOURNEY_KEY))
        .groupBy("city")
        .agg(
            count("*").alias("raw_rows"),
            hll_sketch_agg(xxhash64(*JOURNEY_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    scoped_sketches = city_sketches.selectExpr(
        "stack(2, 'city', city, 'all', '*') AS (scope, city)", "raw_rows", "sketch"
    )
    default_total_row = departures.sparkSession.sql(
        "SELECT 'all' AS scope, '*' AS city, 0 AS raw_rows"
    )
    return (
        scoped_sketches.filter("city IS NOT NULL")
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("scope", "city")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("journey_stops"),
        )
    )


def _summarise_delays(observations: DataFrame, *by: str) -> DataFrame:
    return compute_delay_distribution(observations, *by).selectExpr(
        *by,
        "observations",
        "mean AS avg_predicted_delay_min",
        "median AS median_predicted_delay_min",
        "p90 AS p90_predicted_delay_min",
        "delayed_5min_share_pct",
        "negative_delay_share_pct",
    )


def _filter_known_mode(observations: DataFrame) -> DataFrame:
    return observations.filter("transport_mode IS NOT NULL")


def _observation_count() -> Column:
    return count("*").alias("observations")


def _mean_delay() -> Column:
    return avg(DELAY).alias("avg_predicted_delay_min")


def _delayed_share() -> Column:
    return percentage_where(col(DELAYED)).alias("delayed_5min_share_pct")
