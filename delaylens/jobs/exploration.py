"""Exploratory analysis jobs: summary tables, chart data and the city map."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from delaylens.jobs.inputs import Inputs
from delaylens.jobs.integration import ensure_dataset_store, read_stored_dataset
from delaylens.operators.profile import missingness
from delaylens.operators.reshape import widen
from delaylens.plans import exploration, geography
from delaylens.schemas import DELAY, JOURNEY_KEY, require_columns
from delaylens.storage.results import Release, ResultStore
from delaylens.storage.scratch import materialize

JOB = "exploration"
MAP_JOB = "city_map"

TABLES = {
    "overview": exploration.overview,
    "column_missingness": missingness,
    "city_mode_summary": exploration.city_mode_summary,
    "hour_mode_summary": exploration.hour_mode_summary,
    "weather_variable_summary": exploration.weather_summary,
    "mode_and_city_rankings": exploration.rankings,
    "delay_histogram": exploration.delay_histogram,
    "delay_box_by_mode": exploration.delay_boxes,
    "weekday_city_heatmap": exploration.weekday_city_grid,
    "daily_coverage_and_delay": exploration.daily_summary,
    "sample_balance": exploration.sample_balance,
    "weather_delay_pairs": exploration.weather_delay_pairs,
    "sample_coverage": exploration.sample_coverage,
}

# An imported dataset may have rows with a null delay. These tables include them; the others filter them out.
_ALL_ROWS_TABLES = (
    "overview",
    "column_missingness",
    "weather_variable_summary",
    "sample_balance",
    "sample_coverage",
)

# Tables that are also pivoted and written as NAME_wide: (row key, pivot column, value column).
PIVOT_SPECS = {
    "hour_mode_summary": ("hour", "transport_mode", "avg_predicted_delay_min"),
    "weekday_city_heatmap": ("city", "weekday_number", "delayed_5min_share_pct"),
    "sample_balance": ("city", "transport_mode", "observations"),
}


def publish_exploration_tables(store: ResultStore) -> DataFrame:
    """Stage: publish all descriptive tables for the stored dataset and return the overview."""
    dataset = read_stored_dataset(store)
    input_dfs = dict.fromkeys(
        TABLES, dataset.filter(f"{DELAY} IS NOT NULL")
    ) | dict.fromkeys(_ALL_ROWS_TABLES, dataset)
    with store.publish(JOB) as release:
        release.write_all(
            {name: partial(build, input_dfs[name]) for name, build in TABLES.items()}
        )
        _write_pivot_tables(release)
    return release.read("overview")


def publish_city_map(
    observations: DataFrame, hub_coordinates: DataFrame, store: ResultStore
) -> DataFrame:
    """Stage: publish the map data and a list of cities without usable coordinates; return all cities."""
    require_columns(
        observations, ["city", "transport_mode", DELAY], "The table of observations"
    )
    cities = materialize(geography.city_delays(observations, hub_coordinates))
    with store.publish(MAP_JOB) as release:
        release.write_all(
            {
                "map": cities.filter("located").drop("located", "problem"),
                "unlocated_cities": cities.filter("NOT located").select(
                    "city", "problem"
                ),
            }
        )
    return cities.drop("problem")


def run_exploration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all descriptive tables for the dataset and return its one-row overview."""
    return publish_exploration_tables(ensure_dataset_store(spark, data_dir, out_dir))


def map_city_delays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise delay per city, mapping only cities with exactly one valid coordinate pair."""
    inputs = Inputs(spark, data_dir)
    return publish_city_map(
        inputs.observations, inputs["hub_coordinates"], ResultStore(spark, out_dir)
    )


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the dataset."""
    return missingness(Inputs(spark, data_dir).dataset)


def city_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of delay per city and mode."""
    return exploration.city_mode_summary(Inputs(spark, data_dir).observations)


def delay_by_circumstance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay by stop type (rail/local), day type (workday/weekend), time of day, weather (wet/dry) and week."""
    return exploration.summarise_delays_by_condition(Inputs(spark, data_dir).dataset)


def hour_mode_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a delay summary by hour of day and mode, plus a pivot with one column per mode."""
    with ResultStore(spark, out_dir).publish("hour_mode_summary") as release:
        release.write(
            "hour_mode_summary",
            exploration.hour_mode_summary(Inputs(spark, data_dir).observations),
        )
        _write_pivot_tables(release)
    return release.read("hour_mode_summary")


def weather_variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the six weather measures joined to the observations."""
    return exploration.weather_summary(Inputs(spark, data_dir).dataset)


def mode_and_city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank modes by their share of delayed departures and cities by their mean delay."""
    return exploration.rankings(Inputs(spark, data_dir).observations)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a delay histogram with 40 equal-width bins between the minimum and maximum."""
    return exploration.delay_histogram(Inputs(spark, data_dir).observations)


def delay_box_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per mode for a box plot of delay."""
    return exploration.delay_boxes(Inputs(spark, data_dir).observations)


def weekday_city_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of delayed departures per weekday and city, including combinations with no data."""
    return exploration.weekday_city_grid(Inputs(spark, data_dir).observations)


def daily_coverage_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observation count and mean delay per local date."""
    return exploration.daily_summary(Inputs(spark, data_dir).observations)


def sample_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations for every city and mode to identify sparse or empty groups."""
    return exploration.sample_balance(Inputs(spark, data_dir).observations)


def weather_delay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each delay with its temperature and precipitation for scatter plots."""
    points = Inputs(spark, data_dir).dataset.select(
        *JOURNEY_KEY, DELAY, *exploration.SCATTER_MEASURES
    )
    return exploration.weather_delay_pairs(materialize(points))


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operating days, stops, cities and modes that the sample covers."""
    return exploration.sample_coverage(
        Inputs(spark, data_dir).observed("city", "transport_mode")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of delay per city and mode, with at most 0.01% rank error."""
    return exploration.approximate_delay_quantiles(Inputs(spark, data_dir).observations)


def approx_distinct_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct journey stop counts in the raw archive, per city and overall, with about 1% error."""
    return exploration.approximate_journey_stop_counts(
        Inputs(spark, data_dir)["departure_snapshots"]
    )


def _write_pivot_tables(release: Release) -> None:
    written = [name for name in PIVOT_SPECS if name in release.tables]
    release.write_all(
        {
            f"{name}_wide": partial(widen, release.read(name), *PIVOT_SPECS[name])
            for name in written
        }
    )
