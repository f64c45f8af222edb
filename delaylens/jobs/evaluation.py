"""Split observations chronologically and evaluate the two median benchmarks. No weather data is required."""

from pyspark.sql import DataFrame, SparkSession

from delaylens.jobs.inputs import Inputs
from delaylens.operators.errors import MODEL_PAIR_KEY, prediction_column
from delaylens.plans import benchmarks, holdout
from delaylens.plans.benchmarks import ACTUAL, BASELINE, BENCHMARKS, GROUP_MEDIAN
from delaylens.plans.holdout import DATE_COLUMN, SEGMENT_COLUMNS, TIME_COLUMN, SplitData
from delaylens.schemas import DELAY, JOURNEY_KEY
from delaylens.storage.scratch import materialize

_GROUP_VS_OVERALL = [(GROUP_MEDIAN, BASELINE)]


def safe_date_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each collection date can serve as a split boundary without splitting a run."""
    return holdout.check_date_boundaries(
        Inputs(spark, data_dir).observed("batch_id", TIME_COLUMN)
    )


def chronological_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label observations from roughly the first 80% of dates as ``train`` and the rest as ``test``."""
    labelled = _load_split_data(spark, data_dir).labelled
    return labelled.select(
        *JOURNEY_KEY,
        "batch_id",
        TIME_COLUMN,
        DATE_COLUMN,
        *SEGMENT_COLUMNS,
        DELAY,
        "split",
        "split_method"
    )


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training and test sets, showing that no collection run appears in both."""
    return holdout.split_summary(_load_split_data(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training dates into up to three expanding-window cross-validation folds."""
    return holdout.summarise_folds(_load_split_data(spark, data_dir))


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cities, modes, stops and products that appear in the test set but not in the training set."""
    return holdout.compute_category_coverage(_load_split_data(spark, data_dir))


def median_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set delays using the training median, both overall and grouped by city, mode and day period."""
    return _predict_test_rows(spark, data_dir).select(
        *JOURNEY_KEY,
        DATE_COLUMN,
        *SEGMENT_COLUMNS,
        ACTUAL,
        *map(prediction_column, BENCHMARKS),
        "group_median_fallback"
    )


def benchmark_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both median benchmarks on the test set."""
    return benchmarks.compute_holdout_metrics(
        materialize(_predict_test_rows(spark, data_dir)), BENCHMARKS
    )


def benchmark_metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both median benchmarks per city, per mode and per day period."""
    return benchmarks.compute_segment_metrics(
        materialize(_predict_test_rows(spark, data_dir)), BENCHMARKS
    )


def group_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities and modes by the group median's improvement over the overall median."""
    return benchmarks.rank_segments_by_improvement(
        benchmark_metrics_by_group(spark, data_dir), GROUP_MEDIAN
    )


def benchmark_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the group median's test residuals in 40 equal-width bins to show the tail it fails to predict."""
    return benchmarks.compute_residual_histogram(
        materialize(_predict_test_rows(spark, data_dir)), GROUP_MEDIAN
    )


def benchmark_fold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit both median benchmarks for each cross-validation fold and compare their errors."""
    return benchmarks.cross_validate_benchmarks(_load_split_data(spark, data_dir))


def daily_paired_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the errors of the group median and of the overall median for each test date."""
    return benchmarks.sum_daily_errors(
        _predict_test_rows(spark, data_dir), _GROUP_VS_OVERALL
    ).drop(*MODEL_PAIR_KEY)


def paired_day_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap test dates for a 95% confidence interval on the group median's improvement over the overall median."""
    return benchmarks.compare_model_pairs(
        _predict_test_rows(spark, data_dir), _GROUP_VS_OVERALL
    )


def _load_split_data(spark: SparkSession, data_dir: str) -> SplitData:
    return SplitData(Inputs(spark, data_dir).observations)


def _predict_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split_data = _load_split_data(spark, data_dir)
    return benchmarks.predict_medians(split_data.rows, [split_data.holdout])
