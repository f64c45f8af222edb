"""Median benchmarks that any model must beat, and model comparison tables for out-of-time evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from delaylens.functions.numbers import round_for_comparison, improvement_pct
from delaylens.models import SEED
from delaylens.operators import distribution
from delaylens.operators.chronology import (
    Split,
    select_evaluation_rows,
    select_training_rows,
)
from delaylens.operators.errors import (
    METRIC_COLUMNS,
    MIN_BOOTSTRAP_BLOCKS,
    paired_bootstrap,
    sum_paired_errors,
    prediction_column,
    compute_regression_metrics,
)
from delaylens.operators.lookup import join_lookup
from delaylens.operators.ordering import with_sort_order
from delaylens.operators.reshape import melt
from delaylens.plans.exploration import compute_duration_histogram
from delaylens.plans.holdout import (
    DATE_COLUMN,
    FOLD_METADATA_SCHEMA,
    SEGMENT_COLUMNS,
    TIME_COLUMN,
    SplitData,
    summarise_folds,
)
from delaylens.schemas import DELAY

BASELINE = "median_baseline"
GROUP_MEDIAN = "group_median"
BENCHMARKS = (BASELINE, GROUP_MEDIAN)
ACTUAL = "actual_delay"
MIN_GROUP_ROWS = 10


def predict_medians(df: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Predict each split's evaluation rows using medians of its training rows.

    The baseline is the overall median. The group median is computed per city, mode and day period,
    and falls back to the baseline if the mode is null or the group has fewer than ten training rows.
    """
    keys = ["fold", *SEGMENT_COLUMNS]
    counts = select_training_rows(df, splits, TIME_COLUMN).groupBy(*keys, DELAY).count()

    def compute_medians(by: list[str]) -> DataFrame:
        values = distribution.value_counts(counts, DELAY, by=by, weight="count")
        return values.groupBy(*by).agg(
            distribution.quantile(0.5).alias("median"),
            distribution.size().alias("size"),
        )

    fold_medians = compute_medians(["fold"]).select(
        "fold", col("median").alias(prediction_column(BASELINE))
    )
    is_valid_group = expr(
        " AND ".join(
            [
                f"size >= {MIN_GROUP_ROWS}",
                *(f"{name} IS NOT NULL" for name in SEGMENT_COLUMNS),
            ]
        )
    )
    group_medians = compute_medians(keys).select(
        *keys, when(is_valid_group, col("median")).alias("own_median")
    )
    evaluation_rows = select_evaluation_rows(df, splits, TIME_COLUMN).withColumnRenamed(
        DELAY, ACTUAL
    )
    return (
        join_lookup(
            join_lookup(evaluation_rows, group_medians, keys),
            broadcast(fold_medians),
            ["fold"],
        )
        .withColumns(
            {
                prediction_column(GROUP_MEDIAN): coalesce(
                    "own_median", prediction_column(BASELINE)
                ),
                "group_median_fallback": col("own_median").isNull(),
            }
        )
        .drop("own_median")
    )


def compute_holdout_metrics(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's test metrics and MAE improvement over the baseline, which must be in ``models``."""
    date_count, fallback_count = predictions.agg(
        count_distinct(DATE_COLUMN), count_if("group_median_fallback")
    ).first()
    baseline_mae = _metric_for_model(BASELINE, "mae").over(Window.partitionBy("fold"))
    return compute_regression_metrics(predictions, ACTUAL, models, by=["fold"]).select(
        "model",
        col("observations").alias("test_rows"),
        lit(date_count).cast("bigint").alias("test_dates"),
        lit(fallback_count).cast("bigint").alias("group_fallback_rows"),
        *METRIC_COLUMNS,
        improvement_pct(baseline_mae, col("mae")).alias(
            "mae_improvement_vs_baseline_pct"
        ),
    )


def compute_segment_metrics(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's error metrics per city, per non-null mode and per day period."""
    id_columns = [ACTUAL, *map(prediction_column, models)]
    segments = melt(
        predictions, id_columns, SEGMENT_COLUMNS, "group_variable", "group_value"
    )
    return compute_regression_metrics(
        segments, ACTUAL, models, by=["group_variable", "group_value"]
    )


def rank_segments_by_improvement(metrics: DataFrame, model: str) -> DataFrame:
    """Rank cities and modes from :func:`compute_segment_metrics` by the model's MAE improvement over the baseline."""
    baseline_mae = _metric_for_model(BASELINE, "mae")
    segments = (
        metrics.filter("group_variable IN ('city', 'transport_mode')")
        .groupBy("group_variable", "group_value")
        .agg(
            _metric_for_model(model, "observations").alias("observations"),
            baseline_mae.alias("baseline_mae"),
            *(
                _metric_for_model(model, metric).alias(f"model_{metric}")
                for metric in ("mae", "rmse", "r2")
            ),
            round_for_comparison(
                improvement_pct(baseline_mae, _metric_for_model(model, "mae"))
            ).alias("mae_improvement_pct"),
        )
    )
    return with_sort_order(
        segments,
        col("mae_improvement_pct"),
        tie_break="group_value",
        by=["group_variable"],
    )


def cross_validate_benchmarks(data: SplitData) -> DataFrame:
    """Refit both benchmarks per fold and return their fold MAEs and averages weighted by validation row count."""
    column_to_model = {"baseline_mae": BASELINE, "group_median_mae": GROUP_MEDIAN}
    fold_errors = (
        predict_medians(data.rows, data.folds)
        .groupBy("fold")
        .agg(
            *(
                expr(f"avg(abs({prediction_column(model)} - {ACTUAL})) AS {name}")
                for name, model in column_to_model.items()
            )
        )
    )
    weighted_mae_exprs = (
        f"sum({name} * validation_rows) OVER () / sum(validation_rows) OVER () AS weighted_{name}"
        for name in column_to_model
    )
    return join_lookup(fold_errors, summarise_folds(data), ["fold"]).selectExpr(
        "fold", *FOLD_METADATA_SCHEMA, *column_to_model, *weighted_mae_exprs
    )


def compute_fold_stability(fold_metrics: DataFrame, model: str) -> DataFrame:
    """Compare the MAE of ``model`` and the group median for each validation fold."""
    return fold_metrics.groupBy("fold", *FOLD_METADATA_SCHEMA).agg(
        _metric_for_model(model, "mae").alias("model_mae"),
        _metric_for_model(GROUP_MEDIAN, "mae").alias("group_median_mae"),
    )


def compute_residual_histogram(predictions: DataFrame, model: str) -> DataFrame:
    """Count residuals (actual minus predicted delay) in 40 equal-width bins to show over- or underprediction."""
    return compute_duration_histogram(
        predictions, col(ACTUAL) - col(prediction_column(model))
    )


def sum_daily_errors(
    predictions: DataFrame, model_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Sum the errors of each model pair per collection date."""
    return sum_paired_errors(predictions, ACTUAL, model_pairs, block=DATE_COLUMN)


def compare_model_pairs(
    predictions: DataFrame, model_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute each pair's MAE and RMSE differences, with confidence intervals from a block bootstrap by date.

    A negative difference (first minus second) favours the first model; an interval spanning zero is inconclusive.
    """
    has_enough_dates = col("test_dates") >= MIN_BOOTSTRAP_BLOCKS
    return (
        paired_bootstrap(
            sum_daily_errors(predictions, model_pairs), block=DATE_COLUMN, seed=SEED
        )
        .withColumnRenamed("blocks", "test_dates")
        .withColumn(
            "status",
            when(has_enough_dates, "evaluated").otherwise("insufficient_test_dates"),
        )
    )


def _metric_for_model(model: str, metric: str) -> Column:
    """Return an aggregate expression that selects ``metric`` for ``model`` from a table with one row per model."""
    return F.max(when(col("model") == model, col(metric)))
