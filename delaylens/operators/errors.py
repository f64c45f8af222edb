"""Evaluate predictions. Predictions for model NAME are stored in the column ``pred_NAME``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from delaylens.operators.distribution import value_counts_near_quantile, quantile
from delaylens.operators.lookup import join_lookup
from delaylens.storage.scratch import materialize

METRIC_COLUMNS = ("mae", "rmse", "r2", "mean_error", "p90_absolute_error")
MODEL_PAIR_KEY = ("model", "reference_model")
BOOTSTRAP_DRAWS = 2000
MIN_BOOTSTRAP_BLOCKS = 5

_ERROR_SUM_COLUMNS = (
    "observations",
    "abs_model",
    "abs_reference",
    "sq_model",
    "sq_reference",
)


def prediction_column(model: str) -> str:
    """Return the name of a model's prediction column."""
    return f"pred_{model}"


def compute_regression_metrics(
    df: DataFrame, actual: str, models: Sequence[str], *, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``observations`` and :data:`METRIC_COLUMNS` per group and model. Errors are prediction minus actual."""
    stack_args = ", ".join(
        f"'{model}', {prediction_column(model)} - {actual}" for model in models
    )
    errors = df.selectExpr(
        *by, actual, f"stack({len(models)}, {stack_args}) AS (model, error)"
    )
    errors = errors.filter("error IS NOT NULL").withColumn("absolute", F.abs("error"))
    group_keys = [*by, "model"]
    mse = expr("avg(error * error)")
    metrics = errors.groupBy(*group_keys).agg(
        count("*").alias("observations"),
        avg("absolute").alias("mae"),
        sqrt(mse).alias("rmse"),
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
        avg("error").alias("mean_error"),
    )
    error_counts = value_counts_near_quantile(errors, "absolute", 0.9, by=group_keys)
    p90_errors = error_counts.groupBy(*group_keys).agg(
        quantile(0.9).alias("p90_absolute_error")
    )
    return join_lookup(metrics, p90_errors, group_keys)


def sum_paired_errors(
    df: DataFrame, actual: str, pairs: Sequence[tuple[str, str]], *, block: str
) -> DataFrame:
    """Sum absolute and squared errors per block and model pair, using only rows scored by both models."""
    stack_args = ", ".join(
        f"'{model}', '{reference}', {prediction_column(model)} - {actual}, {prediction_column(reference)} - {actual}"
        for model, reference in pairs
    )
    return (
        df.selectExpr(
            block,
            f"stack({len(pairs)}, {stack_args}) AS (model, reference_model, own, other)",
        )
        .dropna()
        .groupBy(*MODEL_PAIR_KEY, block)
        .agg(
            count("*").alias("observations"),
            expr("sum(abs(own))").alias("abs_model"),
            expr("sum(abs(other))").alias("abs_reference"),
            expr("sum(own * own)").alias("sq_model"),
            expr("sum(other * other)").alias("sq_reference"),
        )
    )


def paired_bootstrap(
    error_sums: DataFrame, *, block: str, seed: int, draws: int = BOOTSTRAP_DRAWS
) -> DataFrame:
    """Compute each model pair's MAE and RMSE differences with 95% block bootstrap confidence intervals.

    Rows within a block, such as a day, are affected by the same disruptions, so resampling rows would
    understate the uncertainty. Only the sums from :func:`sum_paired_errors` are resampled, so the cost is
    independent of the row count. Sampling is hash-based and therefore deterministic across task retries.
    The interval is null with fewer than five blocks.
    """
    pair_window = Window.partitionBy(*MODEL_PAIR_KEY)
    block_cols = {
        "slot": row_number().over(pair_window.orderBy(block)) - 1,
        "blocks": count("*").over(pair_window),
    }
    indexed_sums = materialize(error_sums.withColumns(block_cols))

    draw = col("draw")
    is_original = draw == 0
    sampled_index = when(is_original, col("slot")).otherwise(
        pmod(xxhash64(lit(seed), draw, "slot"), col("blocks"))
    )
    differences = (
        indexed_sums.withColumn("draw", explode(sequence(lit(0), lit(draws))))
        .select(*MODEL_PAIR_KEY, "draw", sampled_index.alias("slot"))
        .join(indexed_sums, [*MODEL_PAIR_KEY, "slot"])
        .groupBy(*MODEL_PAIR_KEY, "blocks", "draw")
        .agg(*(F.sum(name).alias(name) for name in _ERROR_SUM_COLUMNS))
        .withColumns(
            {
                "mae": expr("(abs_model - abs_reference) / observations"),
                "rmse": expr(
                    "sqrt(sq_model / observations) - sqrt(sq_reference / observations)"
                ),
            }
        )
        .unpivot(
            [*MODEL_PAIR_KEY, "blocks", "draw", "observations"],
            ["mae", "rmse"],
            "metric",
            "difference",
        )
    )
    resampled_diff = when(
        ~is_original & (col("blocks") >= MIN_BOOTSTRAP_BLOCKS), col("difference")
    )
    return differences.groupBy("metric", *MODEL_PAIR_KEY).agg(
        F.max(when(is_original, col("difference"))).alias("difference"),
        percentile(resampled_diff, 0.025).alias("ci_low"),
        percentile(resampled_diff, 0.975).alias("ci_high"),
        F.max("blocks").alias("blocks"),
        F.max(when(is_original, col("observations"))).alias("observations"),
    )
