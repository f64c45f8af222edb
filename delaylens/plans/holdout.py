"""Split observations chronologically into training and test sets, and compare the two sets."""

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, when

from delaylens.functions.parsing import finite
from delaylens.functions.times import calendar_fields, day_period, local_date
from delaylens.models.features import Features
from delaylens.operators import distribution
from delaylens.operators.chronology import (
    TRAIN_FRACTION,
    TimeSeriesSplitter,
    Fold,
    Holdout,
)
from delaylens.operators.reshape import melt
from delaylens.operators.small import create_local_dataframe
from delaylens.schemas import (
    DELAY,
    JOURNEY_KEY,
    MEASURES,
    MISSING_LABEL,
    require_columns,
)
from delaylens.storage.scratch import materialize

TIME_COLUMN = "collection_timestamp"
DATE_COLUMN = "collection_date"
SEGMENT_COLUMNS = ("city", "transport_mode", "day_period")
COVERAGE_FEATURES = (*SEGMENT_COLUMNS, "station_id", "station_type", "product_category")
FOLD_METADATA_SCHEMA = {
    "train_rows": "bigint",
    "validation_rows": "bigint",
    "train_last_date": "date",
    "validation_first_date": "date",
    "validation_last_date": "date",
}

_BASE_COLUMNS = (
    *JOURNEY_KEY,
    "batch_id",
    TIME_COLUMN,
    "city",
    "transport_mode",
    "hour",
    DELAY,
)


def check_date_boundaries(observations: DataFrame) -> DataFrame:
    """Check whether a cutoff at the start of each collection date, except the first, would split a collection run."""
    days = TimeSeriesSplitter(
        observations.withColumn(DATE_COLUMN, local_date(TIME_COLUMN)),
        TIME_COLUMN,
        DATE_COLUMN,
        "batch_id",
    ).days()
    return days.filter("NOT is_first").selectExpr(
        DATE_COLUMN, "cutoff", "divided_batches", "divided_batches = 0 AS is_safe"
    )


class SplitData:
    """Observations, with or without weather, prepared for evaluation without look-ahead leakage.

    Rows without a timestamp or a finite delay are dropped, non-finite measures become null, and the columns
    that models and reports need are checkpointed once. If ``batch_id`` is missing, every cutoff is safe.
    If ``hour`` is missing, it defaults to the collection hour.
    """

    def __init__(
        self,
        observations: DataFrame,
        features: Features | None = None,
        train_fraction: Fraction = TRAIN_FRACTION,
    ):
        defaults = {
            "batch_id": lit(None).cast("string"),
            "hour": calendar_fields(TIME_COLUMN)["hour"],
        }
        missing_columns = {
            name: column
            for name, column in defaults.items()
            if name not in observations.columns
        }
        observations = require_columns(
            observations, [TIME_COLUMN], "The dataset for modelling"
        ).withColumns(missing_columns)
        available_columns = require_columns(
            observations, _BASE_COLUMNS, "The dataset for modelling"
        ).columns
        self.features = (features or Features()).among(available_columns)
        self._train_fraction = train_fraction
        finite_columns = {
            name: finite(col(name))
            for name in (DELAY, *MEASURES)
            if name in available_columns
        }
        model_input = observations.withColumns(finite_columns).select(
            *dict.fromkeys([*_BASE_COLUMNS, *self.features.names])
        )
        time_columns = {
            DATE_COLUMN: local_date(TIME_COLUMN),
            "day_period": day_period(col("hour")),
        }
        self.rows = materialize(model_input.withColumns(time_columns)).dropna(
            subset=[TIME_COLUMN, DELAY]
        )
        self._chronology = TimeSeriesSplitter(
            self.rows, TIME_COLUMN, DATE_COLUMN, "batch_id"
        )

    @cached_property
    def holdout(self) -> Holdout:
        """The chronological train/test split."""
        return self._chronology.holdout(self._train_fraction)

    @cached_property
    def folds(self) -> list[Fold]:
        """Up to three expanding-window validation folds within the training set."""
        return self._chronology.expanding_folds(self.holdout)

    @property
    def train(self) -> DataFrame:
        """The rows before the cutoff."""
        return self.rows.filter(self.holdout.trains_on(TIME_COLUMN))

    @property
    def test(self) -> DataFrame:
        """The rows at or after the cutoff."""
        return self.rows.filter(self.holdout.evaluates_on(TIME_COLUMN))

    @property
    def labelled(self) -> DataFrame:
        """All rows with ``split`` and ``split_method`` columns added."""
        split_label = when(self.holdout.trains_on(TIME_COLUMN), "train").otherwise(
            "test"
        )
        return self.rows.withColumns(
            {"split": split_label, "split_method": lit(self.holdout.method)}
        )


def summarise_folds(data: SplitData) -> DataFrame:
    """Return each fold's bounds, row counts and dates. ``validation_end`` is null if it equals the holdout cutoff."""
    schema = {"fold": "int", "start": "bigint", "end": "bigint", **FOLD_METADATA_SCHEMA}
    return create_local_dataframe(
        data.rows.sparkSession, map(vars, data.folds), schema
    ).selectExpr(
        "fold",
        "timestamp_micros(start) AS validation_start",
        f"timestamp_micros(nullif(`end`, {data.holdout.start})) AS validation_end",
        *FOLD_METADATA_SCHEMA,
    )


def split_summary(data: SplitData) -> DataFrame:
    """Summarise each split's size, time range, delay and number of shared batches, which must be zero."""
    labelled = data.labelled
    runs = labelled.groupBy("batch_id", "split").agg(
        F.min(TIME_COLUMN).alias("first"), F.max(TIME_COLUMN).alias("last")
    )
    batch_stats = (
        runs.withColumn(
            "shared",
            expr("batch_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id) > 1"),
        )
        .groupBy("split")
        .agg(
            F.min("first").alias("time_min"),
            F.max("last").alias("time_max"),
            count("batch_id").alias("batches"),
            count_if("shared").alias("shared_batches"),
        )
    )
    delay_stats = (
        distribution.value_counts(labelled, DELAY, by=["split"])
        .groupBy("split")
        .agg(
            distribution.size().alias("row_count"),
            distribution.mean().alias("target_mean"),
            distribution.quantile(0.5).alias("target_median"),
        )
    )
    return delay_stats.join(broadcast(batch_stats), "split").select(
        "split",
        lit(data.holdout.method).alias("split_method"),
        "row_count",
        "time_min",
        "time_max",
        "target_mean",
        "target_median",
        "batches",
        "shared_batches",
    )


def compute_category_coverage(data: SplitData) -> DataFrame:
    """Count training and test rows for each category in the test set, flagging those unseen in training."""
    features = [name for name in COVERAGE_FEATURES if name in data.rows.columns]
    return (
        melt(
            data.labelled.fillna(MISSING_LABEL, features),
            ["split"],
            features,
            "feature",
            "feature_value",
        )
        .groupBy("feature", "feature_value")
        .agg(
            *(
                count_if(col("split") == split).alias(f"{split}_rows")
                for split in ("train", "test")
            )
        )
        .filter("test_rows > 0")
        .withColumn("unseen_in_training", col("train_rows") == 0)
    )
