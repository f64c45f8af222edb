"""Time-based train/test splits that keep each batch intact.

Rows collected in the same batch are correlated, so a batch that spans a split would cause data leakage.
A cutoff is safe if no batch has rows both before it and at or after it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from delaylens.functions.times import to_micros
from delaylens.operators.ordering import with_running_total, with_row_number
from delaylens.operators.reshape import union_by_name
from delaylens.operators.small import MAX_DAYS, collect_bounded
from delaylens.schemas import InputError

TRAIN_FRACTION = Fraction(4, 5)
MAX_FOLDS = 3
MIN_FOLD_DATES = 4
MIN_FOLD_TRAIN_ROWS = 50


@dataclass(frozen=True)
class Split:
    """A split that trains before ``start`` and evaluates on ``[start, end)``, both in epoch microseconds."""

    fold: int
    start: int
    end: int | None

    def trains_on(self, time_col: str) -> Column:
        """Return a predicate that matches rows in the training set."""
        return col(time_col) < timestamp_micros(lit(self.start))

    def evaluates_on(self, time_col: str) -> Column:
        """Return a predicate that matches rows in the evaluation set."""
        from_start = ~self.trains_on(time_col)
        return (
            from_start
            if self.end is None
            else from_start & (col(time_col) < timestamp_micros(lit(self.end)))
        )


@dataclass(frozen=True)
class Holdout(Split):
    """The final train/test split (fold 0). ``method`` records the type of boundary used for the cutoff."""

    method: str


@dataclass(frozen=True)
class Fold(Split):
    """A cross-validation fold within the training set of the holdout split."""

    train_rows: int
    validation_rows: int
    train_last_date: date
    validation_first_date: date
    validation_last_date: date


@dataclass(frozen=True)
class TimeSeriesSplitter:
    """Split ``rows`` at safe cutoffs. The ``time`` column must be non-null and ``day`` must hold its date."""

    rows: DataFrame
    time: str
    day: str
    batch: str

    def days(self) -> DataFrame:
        """Return each day's row count, earliest timestamp (``cutoff``) and number of batches spanning that cutoff.

        A batch spans the cutoff of every day after its first, up to and including its last, so a running
        count of batch starts and ends replaces a range join. The unpartitioned window only processes one
        row per calendar day.
        """
        day = col(self.day)
        has_batch = col(self.batch).isNotNull()
        batch_window = Window.partitionBy(self.batch)
        is_start, is_end = (
            has_batch & (day == agg_fn(day).over(batch_window))
            for agg_fn in (F.min, F.max)
        )
        delta = col("change")
        return (
            self.rows.groupBy(self.batch, self.day)
            .agg(count("*").alias("rows"), F.min(self.time).alias("cutoff"))
            .withColumn("change", is_start.cast("int") - is_end.cast("int"))
            .groupBy(self.day)
            .agg(
                F.sum("rows").alias("rows"),
                F.min("cutoff").alias("cutoff"),
                F.sum(delta).alias("change"),
            )
            .withColumns(
                {
                    "divided_batches": F.sum(delta).over(Window.orderBy(day)) - delta,
                    "is_first": row_number().over(Window.orderBy(day)) == 1,
                }
            )
            .drop("change")
        )

    def holdout(self, train_fraction: Fraction = TRAIN_FRACTION) -> Holdout:
        """Split after about ``train_fraction`` of the days, falling back to batch and then timestamp boundaries."""
        if not 0 < train_fraction < 1:
            raise ValueError("train_fraction must lie between 0 and 1")

        def get_cutoff_rank(num_cutoffs: int) -> int:
            return max(1, math.floor(train_fraction * (num_cutoffs + 1)))

        day_cutoffs = _find_safe_split_points(self._calendar)
        if day_cutoffs:
            return Holdout(
                0, day_cutoffs[get_cutoff_rank(len(day_cutoffs)) - 1], None, self.day
            )
        for method, is_candidate in ((self.batch, "begun > 0"), ("timestamp", "true")):
            safe_cutoffs = self._instants().filter(f"before = 0 AND {is_candidate}")
            ranked = with_row_number(
                safe_cutoffs.select("instant"), "number", ["instant"]
            )
            # Exclude the earliest candidate: it is always safe, but no other candidate precedes it.
            num_cutoffs = ranked.count() - 1
            if num_cutoffs > 0:
                return Holdout(
                    0,
                    ranked.filter(col("number") == get_cutoff_rank(num_cutoffs) + 1)
                    .first()
                    .instant,
                    None,
                    method,
                )
        raise InputError(
            "The rows cannot be split in time without dividing a collection run"
        )

    def expanding_folds(
        self, holdout: Holdout, max_folds: int = MAX_FOLDS
    ) -> list[Fold]:
        """Build expanding-window folds that validate on consecutive ranges in the second half of the training days."""
        # The holdout cutoff only falls mid-day when no day boundary is safe, in which case there are no folds.
        days = [day for day in self._calendar if day.start < holdout.start]
        if len(days) < MIN_FOLD_DATES:
            return []
        safe_cutoffs = _find_safe_split_points(days)
        candidates = safe_cutoffs[max(1, len(safe_cutoffs) // 2) :]
        num_folds = min(max_folds, len(candidates))
        starts = [
            candidates[index * len(candidates) // num_folds]
            for index in range(num_folds)
        ]
        folds: list[Fold] = []
        for start, end in zip(starts, [*starts[1:], None]):
            train_days = [day for day in days if day.start < start]
            validation_days = [
                day for day in days[len(train_days) :] if end is None or day.start < end
            ]
            train_rows, validation_rows = (
                sum(day.rows for day in subset)
                for subset in (train_days, validation_days)
            )
            if train_rows >= MIN_FOLD_TRAIN_ROWS:
                dates = (
                    train_days[-1].date,
                    validation_days[0].date,
                    validation_days[-1].date,
                )
                end = holdout.start if end is None else end
                folds.append(
                    Fold(
                        len(folds) + 1, start, end, train_rows, validation_rows, *dates
                    )
                )
        return folds

    @cached_property
    def _calendar(self) -> list[Row]:
        days = self.days().selectExpr(
            f"{self.day} AS date",
            "unix_micros(cutoff) AS start",
            "rows",
            "divided_batches",
        )
        return sorted(collect_bounded(days, MAX_DAYS, "days"))

    def _instants(self) -> DataFrame:
        """Count the batches starting at (``begun``) and open just before (``before``) each distinct timestamp."""
        timestamps = self.rows.select(
            unix_micros(self.time).alias("instant"), self.batch
        )
        batch_boundaries = (
            timestamps.dropna()
            .groupBy(self.batch)
            .agg(F.min("instant").alias("first"), F.max("instant").alias("last"))
            .selectExpr("stack(2, first, 1, last, -1) AS (instant, change)")
        )
        deltas = (
            union_by_name(
                [timestamps.selectExpr("instant", "0 AS change"), batch_boundaries]
            )
            .groupBy("instant")
            .agg(
                F.sum("change").alias("change"),
                expr("count_if(change > 0)").alias("begun"),
            )
        )
        hour_bucket = floor(col("instant") / to_micros(timedelta(hours=1)))
        return with_running_total(
            deltas, col("change"), order=["instant"], block=hour_bucket
        )


def select_training_rows(
    df: DataFrame, splits: Sequence[Split], time_col: str
) -> DataFrame:
    """Return each row once per split that trains on it, tagged with that split's ``fold``."""
    return _assign_folds(
        df, {split.fold: split.trains_on(time_col) for split in splits}
    )


def select_evaluation_rows(
    df: DataFrame, splits: Sequence[Split], time_col: str
) -> DataFrame:
    """Return each row once per split that evaluates on it, tagged with that split's ``fold``."""
    return _assign_folds(
        df, {split.fold: split.evaluates_on(time_col) for split in splits}
    )


def _assign_folds(df: DataFrame, fold_conditions: dict[int, Column]) -> DataFrame:
    folds = array(
        *(when(condition, fold) for fold, condition in fold_conditions.items())
    ).cast("array<int>")
    return df.withColumn("fold", explode(folds)).filter("fold IS NOT NULL")


def _find_safe_split_points(days: Sequence[Row]) -> list[int]:
    return [day.start for day in days[1:] if day.divided_batches == 0]
