"""Feature selection and encoding for delay models, fitted on training data only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.models.scaling import (
    ScalingParams,
    count_numeric_values,
    fit_scalings_from_counts,
    standardise_counts,
    standardised_name,
)
from delaylens.operators.profile import count_labels, most_frequent_label
from delaylens.operators.small import create_local_dataframe
from delaylens.schemas import DELAY, DELAYED, MEASURES, InputError
from delaylens.storage.scratch import materialize

CATEGORICAL = ("city", "transport_mode", "station_type", "product_category", "weekday")
NUMERIC = ("hour", "weekend", *MEASURES)

# Vocabularies are sent to every task with the model, so cardinality is checked before fitting.
MAX_CATEGORIES = 100_000

_EXCLUDED_COLUMNS_BY_REASON = {
    "It is the target, or gives the target away.": (
        DELAY,
        DELAYED,
        "estimated_departure",
        "has_realtime",
    ),
    "A point in time never recurs; hour and weekday stand in for it.": (
        "collection_timestamp",
        "scheduled_departure",
        "reference_timestamp",
    ),
    "It describes how the row was sampled or matched, not the departure.": (
        "minutes_until_departure",
        "weather_time_gap_minutes",
    ),
    "A model would memorise this identifier instead of generalising.": (
        "batch_id",
        "weather_source_batch",
        "journey_ref",
        "line",
        "public_code",
        "train_number",
    ),
}
EXCLUDED_FEATURES = {
    column: reason
    for reason, columns in _EXCLUDED_COLUMNS_BY_REASON.items()
    for column in columns
}


@dataclass(frozen=True)
class Features:
    """A set of model features, validated against known sources of target leakage."""

    categorical: tuple[str, ...] = CATEGORICAL
    numeric: tuple[str, ...] = NUMERIC

    def __post_init__(self):
        violations = [
            f"{name}: {EXCLUDED_FEATURES[name]}"
            for name in self.names
            if name in EXCLUDED_FEATURES
        ]
        if violations:
            raise InputError(f"Refused as features. {' '.join(violations)}")
        if not self.names:
            raise InputError("A model needs at least one feature")

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names."""
        return self.categorical + self.numeric

    def among(self, columns: Sequence[str]) -> "Features":
        """Return the subset of features present in ``columns``."""
        return Features(
            *(
                tuple(name for name in group if name in columns)
                for group in (self.categorical, self.numeric)
            )
        )

    def manifest(self, df: DataFrame) -> DataFrame:
        """Return one row per column of ``df`` stating whether it is used as a feature and why."""

        def build_entry(name: str) -> dict:
            if name in self.categorical:
                role = "categorical"
                reason = "Known before departure; filled with the commonest value, then one-hot."
            elif name in self.numeric:
                role = "numeric"
                reason = (
                    "Known before departure; filled with the median, then standardised."
                )
            else:
                role = "excluded"
                reason = EXCLUDED_FEATURES.get(name, "Not among the chosen features.")
            return {
                "feature": name,
                "role": role,
                "used": role != "excluded",
                "reason": reason,
            }

        schema = {
            "feature": "string",
            "role": "string",
            "used": "boolean",
            "reason": "string",
        }
        return create_local_dataframe(
            df.sparkSession, map(build_entry, df.columns), schema
        )


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing that uses only MLlib stages, so it can be saved and loaded with a model.

    Stores the training ``row_count`` and, in ``score_counts``, the value counts of any standardised numeric
    features. Tree models derive their split thresholds from these instead of rescanning the data.
    """

    features: Features
    category_counts: dict[str, int]
    scalings: list[ScalingParams]
    pipeline: PipelineModel
    row_count: int
    score_counts: DataFrame | None

    @classmethod
    def fit(cls, train_df: DataFrame, features: Features, row_count: int) -> "Encoding":
        """Fit imputation values, vocabularies and scaling parameters on ``train_df``, which has ``row_count`` rows."""
        category_counts, modes, scalings, score_counts_df = {}, {}, [], None
        if features.categorical:
            label_counts_df = materialize(count_labels(train_df, features.categorical))
            category_counts, modes = _compute_category_statistics(
                label_counts_df, features.categorical
            )
        if features.numeric:
            numeric_counts_df = materialize(
                count_numeric_values(train_df, features.numeric)
            )
            scalings = fit_scalings_from_counts(
                numeric_counts_df, features.numeric, row_count
            )
            score_counts_df = standardise_counts(numeric_counts_df, scalings)
        expressions = [
            *(
                f"{_label_sql(name, fill_value)} AS `{name}_label`"
                for name, fill_value in modes.items()
            ),
            *(
                f"{scaling.sql()} AS `{standardised_name(scaling.column)}`"
                for scaling in scalings
            ),
        ]
        stages = [build_add_columns_stage(expressions)]
        if category_counts:
            label_cols, indicator_cols = (
                [f"{name}_{suffix}" for name in category_counts]
                for suffix in ("label", "indicators")
            )
            index_cols = list(map(place_name, category_counts))
            # Unseen categories share the last index, which is dropped from the one-hot encoding.
            stages += [
                StringIndexer(
                    inputCols=label_cols,
                    outputCols=index_cols,
                    stringOrderType="alphabetAsc",
                    handleInvalid="keep",
                ),
                OneHotEncoder(
                    inputCols=index_cols, outputCols=indicator_cols, dropLast=True
                ),
            ]
            # StringIndexer merges the labels from all partitions in one task, so fit it on deduplicated labels.
            label_exprs = (
                f"if(field = '{name}', label, NULL) AS `{name}`"
                for name in features.names
            )
            train_df = label_counts_df.selectExpr(*label_exprs)
        return cls(
            features,
            category_counts,
            scalings,
            Pipeline(stages=stages).fit(train_df),
            row_count,
            score_counts_df,
        )

    @property
    def saw_weather(self) -> bool:
        """Whether the training data contained any non-null weather measurement."""
        return any(
            scaling.observed for scaling in self.scalings if scaling.column in MEASURES
        )

    def table(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the features encoded as category indices (null if unseen) and z-scores."""

        def build_index_sql(name: str) -> str:
            cardinality = self.category_counts.get(name)
            return (
                f"nullif(`{place_name(name)}`, {cardinality})"
                if cardinality
                else "NULL"
            )

        return self.pipeline.transform(df).selectExpr(
            *keep,
            *(
                f"int({build_index_sql(name)}) AS `{name}_index`"
                for name in self.features.categorical
            ),
            *map(standardised_name, self.features.numeric),
        )


def place_name(column: str) -> str:
    """Return the name of the category index column, in which unseen values are indexed after all known ones."""
    return f"{column}_place"


def build_add_columns_stage(expressions: Sequence[str]) -> SQLTransformer:
    """Build a pipeline stage that appends SQL ``expressions`` to the input columns."""
    return SQLTransformer(
        statement=f"SELECT {', '.join(['*', *expressions])} FROM __THIS__"
    )


def _compute_category_statistics(
    label_counts_df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], dict[str, str]]:
    """Return the cardinality and mode of each column that has non-null values."""
    summary_df = label_counts_df.groupBy("field").agg(
        F.count("*"), most_frequent_label()
    )
    rows = sorted(summary_df.collect(), key=lambda row: columns.index(row.field))
    for name, count, _ in rows:
        if count > MAX_CATEGORIES:
            raise InputError(
                f"{name} has {count:,} values; at most {MAX_CATEGORIES:,} can be one-hot encoded"
            )
    return {name: count for name, count, _ in rows}, {
        name: label for name, _, label in rows
    }


def _label_sql(column: str, fill_value: str) -> str:
    # The fill value comes from the data, so use a hex literal to avoid SQL escaping.
    # The prefix is needed because MLlib rejects empty category names.
    return f"concat('=', coalesce(`{column}`, string(X'{fill_value.encode().hex()}')))"
