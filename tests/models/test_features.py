"""Test that feature encoding is fitted on training data only and that columns causing leakage are rejected."""

from collections import Counter

import numpy as np
import pytest

from delaylens.models.features import Encoding, Features
from delaylens.schemas import ANALYSIS_DATASET_SCHEMA, InputError, to_ddl
from tests.builders import table
from tests.comparing import index_by_key, records

SCHEMA = "id int, city string, weekday string, temperature_c double, hour int, wind_gust_kmh double"
FEATURES = Features(("city", "weekday"), ("temperature_c", "hour", "wind_gust_kmh"))


def test_imputation_indexing_and_scaling_are_fitted_on_training_data(spark):
    most_frequent_city = "it's \\ ${x} __THIS__"
    train_rows = [
        (0, most_frequent_city, None, 1.0, 7, None),
        (1, most_frequent_city, None, 2.0, 7, None),
        (2, "", None, 9.0, 7, None),
    ]
    train_rows += [(3, "z", None, None, 7, None), (4, "z", None, 4.0, 7, None)]
    test_rows = [
        (5, None, "Monday", None, 9, 30.0),
        (6, "unseen", None, 100.0, 7, None),
    ]
    encoding = Encoding.fit(table(spark, SCHEMA, train_rows), FEATURES, len(train_rows))
    encoded = records(
        encoding.table(
            table(spark, SCHEMA, train_rows + test_rows), keep=["id"]
        ).orderBy("id")
    )

    def get_column(name):
        return [row[name] for row in encoded]

    imputed = np.array([1.0, 2.0, 9.0, 3.0, 4.0, 3.0, 100.0])
    assert get_column("city_index") == [1, 1, 0, 2, 2, 1, None]
    assert get_column("weekday_index") == [None] * 7
    assert get_column("temperature_z") == pytest.approx(
        (imputed - imputed[:5].mean()) / imputed[:5].std()
    )
    assert get_column("hour_z") == [0, 0, 0, 0, 0, 2, 0]
    assert get_column("wind_gust_z") == [0, 0, 0, 0, 0, 30, 0]


@pytest.mark.parametrize(
    "name",
    [
        "predicted_delay_minutes",
        "estimated_departure",
        "minutes_until_departure",
        "journey_ref",
        "batch_id",
    ],
)
def test_rejects_leakage_columns(name):
    with pytest.raises(InputError, match=name):
        Features(numeric=("hour", name))


def test_rejects_dataset_without_features():
    with pytest.raises(InputError, match="at least one feature"):
        Features().among(["origin"])


def test_manifest_documents_every_column(spark):
    manifest = index_by_key(
        Features().manifest(spark.createDataFrame([], to_ddl(ANALYSIS_DATASET_SCHEMA))),
        "feature",
    )
    assert set(manifest) == set(ANALYSIS_DATASET_SCHEMA)
    assert {name for name, row in manifest.items() if row["used"]} == set(
        Features().names
    )
    assert "gives the target away" in manifest["estimated_departure"]["reason"]


def test_z_score_counts_include_imputed_values(spark):
    train_rows = [
        (i, "A", None, [1.0, None, 9.0, 2.5][i % 4], i % 3, None) for i in range(9)
    ]
    train_df = table(spark, SCHEMA, train_rows)
    encoding = Encoding.fit(train_df, FEATURES, len(train_rows))
    encoded = records(encoding.table(train_df, keep=[]))
    expected = Counter(
        (name, score)
        for row in encoded
        for name, score in row.items()
        if name.endswith("_z")
    )
    assert {
        (row.column, row.value): row.ties for row in encoding.score_counts.collect()
    } == expected
