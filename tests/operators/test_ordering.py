"""Test row numbering, ranking and deduplication by key."""

import random

from pyspark.sql.functions import col, desc

from delaylens.operators.ordering import with_row_number, with_sort_order
from delaylens.operators.selection import deduplicate_by_key, ascending_nulls_last
from tests.builders import table
from tests.comparing import records


def test_with_row_number_handles_empty_input(spark):
    assert (
        records(with_row_number(table(spark, "name string", []), "id", ["name"])) == []
    )


def test_rankings_restart_per_group_with_nulls_last(spark):
    scores = [
        ("a", "v", -3.0),
        ("a", "w", None),
        ("a", "y", 8.0),
        ("a", "x", 8.0),
        ("a", "z", 0.0),
        ("b", "u", None),
    ]
    df = table(spark, "kind string, name string, score double", scores)
    ranked_df = with_sort_order(df, col("score"), tie_break="name", by=["kind"])
    ranks = {row["name"]: row["sort_order"] for row in records(ranked_df)}
    assert ranks == {"x": 1, "y": 2, "z": 3, "v": 4, "w": 5, "u": 1}


def test_deduplicate_keeps_one_intact_row_per_key(spark):
    rows = [
        ("a", 2, None),
        ("a", 2, "kept"),
        ("a", 2, "kept"),
        ("a", 1, "early"),
        (None, 0, "also kept"),
    ]
    df = table(spark, "key string, score int, note string", rows).repartition(3)
    deduplicated_df = deduplicate_by_key(
        df, ["key"], [desc("score"), *ascending_nulls_last(["note"])]
    )
    assert {tuple(row.values()) for row in records(deduplicated_df)} == {
        ("a", 2, "kept"),
        (None, 0, "also kept"),
    }
    assert deduplicated_df.count() == 2
