"""Test the as-of join against a brute-force reference implementation."""

import random
from datetime import timedelta

import pytest

from delaylens.operators.asof import asof_join
from tests.builders import MICROSECOND, at, minutes, table
from tests.comparing import assert_same_rows, records

ROW_SCHEMA = "id int, key string, time timestamp"
CONTEXT_SCHEMA = "key string, context_time timestamp, rank int, payload string"


def join(spark, rows, context_rows, tolerance):
    return asof_join(
        table(spark, ROW_SCHEMA, rows),
        table(spark, CONTEXT_SCHEMA, context_rows),
        on=["key"],
        time="time",
        context_time="context_time",
        tolerance=tolerance,
        prefer_greatest=["rank"],
    )


def collect_payloads(joined_df):
    return [row["payload"] for row in records(joined_df.orderBy("id"))]


def generate_asof_inputs(seed):
    """Generate both join inputs with one hot key, on a coarse time grid so ties and boundary matches are common."""
    rng = random.Random(seed)

    def sample_key_and_time():
        time = (
            None
            if rng.random() < 0.03
            else at("00:00") + minutes(5 * rng.randrange(600))
        )
        return rng.choice(["hot", "hot", "hot", "a", "A", "a ", "", None]), time

    rows = [(row_id, *sample_key_and_time()) for row_id in range(300)]
    context_rows = [
        (*sample_key_and_time(), rank, rng.choice(["x", "y", None]))
        for rank in range(200)
    ]
    return rows + rows[:40], context_rows + context_rows[:40]


@pytest.mark.parametrize(
    "tolerance",
    [timedelta(0), minutes(30), timedelta(hours=1), timedelta(days=1), None],
)
def test_asof_join_matches_brute_force(spark, tolerance):
    rows, context_rows = generate_asof_inputs(seed=7)

    def build_expected_row(row_id, key, time):
        candidates = [
            context[1:]
            for context in context_rows
            if None not in (key, time, context[1])
            and context[0] == key
            and timedelta(0)
            <= time - context[1]
            <= (timedelta.max if tolerance is None else tolerance)
        ]
        best_match = max(
            candidates, key=lambda candidate: candidate[:2], default=(None, None, None)
        )
        return dict(
            zip(
                ["id", "key", "time", "context_time", "rank", "payload"],
                [row_id, key, time, *best_match],
            )
        )

    assert_same_rows(
        join(spark, rows, context_rows, tolerance),
        [build_expected_row(*row) for row in rows],
    )


def test_asof_join_matches_lateral_join(spark):
    rows, context_rows = generate_asof_inputs(seed=8)
    expected_df = spark.sql(
        """
        SELECT * FROM {rows} AS asking
        LEFT JOIN LATERAL (
            SELECT context_time, rank, payload FROM {contexts} AS known
            WHERE known.key = asking.key AND context_time BETWEEN time - INTERVAL 30 MINUTES AND time
            ORDER BY context_time DESC, rank DESC
            LIMIT 1
        )
        """,
        rows=table(spark, ROW_SCHEMA, rows),
        contexts=table(spark, CONTEXT_SCHEMA, context_rows),
    )
    assert_same_rows(join(spark, rows, context_rows, minutes(30)), expected_df)


def test_both_bounds_are_inclusive_to_the_microsecond(spark):
    times = [
        at("09:50") - MICROSECOND,
        at("09:50"),
        at("10:20"),
        at("10:20") + MICROSECOND,
    ]
    rows = [(row_id, "k", time) for row_id, time in enumerate(times)]
    assert collect_payloads(
        join(spark, rows, [("k", at("09:50"), 0, "hit")], minutes(30))
    ) == [None, "hit", "hit", None]


def test_ignores_future_context_row_even_when_closer(spark):
    context_rows = [("k", at("11:40"), 0, "past"), ("k", at("12:06"), 0, "future")]
    assert collect_payloads(
        join(spark, [(1, "k", at("12:05"))], context_rows, minutes(30))
    ) == ["past"]


def test_nulls_in_latest_context_row_are_not_forward_filled(spark):
    context_rows = [("k", at("09:40"), 0, "older"), ("k", at("09:50"), 0, None)]
    assert collect_payloads(
        join(spark, [(1, "k", at("10:00"))], context_rows, None)
    ) == [None]


def test_preserves_left_rows_when_context_is_empty(spark):
    assert collect_payloads(join(spark, [(1, "k", at("10:00"))], [], minutes(30))) == [
        None
    ]


def test_rejects_overlapping_non_key_columns(spark):
    df = table(spark, ROW_SCHEMA, [])
    with pytest.raises(ValueError, match="id, time"):
        asof_join(df, df, on=["key"], time="time", context_time="time")
