"""Tests of individual reports against hand-computed results on synthetic rows."""

import pytest

from delaylens.jobs import collection, evaluation, integration
from tests.builders import at, departure, minutes, write_tables
from tests.comparing import records


@pytest.fixture
def data_of(tmp_path):
    def write_inputs(departures, readings=()):
        return write_tables(
            tmp_path,
            departure_snapshots=departures,
            weather_snapshots=readings,
            weather_files=[],
            weather_stations=[],
        )

    return write_inputs


def values(df, *columns):
    return sorted(
        (tuple(row[name] for name in columns or df.columns) for row in records(df)),
        key=str,
    )


def test_group_median_requires_ten_training_rows(spark, data_of):
    rows = [departure(f"r{n}", delay=n) for n in range(1, 11)]
    rows += [
        departure(f"b{n}", delay=20, transport_mode="bus", city="Brisk")
        for n in range(9)
    ]
    next_day = at("10:00", day=1)
    rows += [
        departure("rail", next_day, delay=5),
        departure("bus", next_day, delay=20, transport_mode="bus", city="Brisk"),
    ]
    data_dir = data_of(rows)
    predictions_df = evaluation.median_benchmarks(spark, data_dir)
    assert values(
        predictions_df,
        "journey_ref",
        "pred_median_baseline",
        "pred_group_median",
        "group_median_fallback",
    ) == [
        ("bus", 10.0, 10.0, True),
        ("rail", 10.0, 5.5, False),
    ]
    improvement_df = evaluation.group_improvement(spark, data_dir)
    assert values(
        improvement_df,
        "group_value",
        "baseline_mae",
        "model_mae",
        "mae_improvement_pct",
        "sort_order",
    ) == [
        ("Aldon", 5.0, 0.5, 90.0, 1),
        ("Brisk", 10.0, 10.0, 0.0, 2),
        ("bus", 10.0, 10.0, 0.0, 2),
        ("rail", 5.0, 0.5, 90.0, 1),
    ]


@pytest.mark.parametrize(
    ("days", "status"), [(20, "insufficient_test_dates"), (25, "evaluated")]
)
def test_bootstrap_requires_five_test_dates(spark, data_of, days, status):
    """Delays are always 1 minute for rail and 5 for buses, so absolute error is 2 (baseline) and 0 (group median)."""
    rows = [
        departure(mode, at("10:00", day - 30), delay=delay, transport_mode=mode)
        for day in range(days)
        for mode, delay in (("rail", 1), ("bus", 5))
    ]
    ci_bound = -2.0 if status == "evaluated" else None
    result_df = evaluation.paired_day_bootstrap(spark, data_of(rows))
    assert values(
        result_df, "metric", "difference", "ci_low", "ci_high", "test_dates", "status"
    ) == [
        (metric, -2.0, ci_bound, ci_bound, days // 5, status)
        for metric in ("mae", "rmse")
    ]


def test_funnel_revision_lead_time_and_gap_reports_for_single_journey(spark, data_of):
    delay_by_lead = {130: None, 14: 1, 12: 1, 10: 4, 2: 3}
    rows = [
        departure("J", at("12:10") - minutes(lead), minutes(lead), delay)
        for lead, delay in delay_by_lead.items()
    ]
    data_dir = data_of([*rows, departure(None, at("13:00"))])
    assert records(integration.selection_funnel(spark, data_dir)) == [
        dict(
            city="Aldon",
            raw_rows=6,
            missing_fields=1,
            no_estimate=1,
            outside_window=1,
            superseded=2,
            selected=1,
        )
    ]
    (revision_summary,) = values(integration.estimate_revisions(spark, data_dir))
    assert revision_summary[3:] == (4, at("11:56"), at("12:08"), 1.0, 3.0, 2, 3.0)
    assert values(integration.lead_time_coverage(spark, data_dir)) == [
        (0, 1, 1, 3),
        (10, 1, 1, 2),
        (130, 1, 0, None),
    ]
    assert records(collection.count_collection_gaps(spark, data_dir)) == [
        dict(
            station_id="S1",
            half_hours_seen=4,
            half_hours_missed=3,
            gaps=2,
            longest_gap_half_hours=2,
        )
    ]
