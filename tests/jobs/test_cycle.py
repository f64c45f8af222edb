"""Tests for the collection cycle and snapshot file audit. All responses and files are synthetic."""

from delaylens.jobs.collection import audit_snapshot_files
from delaylens.jobs.cycle import JOB, read_archived_snapshots, run_collection_cycle
from delaylens.sources.snapshot_files import (
    parse_departure_records,
    parse_weather_records,
)
from delaylens.storage.results import ResultStore
from tests.builders import at, write_tables
from tests.sources.test_xml import build_stop_event_response, build_stop_event

DEPARTURE_TIMES_XML = "<TimetabledTime>2025-10-06T10:10:00Z</TimetabledTime><EstimatedTime>2025-10-06T10:12:00Z</EstimatedTime>"
SPECIAL_CHARS_DESTINATION = '<DestinationText><Text> A,\n"B"</Text></DestinationText>'
DELAYED_EVENT = build_stop_event(
    SPECIAL_CHARS_DESTINATION,
    f"<ServiceDeparture>{DEPARTURE_TIMES_XML}</ServiceDeparture>",
)
WEATHER_CSV = b"reference_timestamp;tre200s0;rre150z0;ure200s0;fu3010z0\n06.10.2025 09:50;1.5;0;70;9"


def write_collection_inputs(data_dir, responses):
    defaults = {
        "station_id": "S1",
        "collection_timestamp": at("10:00"),
        "http_status": 200,
    }
    response_rows = [
        defaults | dict(request_id=i, batch_id=batch_id, body=body)
        for i, (batch_id, body) in enumerate(responses)
    ]
    return write_tables(
        data_dir,
        board_responses=response_rows,
        stops=[
            dict(
                station_id="S1",
                city="Aldon",
                station_type="rail",
                station_name="Central",
            )
        ],
        weather_stations=[
            dict(weather_station_abbr="ALD", city="Aldon", weather_station_name="Hill")
        ],
        weather_files=[
            dict(
                file_path=f"{batch_id}/ald_t_now.csv",
                collection_timestamp=at("10:00"),
                content=WEATHER_CSV,
            )
            for batch_id in ("20251006_100000", "20251231_000000")
        ],
    )


def test_archives_each_batch_once_with_latest_weather_as_of_batch(
    spark, tmp_path, out_dir
):
    early_batch = "20251006_093000"
    normal_batch = "20251006_100000"
    empty_batch = "20251006_103000"
    later_batch = "20251009_080000"
    responses = [
        (early_batch, build_stop_event_response(DELAYED_EVENT)),
        (
            normal_batch,
            build_stop_event_response(DELAYED_EVENT, DELAYED_EVENT, build_stop_event()),
        ),
        (normal_batch, "cut <"),
        (empty_batch, build_stop_event_response()),
    ]
    expected = {
        (early_batch, 1, 0, None, "no_weather", *[None] * 6),
        (normal_batch, 2, 1, normal_batch, "archived", 3, 2, 1, 1, 1, 1),
        (empty_batch, 1, 0, normal_batch, "no_departures", *[None] * 6),
    }
    assert (
        set(
            run_collection_cycle(
                spark, write_collection_inputs(tmp_path, responses), out_dir
            ).collect()
        )
        == expected
    )

    rerun_df = run_collection_cycle(
        spark,
        write_collection_inputs(
            tmp_path,
            [*responses, (later_batch, build_stop_event_response(build_stop_event()))],
        ),
        out_dir,
    )
    assert set(rerun_df.collect()) == expected | {
        (later_batch, 1, 0, normal_batch, "archived", 1, 0, 1, 1, 1, 1)
    }
    store = ResultStore(spark, out_dir)
    assert sorted(row.batch_id for row in store.read(JOB, "manifest").collect()) == [
        normal_batch,
        later_batch,
    ]
    files_df = read_archived_snapshots(store)
    assert files_df.count() == 3
    assert parse_departure_records(files_df).select(
        "destination", "predicted_delay_minutes"
    ).dropna().collect() == 2 * [(' A,\n"B"', 2.0)]
    assert parse_weather_records(files_df).select(
        "weather_source_batch", "temperature_c"
    ).collect() == [(normal_batch, 1.5)]


def test_cycle_reports_no_departures_when_all_requests_fail(spark, tmp_path):
    (batch_summary,) = run_collection_cycle(
        spark, write_collection_inputs(tmp_path, [("20251007_000000", "Bad gateway")])
    ).collect()
    assert (batch_summary.status, batch_summary.failed_requests) == ("no_departures", 1)


def test_audit_reports_each_error_and_quarantines_invalid_records_once(
    spark, tmp_path, out_dir
):
    header = "cancelled,operating_day,journey_ref,station_id,city,collection_timestamp,scheduled_departure,hour"
    timestamp = "2025-10-06T10:00:00Z"
    files = {
        "departure_snapshot_1.csv": f'{header}\r\n,d,"two\nlines",s,c,{timestamp},{timestamp},?\r\n\r\n'
        f'maybe,d,,s,c," soon",{timestamp},9',
        "weather_snapshot_1.csv": f"city,weather_station_abbr,reference_timestamp,wind_gust_kmh\nc,A,{timestamp},NaN\n",
        "weather_snapshot_2.csv": "city\n",
        "departure_snapshot_1.csv.tmp": "city\nc\n",
    }
    rows = [
        {"file_path": path, "content": text.encode()} for path, text in files.items()
    ]
    assert set(
        audit_snapshot_files(
            spark, write_tables(tmp_path, snapshot_files=rows), out_dir
        ).collect()
    ) == {
        ("departure_snapshot_1.csv", 2, "cancelled", "unreadable", "maybe"),
        ("departure_snapshot_1.csv", 2, "journey_ref", "missing", None),
        ("departure_snapshot_1.csv", 2, "collection_timestamp", "unreadable", " soon"),
        ("weather_snapshot_1.csv", 1, "weather_station_name", "missing", None),
        ("weather_snapshot_1.csv", 1, "wind_gust_kmh", "unreadable", "NaN"),
    }
    quarantined_rows = (
        ResultStore(spark, out_dir)
        .read("snapshot_audit", "quarantine")
        .orderBy("source_file")
        .collect()
    )
    assert [row.fields[-1] for row in quarantined_rows] == ["9", "NaN"]
