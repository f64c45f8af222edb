"""End-to-end CLI tests, from raw file ingestion to exported results. All file contents are synthetic."""

import re

import pytest

from delaylens.cli import main
from delaylens.streaming.departures import LiveObservations
from tests.builders import (
    departure,
    history,
    read_rows,
    reading,
    write_rows,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.plain_parsers import parse_csv

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


def read_exported_records(export_dir):
    return [
        record
        for path in export_dir.glob("*.csv")
        for record in parse_csv(path.read_bytes())[1]
    ]


def test_gather_ingests_raw_files_and_reference_data(tmp_path):
    files = {
        "run 1/ald_t_now.csv": b"\xe9",
        "run 2/ald_t_now.csv": b"a;b",
        "run 2/\xe9%20_t_now.csv": b"c",
    }
    for path, content in files.items():
        (tmp_path / "raw (new)" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw (new)" / path).write_bytes(content)
    (tmp_path / "hubs.csv").write_text(
        'reference_stop,city,latitude,longitude,note\r\n"A, ""B""",Aldon,47.10,,x\r\n'
    )
    data_dir = tmp_path / "data"

    run("gather", "weather_files", tmp_path / "raw (new)", "--data", data_dir)
    run("gather", "hub_coordinates", tmp_path / "hubs.csv", "--data", data_dir)
    assert {
        row["file_path"]: row["content"] for row in read_rows(data_dir, "weather_files")
    } == files
    assert read_rows(data_dir, "hub_coordinates") == [
        {
            "city": "Aldon",
            "latitude": "47.10",
            "longitude": None,
            "reference_stop": 'A, "B"',
        }
    ]
    with pytest.raises(
        SystemExit,
        match="lacks required columns: station_id, station_type, station_name",
    ):
        run("gather", "stops", tmp_path / "hubs.csv", "--data", data_dir)


def test_follow_loads_landing_files_into_live_table(spark, tmp_path, out_dir):
    write_rows(
        tmp_path / "departure_snapshots" / "first.parquet",
        "departure_snapshots",
        [departure()] * 2,
    )
    run("follow", "observations", "--landing", tmp_path, "--out", out_dir)
    observations_df = LiveObservations(spark, f"{out_dir}/observations").read()
    assert_same_rows(observations_df.select(*departure()), [departure()])


def test_merge_accepts_deliveries_with_either_departures_or_weather(tmp_path, out_dir):
    departures_dir = write_tables(
        tmp_path / "boards", departure_snapshots=[departure()]
    )
    weather_dir = write_tables(tmp_path / "weather", weather_snapshots=[reading()])
    run("merge", 1, "--data", departures_dir, "--out", out_dir)
    run(
        "merge",
        2,
        "--data",
        weather_dir,
        "--out",
        out_dir,
        "--csv",
        tmp_path / "merged",
    )
    (row,) = read_exported_records(tmp_path / "merged")
    assert (
        row["weather_matched"],
        row["first_delivery"],
        row["last_changed_delivery"],
    ) == ("true", "1", "2")
    with pytest.raises(SystemExit, match="neither departures nor weather"):
        run("merge", 3, "--data", tmp_path, "--out", out_dir)
