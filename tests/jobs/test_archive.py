"""Tests for run and response archiving and input readiness checks. The file contents are synthetic."""

from pathlib import Path

from delaylens.jobs import archive
from delaylens.plans.archive import RUN_COUNT_COLUMNS
from delaylens.storage.results import ResultStore
from tests.builders import at, write_tables
from tests.comparing import assert_same_rows, index_by_key

DEPARTURES_CSV = (
    b'station_id,city\r\nS1,Aldon\r\nS1,Aldon\r\n\r\nS2,"aldon\nwest"\r\nS3,\r\n'
)
WEATHER_CSV = b"city\nAldon\n"
RUNS = {
    "complete": (DEPARTURES_CSV, WEATHER_CSV),
    "few_columns": (b"line\n7\n", b"temperature_c\n1\n2\n"),
    "earlier": (b"", None),
    "no_weather": (DEPARTURES_CSV, None),
    "no_departures": (b"city\n\n", WEATHER_CSV),
    "empty_weather": (DEPARTURES_CSV, b""),
}


def make_snapshot_files(runs):
    return [
        {"file_path": f"{snapshot_type}_snapshot_{run}.csv", "content": content}
        for run, contents in runs.items()
        for snapshot_type, content in zip(["departure", "weather"], contents)
        if content is not None
    ]


def run_archive(spark, folder, runs, out_dir):
    manifest = [
        {
            "departure_file": f"departure_snapshot_{run}.csv",
            "weather_file": "any",
            "archived_at": at("10:00"),
        }
        for run in ("earlier", "gone")
    ]
    data_dir = write_tables(
        folder, snapshot_files=make_snapshot_files(runs), collection_manifest=manifest
    )
    return index_by_run(archive.archive_collection_runs(spark, data_dir, out_dir))


def index_by_run(runs_df):
    rows_by_file = index_by_key(runs_df, "departure_file")
    return {
        path.removeprefix("departure_snapshot_").removesuffix(".csv"): row
        for path, row in rows_by_file.items()
    }


def test_only_new_and_complete_runs_are_archived(spark, tmp_path, out_dir):
    results = run_archive(spark, tmp_path, RUNS, out_dir)
    assert {
        run: [row[name] for name in ("status", *RUN_COUNT_COLUMNS)]
        for run, row in results.items()
    } == {
        "complete": ["archived", 4, 2, 3, 1, 1],
        "few_columns": ["archived", 1, None, None, 2, None],
        "earlier": ["already_archived", *[None] * 5],
        **{
            run: ["refused", *[None] * 5]
            for run in ("no_weather", "no_departures", "empty_weather")
        },
    }
    accepted = {run: RUNS[run] for run in ("complete", "few_columns")}
    assert_same_rows(
        ResultStore(spark, out_dir).read(archive.RUN_ARCHIVE, "files"),
        make_snapshot_files(accepted),
    )


def test_rerun_archives_only_new_runs(spark, tmp_path, out_dir):
    initial_runs = {"complete": RUNS["complete"]}
    new_runs = {"later": RUNS["complete"]}
    run_archive(spark, tmp_path / "first", initial_runs, out_dir)
    before = index_by_run(
        ResultStore(spark, out_dir).read(archive.RUN_ARCHIVE, "manifest")
    )
    results = run_archive(spark, tmp_path / "second", initial_runs | new_runs, out_dir)
    release = ResultStore(spark, out_dir).current(archive.RUN_ARCHIVE)
    after = index_by_run(release.read("manifest"))

    assert set(before) == {"earlier", "gone", "complete"}
    assert results["complete"]["status"] == "archived"
    assert after.pop("later")["archived_at"] > before["complete"]["archived_at"]
    assert after == before
    assert_same_rows(release.read("files"), make_snapshot_files(new_runs))


def test_latest_response_per_stop_is_stored_byte_for_byte(spark, tmp_path, out_dir):
    columns = (
        "request_id",
        "station_id",
        "collection_timestamp",
        "http_status",
        "body",
    )
    responses = [
        (1, "S1", at("10:05"), 200, "<cut off é\r\n"),
        (2, "S1", at("10:00"), 200, "<earlier/>"),
        (3, "S1", at("10:09"), 500, "<failed/>"),
        (4, "S2", at("10:00"), 200, "<long name/>"),
    ]
    data_dir = write_tables(
        tmp_path,
        board_responses=[
            {"batch_id": "run", **dict(zip(columns, row))} for row in responses
        ],
        stops=[
            {
                "station_id": station,
                "city": "Mühle",
                "station_type": "local",
                "station_name": name,
            }
            for station, name in {"S1": "Gare, Süd/Ost", "S2": "x" * 300}.items()
        ],
    )
    index = index_by_key(
        archive.archive_raw_responses(spark, data_dir, out_dir), "request_id"
    )
    release = ResultStore(spark, out_dir).current("raw_responses")

    path = "run/muehle_local_gare_sued_ost.xml"
    assert index[1] == {
        "file_path": path,
        "request_id": 1,
        "responses": 2,
        "byte_count": 13,
    }
    assert (
        Path(release.folder.path, "responses", path).read_bytes()
        == "<cut off é\r\n".encode()
    )
    assert (
        index_by_key(release.read("unnameable_responses"), "request_id")[4]["content"]
        == b"<long name/>"
    )


def test_empty_and_missing_inputs_are_not_ready(spark, tmp_path, out_dir):
    files = make_snapshot_files(
        {"a": (DEPARTURES_CSV, b""), "b": (b"city\n", WEATHER_CSV)}
    )
    data_dir = write_tables(
        tmp_path, snapshot_files=files, weather_files=[], hub_coordinates=[]
    )
    groups = index_by_key(
        archive.check_input_readiness(spark, data_dir, out_dir), "input_group"
    )
    assert {name: (row["entries"], row["ready"]) for name, row in groups.items()} == {
        "departures": (2, True),
        "weather": (2, False),
        "coordinates": (0, False),
    }
    empty_files_df = ResultStore(spark, out_dir).read("input_readiness", "empty_files")
    assert_same_rows(
        empty_files_df,
        [{"input_group": "weather", "file_path": "weather_snapshot_a.csv"}],
    )
