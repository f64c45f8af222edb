"""Results are published atomically and are immutable once published."""

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc, lit, raise_error, reflect

from delaylens.operators.selection import deduplicate_by_key
from delaylens.schemas import InputError
from delaylens.storage import csv_files
from delaylens.storage.daily import UPDATE_COLUMN, DayPartitionedTable
from delaylens.storage.folders import Folder
from delaylens.storage.loose_files import unpack_files
from delaylens.storage.results import ResultStore
from delaylens.storage.scratch import materialize, new_scratch_path, get_checkpoint_dir
from tests.builders import table
from tests.comparing import assert_same_rows


def test_readers_see_latest_published_release(spark, out_dir):
    for row_count in (1, 2):
        with ResultStore(spark, out_dir).publish("job") as release:
            release.write("numbers", spark.range(row_count))
            assert (
                len(list(ResultStore(spark, out_dir).history("job"))) == row_count - 1
            )
    assert ResultStore(spark, out_dir).read("job", "numbers").count() == 2


def test_failed_publish_keeps_previous_release_current(spark, out_dir):
    store = ResultStore(spark, out_dir)
    with store.publish("job") as release:
        release.write("numbers", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.publish("job") as release:
        release.write_all(
            {"numbers": spark.range(5), "broken": lambda: spark.range(1 // 0)}
        )
    assert (
        store.read("job", "numbers").count()
        == ResultStore(spark, out_dir).read("job", "numbers").count()
        == 1
    )


def test_store_reads_own_release_after_another_store_publishes(spark, out_dir):
    stores = {row_count: ResultStore(spark, out_dir) for row_count in (1, 2)}
    for row_count, store in stores.items():
        with store.publish("job") as release:
            release.write("numbers", spark.range(row_count))
    assert stores[1].read("job", "numbers").count() == 1


def test_read_all_reports_all_missing_results(spark, out_dir):
    with pytest.raises(InputError, match="first/a, first/b, second/c"):
        ResultStore(spark, out_dir).read_all({"first": ["a", "b"], "second": ["c"]})


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert new_scratch_path(spark) != new_scratch_path(spark)
    assert checkpoint_dir in new_scratch_path(spark)
    materialized_df = materialize(
        spark.range(3).select(reflect(lit("java.lang.Math"), lit("random")))
    )
    assert materialized_df.collect() == materialized_df.select("*").collect()


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        "",
        None,
        " padded ",
        "007",
        'a,"b"',
        "two\nlines\r\n",
        "a\\b\\",
        '\\"',
        "#1",
        "null",
        "é\U0001f68b",
    ]
    df = table(
        spark,
        "first string, second string",
        [(first, second) for first in values for second in values],
    )
    csv_files.write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(csv_files.read_csv_text(spark, str(tmp_path / "csv")), df)


def test_unpack_files_never_writes_outside_target_dir(spark, tmp_path):
    paths = ["run/kept é.xml", "../escaped.xml", "/absolute.xml", "run/" + "x" * 256]
    files_df = table(
        spark,
        "file_path string, content binary",
        [(path, b"\x00\xff") for path in paths],
    )
    result_rows = unpack_files(
        files_df, Folder(spark, str(tmp_path / "a folder"))
    ).collect()
    assert dict(result_rows) == {paths[0]: None} | dict.fromkeys(paths[1:], b"\x00\xff")
    unpacked = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert unpacked == {tmp_path / "a folder" / paths[0]: b"\x00\xff"}


def test_day_partitioned_table_updates_only_affected_partitions(spark, out_dir):
    def make_df(*rows):
        return table(spark, "day int, note string", rows)

    def get_latest_records(df):
        return deduplicate_by_key(df, ["day"], [desc(UPDATE_COLUMN)])

    daily = DayPartitionedTable(
        Folder(spark, out_dir),
        {"day": "int", "note": "string"},
        col("day"),
        get_latest_records,
    )
    assert daily.read().isEmpty()
    daily.append(make_df((1, "kept"), (2, "old")), increment=0)
    day_1_files = daily.read({1}).inputFiles()
    daily.append(make_df((2, "new"), (3, "added")), increment=1)
    with pytest.raises(SparkRuntimeException):
        daily.append(
            make_df((1, "lost")).withColumn(
                "note", raise_error("stopped").cast("string")
            ),
            increment=2,
        )

    assert_same_rows(daily.read(), make_df((1, "kept"), (2, "new"), (3, "added")))
    assert daily.read({1}).inputFiles() == day_1_files
    assert [daily.includes(increment) for increment in range(3)] == [True, True, False]
    for version in range(7):
        daily.append(make_df((2, f"take {version}")))
        assert [row.note for row in daily.read({2}).collect()] == [f"take {version}"]
    assert len(daily.read({2}).inputFiles()) == 2


def test_unpack_files_does_not_copy_content_buffers(spark, tmp_path, monkeypatch):
    files_df = spark.createDataFrame([], "file_path string, content binary")
    monkeypatch.setattr(type(files_df), "mapInArrow", lambda df, func, schema: func)
    write_batches = unpack_files(files_df, Folder(spark, str(tmp_path)))
    paths = [*map(str, range(40)), ".."]
    contents = [bytes(100_000)] * 40 + [b"kept"]
    batch = pa.record_batch(
        {"file_path": paths, "content": contents, "is_legal": [True] * 40 + [False]}
    )
    output_batches = write_batches(iter([batch]))
    allocated_before = pa.total_allocated_bytes()
    result = next(output_batches)
    assert pa.total_allocated_bytes() - allocated_before < 100_000
    assert result["content"].to_pylist() == [None] * 40 + [b"kept"]
    assert (tmp_path / "39").read_bytes() == contents[39]
