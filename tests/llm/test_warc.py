"""Test WACZ round trips and the ZIP directory parser's compatibility with ``zipfile``. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from delaylens.llm.jobs import archive_pages
from delaylens.llm.warc_reader import find_packages, read_packages, resolve_revisits
from delaylens.llm.warc_writer import PAGE_ID_HEADER, write_packages
from delaylens.llm.zip_directory import read_lines, read_members
from tests.llm.corpora import collect_multiset, prose, read_sample_rows


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def pages(spark, rows):
    schema = (
        "page_id long, url string, html string, payload int, content int, original int"
    )
    return spark.createDataFrame([(*row, 0, 0, 0) for row in rows], schema)


def write_third_party_package(
    path, records, *, indexed=True, method=zipfile.ZIP_STORED
):
    """Write a WACZ package as third-party tools do, with string offsets in a gzip index that omits the first record."""
    index_lines, offset = [b"!meta 0 {}"], 0
    for i, record in enumerate(records):
        entry = dict(
            url=f"http://x/{i}",
            offset=str(offset),
            length=str(len(record)),
            filename="a.warc.gz",
        )
        index_lines += [f"x)/{i} 20250101000000 {json.dumps(entry)}".encode()] * (i > 0)
        offset += len(record)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc.gz", b"".join(records), method)
        if indexed:
            package.writestr(
                "indexes/index.cdx.gz",
                b"".join(gzip.compress(line + b"\n") for line in index_lines),
            )


def make_resource_record(payload_digit):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX: a\r\n b\r\nContent-Length: 1\r\n\r\n"
    )
    return gzip.compress(header + b"%d\r\n\r\n" % payload_digit)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    contents = {
        "empty": b"",
        "größe.txt": b"a\nb\n" * 40_000,
        "PK": b"PK\x05\x06" * 30,
        "tiny": b"x",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 a comment that looks like an end record"
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    file = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"\n".join(read_lines(file, member))
        for member in read_members(file)
    } == contents


def test_edge_case_pages_round_trip(spark, out_dir):
    long_text = prose(1, 300_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, "http://a/x y\r\nEvil: {1}", warc_like_text),
        (7, None, warc_like_text),
        (None, "", warc_like_text),
    ]
    rows += [
        (2, "u", None),
        (3, "u", ""),
        (4, "http://ü/", long_text),
        (5, "v", "twice"),
        (5, "v", "twice"),
    ]
    original_ids = ["7", None, "7", "3", None, None, None, None]
    packages_df = write_packages(
        pages(spark, rows).coalesce(1), out_dir, package_bytes=800
    )
    assert packages_df.count() > 2
    for path, n_records in packages_df.collect():
        with zipfile.ZipFile(path) as package:
            assert (
                package.testzip() is None
                and len(package.read("indexes/index.cdxj").splitlines()) == n_records
            )
    records_df = read_packages(packages_df, split_bytes=100)
    assert collect_multiset(resolve_revisits(records_df, PAGE_ID_HEADER)) == Counter(
        (
            page_id and str(page_id),
            len((html or "").encode()),
            digest(html),
            "revisit" if original_id else "response",
            original_id,
            None,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids)
    )
    assert collect_multiset(records_df, "payload") == {
        (b"",): 4,
        (warc_like_text.encode(),): 1,
        (long_text.encode(),): 1,
        (b"twice",): 2,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out_dir):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records_df = read_packages(
        write_packages(pages(spark, rows), out_dir, min_revisit_bytes=3)
    )
    assert set(
        collect_multiset(
            resolve_revisits(records_df, PAGE_ID_HEADER).filter(
                "record_type = 'revisit'"
            ),
            "key",
        )
    ) == {("3",)}


def test_reads_third_party_packages_with_and_without_url_filter(spark, tmp_path):
    write_third_party_package(
        tmp_path / "with index.wacz", [make_resource_record(i) for i in range(5)]
    )
    write_third_party_package(
        tmp_path / "bare.wacz",
        [make_resource_record(8), make_resource_record(9)],
        indexed=False,
    )
    packages_df = find_packages(spark, str(tmp_path))
    assert collect_multiset(read_packages(packages_df, split_bytes=1), "payload") == {
        (b"%d" % n,): 1 for n in (0, 1, 2, 3, 4, 8, 9)
    }
    assert set(
        collect_multiset(read_packages(packages_df, "/[24]$"), "payload", "headers.x")
    ) == {(b"2", "a b"), (b"4", "a b")}


def test_corruption_is_reported_and_isolated_to_its_byte_range(spark, tmp_path):
    # These files are corrupted on purpose.
    write_third_party_package(
        tmp_path / "torn.wacz",
        [
            make_resource_record(0),
            make_resource_record(1)[:-20],
            make_resource_record(2),
        ],
    )
    write_third_party_package(
        tmp_path / "deflated.wacz",
        [make_resource_record(3)],
        method=zipfile.ZIP_DEFLATED,
    )
    (tmp_path / "text.wacz").write_text("not a package")
    records = read_packages(
        find_packages(spark, str(tmp_path)), split_bytes=1
    ).collect()
    assert sorted(row.payload for row in records if not row.error) == [b"0", b"2"]
    assert sorted(Path(row.package).stem for row in records if row.error) == [
        "deflated",
        "text",
        "torn",
    ]


def test_empty_input_round_trips(spark, out_dir):
    assert (
        resolve_revisits(
            read_packages(write_packages(pages(spark, []), out_dir))
        ).collect()
        == []
    )


def test_archive_pages_reports_every_page(spark, small_sample):
    rows = read_sample_rows(small_sample, "pages", ["page_id", "html"])
    assert set(
        collect_multiset(
            archive_pages(spark, small_sample),
            "page_id",
            "payload_bytes",
            "payload_digest",
            "error",
        )
    ) == {(page_id, len(html.encode()), digest(html), None) for page_id, html in rows}
