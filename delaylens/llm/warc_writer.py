"""Write pages as ZIP packages in the WACZ layout: a stored WARC member, its CDXJ index and a manifest."""

import gzip
import hashlib
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, make_valid_utf8, sha2, unhex

from delaylens.llm.arrays import text_chunk_slices
from delaylens.llm.documents import to_utf8_bytes
from delaylens.llm.warc_records import format_record, payload_digest
from delaylens.operators.lookup import broadcast_if_small, join_lookup
from delaylens.schemas import require_columns
from delaylens.storage.folders import Folder

PAGE_ID_HEADER = "WARC-Page-ID"
PACKAGE_BYTES = 256 * 2**20

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_PACKAGE_RECORDS = 200_000
_GZIP_LEVEL = 1
_CHUNK_BYTES = 2**20


def write_packages(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return each ``package`` and its ``n_records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written
    as the response and the others as revisits. A null ``html`` becomes an empty payload, a null ``url``
    becomes a URN, and a null ID sorts lowest. Duplicate input rows each produce a record.

    Each task attempt writes to unique file names. The result, also saved to
    ``folder/packages.parquet``, lists only packages from successful attempts.
    """
    records_df = require_columns(pages_df, ("page_id", "url", "html"), "pages").select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    records_df = records_df.withColumn("content", unhex(sha2("payload", 256)))
    grouped_by_hash = records_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = grouped_by_hash.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    records_df = join_lookup(
        records_df,
        broadcast_if_small(duplicates_df.select("content", "original")),
        ["content"],
    ).drop("content")
    uri = Folder(pages_df.sparkSession, folder).arrow_uri()
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in text_chunk_slices(batch["payload"], _CHUNK_BYTES)
        )
        pending_pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        file_system.create_dir(root)
        for first_page in pending_pages:
            name = f"{uuid.uuid4().hex}.wacz"
            with file_system.open_output_stream(
                f"{root}/{name}", buffer_size=_CHUNK_BYTES
            ) as stream:
                n_records = _fill_package(
                    stream,
                    chain([first_page], pending_pages),
                    package_bytes,
                    captured_at_utc,
                )
            yield pa.record_batch(
                {"package": [f"{uri}/{name}"], "n_records": [n_records]}
            )

    records_df.mapInArrow(
        write_partition, "package string, n_records long"
    ).write.parquet(f"{folder}/packages.parquet")
    return pages_df.sparkSession.read.parquet(f"{folder}/packages.parquet")


def _fill_package(
    stream: pa.NativeFile,
    pages: Iterator[dict],
    package_bytes: int,
    captured_at: datetime,
) -> int:
    """Write pages until the package is full and return the record count.

    Each record is a separate gzip member so that it can be read independently.
    """
    entries, offset, archive_hash = [], 0, hashlib.sha256()
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                url = quote(
                    page["url"] or f"urn:page:{page['page_id']}",
                    safe=string.punctuation,
                )
                digest = f"sha1:{payload_digest(page['payload'])}"
                record = gzip.compress(
                    _format_page_record(page, url, digest, date), _GZIP_LEVEL, mtime=0
                )
                archive.write(record)
                archive_hash.update(record)
                location = {
                    "filename": _ARCHIVE.rpartition("/")[2],
                    "offset": offset,
                    "length": len(record),
                }
                entry = json.dumps({"url": url, "digest": digest, **location})
                entries.append(f"{_surt_key(url)} {timestamp} {entry}\n")
                offset += len(record)
                if offset >= package_bytes or len(entries) >= _MAX_PACKAGE_RECORDS:
                    break
        index = "".join(sorted(entries)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, _GZIP_LEVEL)
        resources = [
            {
                "name": path.rpartition("/")[2],
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for path, digest, size in (
                (_ARCHIVE, archive_hash, offset),
                (_INDEX, hashlib.sha256(index), len(index)),
            )
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(entries)


def _format_page_record(page: dict, url: str, digest: str, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}:{date}').urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(page["original"]),
        }
    return format_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
    )


def _surt_key(url: str) -> str:
    """Return the URL's SURT form (host labels reversed), used as the index sort key: ``org,example)/path``."""
    parts = re.match(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)", url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
        if parts
        else url.lower()
    )
