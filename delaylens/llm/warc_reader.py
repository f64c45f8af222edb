"""Read WARC records directly from ZIP packages (WACZ).

One task per package reads the ZIP directory and indexes and plans *splits*: byte ranges of a stored
archive aligned to record boundaries. Splits are distributed across the cluster and fetched with range
reads, so even a single large package is read in parallel without being extracted.
"""

import gzip
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, struct, substr, when
from pyspark.sql.pandas.types import from_arrow_schema

from delaylens.llm.warc_records import parse_records, payload_digest
from delaylens.llm.zip_directory import STORED, ZipMember, read_lines, read_members
from delaylens.operators.lookup import join_lookup
from delaylens.session import get_target_parallelism
from delaylens.storage.folders import Folder
from delaylens.storage.scratch import materialize

SPLIT_BYTES = 8 * 2**20

_RANGES_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "start": pa.int64(),
        "size": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
# Exceptions raised by corrupt data. Storage failures propagate to Spark, which retries the task.
_CORRUPTION_ERRORS = (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile)
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 1024


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the ``package`` URIs under ``folder`` without reading file contents."""
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    root = Folder(spark, folder)
    relative_path = substr("path", lit(len(root.qualified_path()) + 1))
    return files_df.select(
        concat(lit(root.arrow_uri()), relative_path).alias("package")
    )


def read_packages(
    packages_df: DataFrame,
    url_pattern: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read each distinct ``package`` into rows of ``member``, ``headers``, ``payload`` and ``payload_digest``.

    If ``url_pattern`` is set, only records whose indexed URL matches are read. Otherwise all records
    are read, indexed or not; an archive without an index is a single split. On corrupt data, only the
    rest of the split (or of the package's split planning) is skipped, and an ``error`` row is emitted.
    """

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (row["package"] for row in _rows(batches))
        return _to_record_batches(
            (
                split
                for path in paths
                for split in _plan_read_ranges(path, url_pattern, split_bytes)
            ),
            _RANGES_SCHEMA,
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (record for split in _rows(batches) for record in _read_range(**split)),
            _RECORDS_SCHEMA,
        )

    n_partitions = get_target_parallelism(packages_df.sparkSession)
    paths_df = (
        packages_df.select("package")
        .dropna()
        .repartition(n_partitions, "package")
        .distinct()
    )
    splits_df = paths_df.mapInArrow(
        plan_splits, from_arrow_schema(_RANGES_SCHEMA)
    ).repartition(n_partitions, "package", "start")
    return splits_df.mapInArrow(read_splits, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(
    records_df: DataFrame, key_header: str = "WARC-Target-URI"
) -> DataFrame:
    """Return each record's ``key``, ``record_type``, ``error`` and resolved payload size and digest.

    A revisit gets its size and digest from the response it references, and that response's key as ``refers_to``.
    All three are null if the response is missing from ``records_df``. Payloads are not shuffled.
    """
    headers = col("headers")
    metadata_df = materialize(
        records_df.select(
            headers[key_header.lower()].alias("key"),
            headers["warc-type"].alias("record_type"),
            when(headers["warc-type"] == "revisit", headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("holder"),
            length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "error",
        )
    )
    grouped_responses = metadata_df.where(
        "record_type = 'response' AND holder IS NOT NULL"
    ).groupBy("holder")
    originals_df = grouped_responses.agg(
        F.max(struct("key", "payload_bytes", "payload_digest")).alias("original")
    )
    is_revisit = col("record_type") == "revisit"
    return join_lookup(metadata_df, originals_df, ["holder"]).select(
        "key",
        *(
            when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        when(is_revisit, col("original.key")).alias("refers_to"),
        "error",
    )


def _plan_read_ranges(
    package: str, url_pattern: str | None, split_bytes: int
) -> Iterator[dict]:
    with _open(package) as file:
        try:
            members = list(read_members(file))
            archives = [
                member
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
            ]
            for member in (member for member in archives if member.method != STORED):
                yield {
                    "package": package,
                    "member": member.name,
                    "error": "the archive is not a stored member",
                }
            stored_archives = [member for member in archives if member.method == STORED]
            entries = _read_index_entries(file, members, stored_archives)
            if url_pattern is None:
                ranges = _compute_splits(stored_archives, entries, split_bytes)
            else:
                ranges = (
                    entry[:3] for entry in entries if re.search(url_pattern, entry[3])
                )
            for member, offset, size in ranges:
                yield {
                    "package": package,
                    "member": member.name,
                    "start": member.start + offset,
                    "size": size,
                }
        except _CORRUPTION_ERRORS as exc:
            yield {"package": package, "error": repr(exc)}


def _read_index_entries(
    file: pa.NativeFile, members: list[ZipMember], archives: list[ZipMember]
) -> Iterator[tuple]:
    """Yield the archive, offset, length and URL of each CDXJ entry that references one of ``archives``."""
    archives_by_name = {posixpath.basename(member.name): member for member in archives}
    for index in members:
        if index.name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
            for line in read_lines(file, index):
                if b" {" in line and not line.startswith(b"!"):
                    entry = json.loads(line[line.index(b" {") :])
                    if archive := archives_by_name.get(
                        posixpath.basename(entry["filename"])
                    ):
                        yield archive, int(entry["offset"]), int(
                            entry["length"]
                        ), entry.get("url", "")


def _compute_splits(
    archives: list[ZipMember], entries: Iterable[tuple], split_bytes: int
) -> Iterator[tuple[ZipMember, int, int]]:
    """Split each archive into contiguous byte ranges at the first indexed record of every ``split_bytes`` interval."""
    split_starts = {archive: {0: 0} for archive in archives}
    for archive, offset, *_ in entries:
        if 0 < offset < archive.size:
            split_index = offset // split_bytes
            split_starts[archive][split_index] = min(
                offset, split_starts[archive].get(split_index, offset)
            )
    for archive, starts in split_starts.items():
        for start, stop in pairwise([*sorted(starts.values()), archive.size]):
            yield archive, start, stop - start


def _read_range(
    package: str,
    member: str | None,
    start: int | None,
    size: int | None,
    error: str | None,
) -> Iterator[dict]:
    source = {"package": package, "member": member}
    if error is None:
        with _open(package) as file:
            stream = io.BufferedReader(
                file.get_stream(start, size), min(size + 1, _BATCH_BYTES)
            )
            try:
                for headers, payload in parse_records(
                    gzip.open(stream) if member.endswith(".gz") else stream
                ):
                    yield source | {
                        "headers": headers,
                        "payload": payload,
                        "payload_digest": payload_digest(payload),
                    }
            except _CORRUPTION_ERRORS as exc:
                error = repr(exc)
    if error is not None:
        yield source | {"error": error}


def _open(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
