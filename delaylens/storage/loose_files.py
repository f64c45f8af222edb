"""Write a DataFrame with ``file_path`` and ``content`` columns out as individual files."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import forall, octet_length, split

from delaylens.storage.folders import Folder

_MAX_NAME_BYTES = 255


def is_safe_path() -> Column:
    """Check that ``file_path`` is a valid relative path that stays inside the target folder."""

    def is_valid_segment(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & ~segment.contains("\0")
            & (octet_length(segment) <= _MAX_NAME_BYTES)
        )

    return forall(split("file_path", "/"), is_valid_segment)


def unpack_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes each file passing :func:`is_safe_path` under ``folder``.

    Files are written on the executors, and their ``content`` is null in the result. Writes are
    idempotent, so tasks can safely be retried after an executor failure.
    """
    uri = folder.arrow_uri()
    columns = files_df.columns

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        created_dirs = set()
        for batch in batches:
            # Iterate in Python: each Arrow filter or conditional would allocate another copy of the batch's contents.
            paths, unwritten_contents = batch["file_path"].to_pylist(), []
            for file_path, content, is_safe in zip(
                paths, batch["content"], batch["is_legal"]
            ):
                unwritten_contents.append(
                    content.as_py() if is_safe.as_py() is False else None
                )
                if not is_safe.as_py():
                    continue
                target = f"{root}/{file_path}"
                if (parent := posixpath.dirname(target)) not in created_dirs:
                    file_system.create_dir(parent)
                    created_dirs.add(parent)
                with file_system.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
            unwritten_contents = pa.array(unwritten_contents, batch["content"].type)
            yield pa.record_batch(
                {
                    name: unwritten_contents if name == "content" else batch[name]
                    for name in columns
                }
            )

    return files_df.withColumn("is_legal", is_safe_path()).mapInArrow(
        write_batches, files_df.schema.toNullable()
    )
