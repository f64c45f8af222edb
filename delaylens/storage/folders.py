"""Directory listings and small text file I/O on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible path or URI for tasks that open files directly."""
        scheme, _, location = self.qualified_path().partition(":")
        return (
            location
            if scheme == "file"
            else f"{'s3' if scheme == 's3a' else scheme}:{location}"
        )

    def exists(self) -> bool:
        """Check whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def contains(self, name: str) -> bool:
        """Check whether the folder contains an entry called ``name``."""
        return (self / name).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def empty_files(self) -> Iterator[tuple[str, datetime]]:
        """Recursively yield each zero-byte file's relative path and modification time, skipping hidden entries."""
        file_system, root_path = self._resolve()
        pending_dirs = [("", root_path)]
        while pending_dirs:
            prefix, dir_path = pending_dirs.pop()
            for status in file_system.listStatus(dir_path):
                name = status.getPath().getName()
                if name.startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending_dirs.append((f"{prefix}{name}/", status.getPath()))
                elif status.getLen() == 0:
                    yield prefix + name, datetime.fromtimestamp(
                        status.getModificationTime() / 1000, timezone.utc
                    )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. The file must not already exist."""
        file_system, path = (self / name)._resolve()
        _, temp_path = (self / f"_{name}.{uuid.uuid4().hex}.draft")._resolve()
        if file_system.exists(path):
            raise FileExistsError(path.toString())
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"Could not create {path.toString()}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
