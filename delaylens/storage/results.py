"""Versioned storage for batch job results, laid out as ``OUT_DIR/JOB/VERSION/TABLE``."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delaylens.schemas import InputError
from delaylens.session import run_concurrently
from delaylens.storage import versions
from delaylens.storage.folders import Folder
from delaylens.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass
class Release:
    """One version of a job's outputs: Parquet tables and other ``attachments``.

    ``source`` records the input lineage when downstream jobs read the release instead of its inputs.
    """

    folder: Folder
    tables: dict[str, dict] = field(default_factory=dict)
    attachments: list[str] = field(default_factory=list)
    source: dict | None = None

    def write(self, name: str, table: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write a DataFrame, or the result of a callable that builds one, to Parquet and read it back."""
        df = table if isinstance(table, DataFrame) else table()
        df.write.parquet((self.folder / name).path)
        self.tables[name] = df.schema.jsonValue()
        return self.read(name)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        return run_concurrently(
            self.folder.spark,
            {name: partial(self.write, name, tables[name]) for name in tables},
        )

    def read(self, name: str) -> DataFrame:
        """Read a table using its recorded schema."""
        schema = StructType.fromJson(self.tables[name])
        return self.folder.spark.read.schema(schema).parquet((self.folder / name).path)

    def attach(self, name: str) -> Folder:
        """Register a non-Parquet output, such as models or CSV files, and return its folder."""
        self.attachments.append(name)
        return self.folder / name


class ResultStore:
    """Job results stored under ``out_dir``, which defaults to a new scratch folder on shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = Folder(spark, out_dir or new_scratch_path(spark))
        self.own_releases: dict[str, Release] = {}

    @contextmanager
    def publish(self, job: str, source: dict | None = None) -> Iterator[Release]:
        """Stage a job's outputs and publish them atomically, unless the block raises."""
        job_folder = self.root / job
        release = Release(
            job_folder / versions.new_version_name(job_folder), source=source
        )
        yield release
        metadata = {
            "tables": release.tables,
            "attachments": release.attachments,
            "source": source,
        }
        versions.mark_published(release.folder, metadata)
        self.own_releases[job] = release
        log.info("Published %s", release.folder.path)

    def history(self, job: str) -> Iterator[Release]:
        """Iterate over the job's published releases, newest first."""
        return (
            Release(folder, **metadata)
            for folder, metadata in versions.iter_published_versions(self.root / job)
        )

    def current(self, job: str) -> Release | None:
        """Return the release this instance published, or else the latest, so concurrent runs stay isolated."""
        return self.own_releases.get(job) or next(self.history(job), None)

    def has_current(self, job: str, source: dict) -> bool:
        """Return whether the job has a release. Raise ``InputError`` if it was not built from ``source``."""
        release = self.current(job)
        if release and release.source != source:
            raise InputError(
                f"{release.folder.path} was built from {release.source}, not from {source}; "
                "build it again or choose another folder"
            )
        return release is not None

    def read(self, job: str, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.read_all({job: [name]})[name]

    def read_all(
        self, tables_by_job: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Read the current version of each requested table, or raise ``InputError`` listing all missing tables."""
        releases = {
            job: self.current(job) or Release(self.root / job) for job in tables_by_job
        }
        missing = [
            f"{job}/{name}"
            for job in tables_by_job
            for name in tables_by_job[job]
            if name not in releases[job].tables
        ]
        if missing:
            raise InputError(
                f"Results missing from {self.root.path}: {', '.join(missing)}"
            )
        return {
            name: releases[job].read(name)
            for job in tables_by_job
            for name in tables_by_job[job]
        }
