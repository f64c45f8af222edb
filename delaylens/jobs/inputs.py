"""Source tables in a data directory and the three derived tables that most jobs use as input."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from delaylens.plans.dataset import join_weather
from delaylens.plans.observations import (
    select_deduplicated_columns,
    select_observations,
)
from delaylens.plans.readings import (
    best_readings,
    extract_raw_readings,
    extract_snapshot_readings,
)
from delaylens.schemas import DEPARTURE_SNAPSHOT_SCHEMA, InputError
from delaylens.sources.snapshot_files import (
    parse_departure_records,
    parse_weather_records,
)
from delaylens.sources.tables import has_table, read_table, table_path
from delaylens.storage.folders import Folder
from delaylens.storage.scratch import materialize

# Source tables that can provide each input type.
SOURCE_TABLES_BY_INPUT = {
    "departures": ("departure_snapshots",),
    "weather": ("weather_snapshots", "weather_files"),
    "coordinates": ("hub_coordinates",),
}
_DATASET_SOURCES = (
    "departure_snapshots",
    "weather_snapshots",
    "snapshot_files",
    "weather_files",
    "weather_stations",
)


class Inputs:
    """Lazy DataFrames over a data directory. Each table is loaded and its columns validated on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return has_table(self.spark, self.data_dir, name)

    def require_rows(self, *kinds: str) -> None:
        """Raise ``InputError`` listing any ``kinds`` (keys of :data:`SOURCE_TABLES_BY_INPUT`) that have no rows."""
        empty_inputs = [
            kind
            for kind in kinds
            if all(self[name].isEmpty() for name in SOURCE_TABLES_BY_INPUT[kind])
        ]
        if empty_inputs:
            raise InputError(
                f"{self.data_dir} holds no {' and no '.join(empty_inputs)}"
            )

    @cached_property
    def source(self) -> dict:
        """The input fingerprint (directory path and source table sizes) used to detect stale results."""
        tables = {
            name: Folder(self.spark, table_path(self.data_dir, name))
            for name in _DATASET_SOURCES
        }
        sizes = {name: table.size() for name, table in tables.items() if table.exists()}
        return {
            "path": Folder(self.spark, self.data_dir).qualified_path(),
            "bytes": sizes,
        }

    @cached_property
    def observations(self) -> DataFrame:
        """Departure snapshots deduplicated to one observation per journey and stop."""
        return select_observations(self["departure_snapshots"])

    def observed(self, *columns: str) -> DataFrame:
        """Return the observations with only the key and the given raw ``columns``, so less data is scanned."""
        return select_deduplicated_columns(self["departure_snapshots"], *columns)

    @cached_property
    def readings(self) -> DataFrame:
        """Weather readings deduplicated by station and timestamp."""
        return best_readings(
            extract_raw_readings(self["weather_files"], self["weather_stations"]),
            extract_snapshot_readings(self["weather_snapshots"]),
        )

    @cached_property
    def dataset(self) -> DataFrame:
        """Observations joined with weather readings."""
        return join_weather(self.observations, self.readings)

    def _open(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


class SnapshotFileInputs(Inputs):
    """Inputs that parse departure and weather snapshots from per-run CSV files instead of reading tables."""

    def _open(self, name: str) -> DataFrame:
        if name == "departure_snapshots":
            return materialize(
                parse_departure_records(self["snapshot_files"]).select(
                    *DEPARTURE_SNAPSHOT_SCHEMA
                )
            )
        if name == "weather_snapshots":
            return parse_weather_records(self["snapshot_files"]).withColumnRenamed(
                "weather_source_batch", "batch_id"
            )
        return super()._open(name)
