"""A merge-on-read Parquet table that appends updates to the affected day partitions."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from delaylens.operators.small import MAX_DAYS, collect_bounded, create_local_dataframe
from delaylens.schemas import Schema, to_ddl
from delaylens.storage.folders import Folder

UPDATE_COLUMN = "_update"
MERGE_WIDTH = 8

_PARTITION_COLUMN = "epoch_day"


class DayPartitionedTable:
    """A table partitioned by ``day``, a non-null day number derived from each row's key.

    An update appends a *layer* of files to each affected partition, so its cost is proportional to its
    own size. On read, ``resolve`` merges all layers into one row per key; each row's commit version is
    available to it in :data:`UPDATE_COLUMN`. When a partition has :data:`MERGE_WIDTH` layers at the same
    compaction level, they are compacted into one. This keeps the layer count low, and a row is rewritten
    only once each time its partition grows by that factor.

    The table state is the latest of the sequentially numbered files in ``_log``, which also records each
    layer's min and max of ``span``. Writing that file commits an update atomically. Concurrent writers
    are not supported.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        day: Column,
        resolve: Callable[[DataFrame], DataFrame],
        span: Column | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.day = day
        self._resolve, self._span = resolve, span
        self._log, self._newest = folder / "_log", 0

    def days_of(self, df: DataFrame) -> set[int]:
        """Return the distinct day partition values in ``df``."""
        return {
            day
            for (day,) in collect_bounded(
                df.select(self.day).distinct(), MAX_DAYS, "days"
            )
        }

    def read(
        self, days: Collection[int] | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by day and key. Single-layer partitions need no shuffle."""
        partitions = [
            layers
            for day, layers in self._state()["days"].items()
            if days is None or int(day) in days
        ]
        single_layer_df = self._scan(
            layers[0] for layers in partitions if len(layers) == 1
        )
        multi_layer_df = self._scan(
            layer for layers in partitions if len(layers) > 1 for layer in layers
        )
        if keys_df is not None:
            single_layer_df, multi_layer_df = (
                df.join(keys_df, keys_df.columns, "left_semi")
                for df in (single_layer_df, multi_layer_df)
            )
        return single_layer_df.select(*self.schema).union(
            self._resolve(multi_layer_df).select(*self.schema)
        )

    def versions_within(self, values: Collection[int]) -> DataFrame:
        """Return all rows, including superseded ones, from layers whose ``span`` range contains any of ``values``."""
        layers = (
            layer for layers in self._state()["days"].values() for layer in layers
        )
        return self._scan(
            layer
            for layer in layers
            if any(layer["low"] <= value <= layer["high"] for value in values)
        )

    def includes(self, increment: int) -> bool:
        """Check whether the streaming micro-batch with ID ``increment`` has already been applied."""
        return increment <= self._state()["increment"]

    def append(self, df: DataFrame, increment: int | None = None) -> None:
        """Append ``df``, which must have unique keys, compacting as needed and recording ``increment`` if given."""
        state = self._state()
        version = self._newest + 1
        layers_by_day = state["days"]
        layers_to_compact = {}
        for day, layer in self._write(df, version).items():
            layers, level, num_to_compact = [*layers_by_day.get(day, []), layer], 0, 1
            while (
                sum(existing_layer["merges"] == level for existing_layer in layers[:-1])
                == MERGE_WIDTH - 1
            ):
                level, num_to_compact = level + 1, num_to_compact + MERGE_WIDTH - 1
            layers_by_day[day] = layers
            if level:
                layers_by_day[day], layers_to_compact[day] = (
                    layers[:-num_to_compact],
                    layers[-num_to_compact:],
                )
        if layers_to_compact:
            compacted_df = self._resolve(
                self._scan(
                    layer for layers in layers_to_compact.values() for layer in layers
                )
            )
            for day, layer in self._write(compacted_df, version).items():
                layers_by_day[day].append(
                    layer | {"merges": layers_to_compact[day][0]["merges"] + 1}
                )
        if increment is not None:
            state["increment"] = increment
        self._log.create_text(f"{version}.json", json.dumps(state))

    def _write(self, df: DataFrame, version: int) -> dict[str, dict]:
        """Write ``df`` to a new folder and return the layer metadata for each day partition."""
        target = self.folder / f"{version:08d}-{uuid.uuid4().hex[:8]}"
        output_df = df.select(*self.schema).withColumns(
            {UPDATE_COLUMN: lit(version), _PARTITION_COLUMN: self.day}
        )
        output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(target.path)
        partition_dirs = (
            name for name in target.names() if name.startswith(_PARTITION_COLUMN)
        )
        layers = {
            name.partition("=")[2]: {"path": f"{target.name}/{name}", "merges": 0}
            for name in partition_dirs
        }
        if self._span is not None:
            span_stats_df = (
                self._scan(layers.values())
                .groupBy(self.day)
                .agg(F.min(self._span), F.max(self._span))
            )
            for day, low, high in collect_bounded(span_stats_df, MAX_DAYS, "days"):
                layers[str(day)].update(low=low, high=high)
        return layers

    def _scan(self, layers: Iterable[dict]) -> DataFrame:
        spark = self.folder.spark
        schema = {**self.schema, UPDATE_COLUMN: "int"}
        paths = [(self.folder / layer["path"]).path for layer in layers]
        return (
            spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], schema)
        )

    def _state(self) -> dict:
        """Load the latest state, using exponential search from the last known version to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._log.contains(f"{version}.json")

        step = 1
        while not is_missing(self._newest + step):
            self._newest, step = self._newest + step, 2 * step
        self._newest += bisect_left(
            range(self._newest + 1, self._newest + step), True, key=is_missing
        )
        if not self._newest:
            return {"days": {}, "increment": -1}
        return json.loads(self._log.read_text(f"{self._newest}.json"))
