"""Streaming file sources and exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from delaylens.schemas import TABLE_SCHEMAS, to_ddl
from delaylens.storage.daily import DayPartitionedTable
from delaylens.storage.folders import Folder


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of input table ``table_name``."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def start(
    writer: DataStreamWriter, folder: Folder, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``folder`` so that it can resume after a restart.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it processes
    all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", (folder / "_progress").path)
        .trigger(**trigger)
        .start()
    )


def start_table_updates(
    table: DayPartitionedTable,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each micro-batch and appends the result to ``table`` exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.includes(batch_id):
            table.append(transform(batch_df), batch_id)

    return start(
        stream_df.writeStream.foreachBatch(process_batch), table.folder, interval
    )
