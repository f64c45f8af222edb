"""CSV readers and writers that support lossless round trips."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_join,
    bround,
    col,
    lit,
    regexp_extract,
    replace,
    url_decode,
)

from delaylens.storage.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header. Nulls are written as empty fields and empty strings as ``""``."""
    _build_writer(df).csv(path)


def write_readable_csv(df: DataFrame, path: str, decimals: int | None = None) -> None:
    """Write human-readable CSV, joining arrays into strings and rounding doubles to ``decimals`` if given."""

    def format_column(name: str, dtype: str) -> Column:
        column = col(f"`{name.replace('`', '``')}`")
        if dtype.startswith("array"):
            return array_join(column, ", ").alias(name)
        return (
            bround(column, decimals).alias(name)
            if dtype == "double" and decimals is not None
            else column
        )

    write_csv(
        df.select(*(format_column(name, dtype) for name, dtype in df.dtypes)), path
    )


def write_csv_per_run(df: DataFrame, path: str) -> None:
    """Write snapshots partitioned by collection run to ``path/run=BATCH_ID``, with a header in every part file."""
    _build_writer(
        df.withColumn("run", col("batch_id")).hint("rebalance", "run")
    ).partitionBy("run").csv(path)


def read_run_files(snapshot_folder: Folder) -> DataFrame:
    """Read the part files from :func:`write_csv_per_run` as ``batch_id``, its escaped form ``run``, and ``content``."""
    partition_value = replace(
        regexp_extract("path", r"/run=([^/]*)/[^/]*\z", 1), lit(_HIVE_DEFAULT_PARTITION)
    )
    batch_id = url_decode(replace(partition_value, lit("+"), lit("%2B")))
    files_df = snapshot_folder.spark.read.format("binaryFile").load(
        snapshot_folder.path, recursiveFileLookup=True
    )
    return files_df.select(
        batch_id.alias("batch_id"), partition_value.alias("run"), "content"
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_csv` output with all columns as strings. Files with mismatched headers raise an error."""
    # Override the default nullValue (an empty string), which would also turn quoted empty fields into nulls.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="\0null\0"
    )
    df = reader.csv(path)
    has_crlf_lines = any(name.endswith("\r") for name in df.columns)
    return reader.csv(path, lineSep="\r\n") if has_crlf_lines else df


def _build_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_CSV_OPTIONS)
