"""Read input tables from Parquet (one file or folder per table) or build them from raw files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from delaylens.operators.small import create_local_dataframe
from delaylens.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS, require_columns
from delaylens.storage.folders import Folder

# File tables hold raw collected files. Reference tables are maintained manually and hold only strings.
FILE_TABLES = ("snapshot_files", "weather_files")
REFERENCE_TABLES = ("stops", "weather_stations", "hub_coordinates")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Check whether the table exists in ``data_dir``."""
    return Folder(spark, table_path(data_dir, table_name)).exists()


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema.

    Missing optional columns are filled with nulls; missing required columns raise an error.
    """
    schema = TABLE_SCHEMAS[table_name]
    optional_columns = OPTIONAL_COLUMNS.get(table_name, ())
    df = spark.read.parquet(table_path(data_dir, table_name))
    source_dtypes = dict(
        require_columns(
            df,
            (column for column in schema if column not in optional_columns),
            table_name,
        ).dtypes
    )
    casts = {
        column: (col(column) if column in source_dtypes else lit(None)).cast(dtype)
        for column, dtype in schema.items()
        if source_dtypes.get(column) != dtype
    }
    return (df.withColumns(casts) if casts else df).select(*schema)


def read_reference_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read one of the :data:`REFERENCE_TABLES` from a UTF-8 CSV file with a header. All columns are required."""
    df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return require_columns(df, TABLE_SCHEMAS[table_name], path).select(
        *TABLE_SCHEMAS[table_name]
    )


def read_file_tree(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read ``root_dir`` recursively into one row per file, for use as ``weather_files`` or ``snapshot_files``.

    ``file_path`` is relative to ``root_dir``; ``collection_timestamp`` is the file's modification time.
    Spark's reader skips zero-byte files, so those are added from a directory listing.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root_dir)
    )
    prefix = re.escape(Folder(spark, root_dir).qualified_path())
    non_empty_df = files_df.select(
        regexp_replace("path", f"^{prefix}/", "").alias("file_path"),
        col("modificationTime").alias("collection_timestamp"),
        "content",
    )
    empty_file_rows = (
        dict(zip(non_empty_df.columns, (*file_info, b"")))
        for file_info in Folder(spark, root_dir).empty_files()
    )
    return non_empty_df.unionByName(
        create_local_dataframe(spark, empty_file_rows, TABLE_SCHEMAS["weather_files"])
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before expensive parsing if its scan has too few partitions to keep all cores busy.

    Documents compress so well that one small file can take minutes to parse. Large tables and
    tables with many files already have enough parallelism and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        0 < len(df.inputFiles()) < num_cores
        and df.rdd.getNumPartitions() < 2 * num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df
