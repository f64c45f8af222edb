"""Helpers for reading corpus tables and converting their texts to the operators' input schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from delaylens.schemas import require_columns
from delaylens.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(quoted_col(column).cast("string"), lit("")).cast("binary")


def select_ids_and_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the text bytes as ``data``, to avoid name collisions with an operator's columns."""
    require_columns(docs, ("doc_id", "text"), "documents")
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes().alias("data")
    )
