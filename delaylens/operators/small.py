"""Transfer small, size-checked datasets between the cluster and the driver."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delaylens.schemas import InputError, Schema, to_ddl

MAX_DAYS = 100_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising ``InputError`` instead of truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InputError(f"Expected at most {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def fill_missing_labels(
    summary: DataFrame, column: str, labels: Sequence[str], defaults: Mapping
) -> DataFrame:
    """Return a ``summary`` row for each of ``labels``, filling missing values from ``defaults`` or with nulls."""
    labels_df = create_local_dataframe(
        summary.sparkSession, ({column: label} for label in labels), {column: "string"}
    )
    return labels_df.join(summary, column, "left").fillna(dict(defaults))
