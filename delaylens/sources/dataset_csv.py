"""Load the integrated dataset from a CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from delaylens.functions.parsing import parse_columns
from delaylens.functions.times import calendar_fields
from delaylens.schemas import (
    ANALYSIS_DATASET_SCHEMA,
    DELAY,
    DELAYED,
    DELAY_THRESHOLD_MINUTES,
    require_columns,
)
from delaylens.storage.csv_files import read_csv_text

REQUIRED_COLUMNS = (
    "city",
    "transport_mode",
    "collection_timestamp",
    "scheduled_departure",
    DELAY,
)


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export into the analysis dataset schema. Unparseable values become null.

    Calendar fields and the delay flag are derived if missing; other missing optional columns are null.
    """
    raw_df = require_columns(read_csv_text(spark, path), REQUIRED_COLUMNS, path)
    input_schema = {
        name: dtype
        for name, dtype in ANALYSIS_DATASET_SCHEMA.items()
        if name in raw_df.columns
    }
    derived_columns = {
        **calendar_fields("scheduled_departure"),
        DELAYED: col(DELAY) >= DELAY_THRESHOLD_MINUTES,
    }
    missing_columns = {
        name: derived_columns.get(name, lit(None).cast(dtype))
        for name, dtype in ANALYSIS_DATASET_SCHEMA.items()
        if name not in input_schema
    }
    return (
        raw_df.withColumns(parse_columns(input_schema))
        .withColumns(missing_columns)
        .select(*ANALYSIS_DATASET_SCHEMA)
    )
