"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "data",
    "row",
    "block",
    "count",
    "score",
    "spans",
    "label",
    "words",
    "place",
    "id",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples, with extra columns to expose name collisions."""
    records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )
    return df.withColumns(
        {
            "n_chars": length("text").cast("long"),
            **{name: lit(name) for name in COLLIDING_COLUMN_NAMES},
        }
    )


def prose(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def read_sample_rows(
    data_dir: str, table_name: str, columns: Sequence[str]
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of ``df`` into a multiset, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(to_hashable(row) for row in df.select(*columns or ["*"]).collect())


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
