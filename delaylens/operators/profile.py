"""Data profiling for any table: null counts, distinct values and fingerprints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from delaylens.functions.numbers import percentage
from delaylens.operators.reshape import melt, union_by_name
from delaylens.operators.small import create_local_dataframe, fill_missing_labels

# Hashes are summed in chunks of this many bits, so that two trillion rows do not overflow a long.
_PIECE_BITS = 22


def missingness(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null count and percentage, ranked by most nulls, in a single pass."""
    nulls = rows.selectExpr(
        "count(*) AS _rows",
        *(f"count(*) - count(`{name}`) AS `{name}`" for name in rows.columns),
    )
    return nulls.unpivot("_rows", rows.columns, "column_name", "missing_count").select(
        "column_name",
        "missing_count",
        percentage(col("missing_count"), col("_rows")).alias("missing_pct"),
        row_number()
        .over(Window.orderBy(desc("missing_count"), "column_name"))
        .alias("sort_order"),
    )


def count_labels(
    rows: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each non-null ``label`` in each ``field``."""
    return (
        melt(rows, by, fields, "field", "label").groupBy(*by, "field", "label").count()
    )


def most_frequent_label() -> Column:
    """Return an aggregate over :func:`count_labels` for the most frequent label, choosing the smallest on a tie.

    Unlike Spark's ``mode``, this does not hold a map of all labels in memory.
    """
    return min_by("label", struct(-col("count"), "label"))


def list_distinct_labels(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each field's sorted distinct non-empty values, deduplicating before collecting them into a list."""
    distinct_labels = (
        melt(rows, [], fields, "field", "label").filter("label != ''").distinct()
    )
    label_lists = distinct_labels.groupBy("field").agg(
        count("*").alias("value_count"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
        sort_array(collect_list("label")).alias("found_values"),
    )
    all_fields = fill_missing_labels(label_lists, "field", fields, {"value_count": 0})
    return all_fields.withColumn("found_values", coalesce("found_values", array()))


def fingerprint(rows: DataFrame) -> DataFrame:
    """Return a single row with a content ``fingerprint`` that is independent of row order and file layout."""
    return rows.selectExpr(_row_hash_sql(rows)).agg(*_digest_aggregates())


def compute_fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's :func:`fingerprint`, keyed by ``name``, using a single shuffle for all tables."""
    hashes = [
        rows.select(lit(name).alias("name"), expr(_row_hash_sql(rows)))
        for name, rows in tables.items()
    ]
    # Add a placeholder row with a null hash so that empty tables still appear in the result.
    names = create_local_dataframe(
        hashes[0].sparkSession, ({"name": name} for name in tables), {"name": "string"}
    )
    return union_by_name([*hashes, names]).groupBy("name").agg(*_digest_aggregates())


def diff_digests(
    recorded: DataFrame, current: DataFrame, key_col: str, digest_col: str
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` between two tables of non-null digests."""
    old_digest = col(f"recorded_{digest_col}")
    new_digest = col(f"current_{digest_col}")
    status = (
        when(old_digest.isNull(), "added")
        .when(new_digest.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        recorded.selectExpr(key_col, f"{digest_col} AS recorded_{digest_col}")
        .join(
            current.selectExpr(key_col, f"{digest_col} AS current_{digest_col}"),
            key_col,
            "full",
        )
        .filter(~old_digest.eqNullSafe(new_digest))
        .select(key_col, status.alias("status"), old_digest, new_digest)
    )


def _row_hash_sql(rows: DataFrame) -> str:
    # xxhash64 skips nulls, so hash null flags too; otherwise (a, null) would collide with (null, a).
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in rows.columns)
    return f"xxhash64({hash_args}) AS row_hash"


def _digest_aggregates() -> list[Column]:
    """Return the row count and fingerprint aggregates over ``row_hash``.

    Hashes are summed in chunks because the exact sum needs a wide decimal, which is too slow to accumulate per row.
    """
    base = 2**_PIECE_BITS
    chunks = (
        f"row_hash & {base - 1}",
        f"(row_hash >> {_PIECE_BITS}) & {base - 1}",
        f"row_hash >> {2 * _PIECE_BITS}",
    )
    hash_sum = " + ".join(
        f"CAST(sum({chunk}) AS DECIMAL(19)) * {base**index}BD"
        for index, chunk in enumerate(chunks)
    )
    digest = f"sha2(concat(count(row_hash), ':', coalesce({hash_sum}, 0)), 256)"
    return [count("row_hash").alias("row_count"), expr(digest).alias("fingerprint")]
