"""Running totals, ranks and row numbers that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    first,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    when,
)

from delaylens.storage.scratch import materialize

_BLOCKS_PER_DOUBLING = 1024
_SMALLEST_EXPONENT = -1075
_ROW_BITS = 33


def magnitude_bucket(
    value: Column, buckets_per_doubling: int = _BLOCKS_PER_DOUBLING
) -> Column:
    """Return an order-preserving log-scale bucket id. By default, values in a bucket are within 0.07% of each other.

    Bucket boundaries require no scan of the data, so plans stay lazy and task retries are deterministic.
    """
    bucket = ceil((log2(F.abs(value)) - _SMALLEST_EXPONENT) * buckets_per_doubling)
    return when(value == 0, 0).when(value < 0, -bucket).otherwise(bucket)


def with_running_total(
    df: DataFrame,
    weight: Column,
    *,
    order: Sequence[Column | str],
    block: Column,
    by: Sequence[str] = (),
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``before``, the running total of ``weight`` per group in ``order``, excluding the current row.

    ``block`` must be non-decreasing along ``order``, with nulls last. Each block is sorted independently
    and starts with an offset row holding the total weight of all preceding blocks, so the group-wide
    window only processes one row per block. ``group_sums`` defines additional group totals to add.
    """
    group_sums = group_sums or {}
    with_blocks = df.withColumns({"_block": block, "_weight": weight})
    group_window = Window.partitionBy(*by).orderBy(asc_nulls_last("_block"))
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        with_blocks.groupBy(*by, "_block")
        .agg(
            F.sum("_weight").alias("_weight"),
            *(F.sum(expr).alias(name) for name, expr in group_sums.items()),
        )
        .withColumns(
            {
                "_weight": F.sum("_weight").over(group_window) - col("_weight"),
                "_opener": lit(True),
                **{name: F.sum(name).over(unbounded_window) for name in group_sums},
            }
        )
    )
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(asc_nulls_last("_opener"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_blocks.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "before": F.sum("_weight").over(running_window) - col("_weight"),
                **{name: first(name).over(running_window) for name in group_sums},
            }
        )
        .filter("_opener IS NULL")
        .drop("_block", "_weight", "_opener")
    )


def with_sort_order(
    df: DataFrame, score: Column, *, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``sort_order``, the 1-based rank per group by descending ``score`` (nulls last), then ``tie_break``."""
    order = [score.desc_nulls_last(), tie_break]
    ranked = with_running_total(
        df, lit(1), order=order, block=magnitude_bucket(-score), by=by
    )
    return ranked.withColumn("sort_order", (col("before") + 1).cast("int")).drop(
        "before"
    )


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Prepend ``output_col``, containing consecutive 1-based row numbers in ``order``.

    Rows are numbered within each range partition of a distributed sort, then offset by the sizes of the
    preceding partitions. Range boundaries are sampled, so the sorted rows are checkpointed to keep both
    reads consistent.
    """
    monotonic_id = col("_position")
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_position", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright(monotonic_id, _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = (
        sorted_df.groupBy("_range").count().select("_range", offset.alias("_offset"))
    )
    row_number = col("_offset") + monotonic_id.bitwiseAND(2**_ROW_BITS - 1) + 1
    return sorted_df.join(broadcast(partition_offsets), "_range").select(
        row_number.alias(output_col), *df.columns
    )
