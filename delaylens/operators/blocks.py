"""Single-pass tree aggregation of bounded-size partitions (blocks) into one bounded-size summary."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarise_blocks(
    blocks_df: DataFrame,
    n_blocks: int,
    summarise: Callable[[pa.Table], bytes],
    merge: Callable[[list[bytes]], bytes],
    fan_in: int,
    collected: int | None = None,
) -> bytes:
    """Summarise each partition of ``blocks_df`` and merge the results. Each partition must hold one ``block`` ID.

    Summaries are merged in block order, up to ``fan_in`` per task. The driver collects at most
    ``collected`` summaries (default: ``fan_in``) for the final merge.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            block = pa.Table.from_batches(non_empty_batches)
            yield pa.record_batch(
                {"block": [block["block"][0].as_py()], "summary": [summarise(block)]}
            )

    def merge_group(partial_summaries: pa.Table) -> pa.Table:
        merged_summary = merge(
            partial_summaries.sort_by("block")["summary"].to_pylist()
        )
        return pa.table(
            {"block": partial_summaries["batch"][:1], "summary": [merged_summary]}
        )

    summaries_df = blocks_df.mapInArrow(
        summarise_partition, "block long, summary binary"
    )
    while n_blocks > (collected or fan_in):
        batched_df = summaries_df.withColumn("batch", expr(f"block DIV {fan_in}"))
        summaries_df = batched_df.groupBy("batch").applyInArrow(
            merge_group, summaries_df.schema
        )
        n_blocks = math.ceil(n_blocks / fan_in)
    return merge([bytes(summary) for _, summary in sorted(summaries_df.collect())])
