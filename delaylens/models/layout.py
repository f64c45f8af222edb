"""Partition data for iterative algorithms."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from delaylens.storage.scratch import materialize

MAX_ROWS_PER_TASK = 250_000
_TARGET_TASK_COUNT = 32


def choose_task_count(row_count: int, min_rows_per_task: int) -> int:
    """Return the target task count, reduced to limit startup overhead or increased to cap the rows per task.

    Cluster size is ignored because seeded sampling depends on partitioning, and the same data must
    produce the same model on any cluster.
    """
    return max(
        1,
        min(_TARGET_TASK_COUNT, row_count // min_rows_per_task),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], n_partitions: int
) -> DataFrame:
    """Hash-partition ``df`` by the unique key ``key_cols``, sort each partition by it and checkpoint the result.

    Seeded sampling depends on partitioning and row order. Making both deterministic keeps a fit
    independent of the input's storage layout and lets a retried task draw the same sample.
    """
    return materialize(
        df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )
