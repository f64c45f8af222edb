"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, expr, octet_length

from delaylens.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 24


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``join_keys``, using null-safe equality.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if it is small enough, and otherwise shuffles
    both sides and splits skewed partitions. Skew join optimisation requires a dedicated shuffle on each
    side, whereas a plain join to an aggregate on the same keys reuses the aggregate's shuffle. Null-safe
    keys hash differently from grouping keys, which prevents that reuse.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Use this when the other side of the join is large. Without the hint, Spark would only discover that
    a derived table is small after shuffling both sides.
    """
    df = materialize(df)
    row_bytes = octet_length(concat_ws("", *df.columns)) + _BYTES_PER_VALUE * len(
        df.columns
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= max_bytes else df
