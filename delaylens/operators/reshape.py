"""Reshape and combine DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import ArrayType

from delaylens.operators.small import collect_bounded
from delaylens.storage.scratch import materialize

MAX_AXIS_LABELS = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must not overlap."""
    unioned = union_by_name(summaries)
    return unioned.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in unioned.columns)
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``value_cols`` to long format and drop null values, so all columns can be analysed in one pass."""
    return df.unpivot(list(id_cols), list(value_cols), var_name, value_name).dropna(
        subset=[value_name]
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent predicate pushdown from re-evaluating expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expressions. It cannot inline
    the output of a generator, so the values are passed through a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, inline(array(computed_struct)))


def complete_grid(cells: DataFrame, long_axis: str, short_axis: str) -> DataFrame:
    """Add a null-filled row for each missing combination of the axis values in ``cells``."""
    cells = materialize(cells)
    labels = lit(_collect_axis_labels(cells, short_axis)).cast(
        ArrayType(cells.schema[short_axis].dataType)
    )
    grid = cells.select(long_axis).distinct().withColumn(short_axis, explode(labels))
    return grid.join(cells, [long_axis, short_axis], "left")


def widen(cells: DataFrame, long_axis: str, short_axis: str, value: str) -> DataFrame:
    """Pivot ``cells`` to one column per ``short_axis`` label, with nulls for missing combinations.

    Spark cannot write columns whose names differ only in case, so colliding names get a ``~`` suffix.
    """
    labels = _collect_axis_labels(cells, short_axis)
    column_names = {long_axis.lower(): long_axis}
    for label in labels:
        name = str(label)
        while not name or name.lower() in column_names:
            name += "~"
        column_names[name.lower()] = name
    return (
        cells.groupBy(long_axis)
        .pivot(short_axis, labels)
        .agg(F.max(value))
        .toDF(*column_names.values())
    )


def _collect_axis_labels(cells: DataFrame, axis: str) -> list:
    labels = cells.select(axis).dropna().distinct()
    return sorted(
        label
        for (label,) in collect_bounded(labels, MAX_AXIS_LABELS, f"values of {axis}")
    )
