"""Parse CSV files stored as table rows, using each file's own header.

Spark's CSV source applies one column order and one encoding to all files in a scan, which silently
swaps columns when headers differ. This module resolves column positions once per file from its
header. All parsing uses built-in expressions in the stage that scans the files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    btrim,
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from delaylens.functions.text import decode_text
from delaylens.operators.reshape import with_columns_no_pushdown

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_NOT_A_BLANK_LINE = r"(?![ \t]*+(?:[\r\n]|\z))"
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?!")'


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect: the field separator and whether to trim whitespace and quotes from header names."""

    separator: str = ","
    loose_header: bool = False

    @property
    def _field(self) -> str:
        return rf"(?:{_QUOTED_FIELD})?+[^{self.separator}\r\n]*+"

    @property
    def _record(self) -> str:
        fields_pattern = f"{self._field}(?:{self.separator}{self._field})*+"
        return f"{_NOT_A_BLANK_LINE}(?:{_LINE_WITHOUT_QUOTES}|{fields_pattern})"

    def open(self, files_df: DataFrame) -> DataFrame:
        """Replace binary ``content`` with the decoded ``text`` and a ``header`` array of column names."""
        header = self._values(regexp_extract("text", self._record, 0))
        if self.loose_header:
            header = transform(header, lambda name: btrim(name, lit(" \t'\"")))
        decoded_df = files_df.withColumn("text", decode_text(col("content"))).drop(
            "content"
        )
        return with_columns_no_pushdown(decoded_df, {"header": header})

    def records(
        self,
        files_df: DataFrame,
        keep: Sequence[str],
        columns: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Explode the output of :meth:`open` into one row per data record.

        Each row has the ``keep`` columns, ``record_number``, the requested ``columns`` and all ``fields``.
        ``columns`` maps each output column to its accepted header names, in priority order. Output
        values are strings; missing columns and empty or missing fields become null.
        """
        positions = {
            f"_{name}_at": _position(headers) for name, headers in columns.items()
        }
        exploded_records = posexplode(regexp_extract_all("text", lit(self._record), 0))
        value_exprs = (
            f"nullif(get(fields, `_{name}_at`), '') AS `{name}`" for name in columns
        )
        return (
            with_columns_no_pushdown(files_df, positions)
            .select(
                *keep, *positions, exploded_records.alias("record_number", "_record")
            )
            .filter("record_number > 0")
            .withColumn("fields", self._values(col("_record")))
            .selectExpr(*keep, "record_number", *value_exprs, "fields")
        )

    def _values(self, record: Column) -> Column:
        terminated_record = concat(record, lit(self.separator))
        fields = regexp_extract_all(
            terminated_record, lit(f"({self._field}){self.separator}"), 1
        )
        return when(record.contains('"'), transform(fields, _unquote)).otherwise(
            split(record, self.separator)
        )


def missing_header_columns(required_columns: Sequence[str]) -> Column:
    """Return an array of the ``required_columns`` missing from a decoded file's header."""
    return array_except(lit(list(required_columns)), "header")


def _position(header_names: Sequence[str]) -> Column:
    positions_sql = ", ".join(
        f"nullif(array_position(header, '{name}'), 0)" for name in header_names
    )
    return expr(f"int(coalesce({positions_sql})) - 1")


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'(?s)^"(.*)"', "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
