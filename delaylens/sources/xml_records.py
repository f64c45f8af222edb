"""Parse XML responses with Spark's XML parser, using a schema built from element paths."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    from_xml,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from delaylens.operators.reshape import with_columns_no_pushdown
from delaylens.sources import xml_syntax

HTTP_OK = 200

_OPTIONS = {
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "valueTag": "_text",
    "wildcardColName": "_other",
    "columnNameOfCorruptRecord": "_broken",
}


@dataclass(frozen=True)
class XmlLayout:
    """The path to a document's ``record`` elements and the relative paths to their ``fields``.

    Namespace prefixes and attributes are ignored. Every element is declared as an array, so missing
    and repeated elements do not cause parse errors.
    """

    record: str
    fields: Mapping[str, str]

    def parse(self, responses_df: DataFrame) -> DataFrame:
        """Replace ``body`` with an array of parsed ``records`` and any error in ``problem``."""
        # The parser stops at the end of the root element. Wrap the document so that trailing text or
        # a second root element is detected.
        leaf_names = {path.rpartition("/")[2] for path in self.fields.values()}
        wrapped_xml = concat(
            lit("<body>"),
            xml_syntax.mark_leading_text_end(col("body"), leaf_names),
            lit("</body>"),
        )
        paths = [f"{self.record}/{path}" for path in self.fields.values()]
        schema = _build_schema([*paths, "_text", "_other"]).add("_broken", StringType())
        status = col("http_status")
        bodies_df = responses_df.withColumn(
            "body", when(status == HTTP_OK, xml_syntax.strip_prolog(col("body")))
        )
        parsed_xml = from_xml(wrapped_xml, schema, _OPTIONS)
        has_unbound_prefix = xml_syntax.has_unbound_prefix(col("body"))
        parsed_df = with_columns_no_pushdown(
            bodies_df, {"body": parsed_xml, "_unbound": has_unbound_prefix}
        )

        document = col("body")
        root_count = _array_size_or_zero(
            document[self.record.partition("/")[0]]
        ) + _array_size_or_zero(document["_other"])
        has_text_outside_root = concat_ws("", document["_text"]).rlike(r"\S")
        is_malformed = (
            document["_broken"].isNotNull()
            | (root_count != 1)
            | has_text_outside_root
            | col("_unbound")
        )
        error_reason = (
            when(status.isNull(), "no response")
            .when(status != HTTP_OK, format_string("HTTP status %d", status))
            .when(is_malformed, "malformed XML")
        )
        records = coalesce(
            when(error_reason.isNull(), find_elements(document, self.record)), F.array()
        )
        return parsed_df.withColumns(
            {"problem": error_reason, "records": records}
        ).drop("body", "_unbound")

    def text(self, record: Column, field: str) -> Column:
        """Return the untrimmed text of the field's first element, up to its first child; empty or null if missing."""
        return xml_syntax.own_text(get(find_elements(record, self.fields[field]), 0))

    def texts(self, record: Column, field: str) -> Column:
        """Return the untrimmed text of each of the field's elements, up to its first child."""
        return transform(find_elements(record, self.fields[field]), xml_syntax.own_text)


def find_elements(parent: Column, path: str) -> Column:
    """Return all elements at ``path`` under ``parent``, in document order."""
    first_segment, *remaining_segments = path.split("/")
    elements = parent[first_segment]
    for segment in remaining_segments:
        elements = flatten(array_compact(elements[segment]))
    return elements


def has_element(parent: Column, path: str) -> Column:
    """Check whether an element exists at ``path`` under ``parent``."""
    return _array_size_or_zero(find_elements(parent, path)) > 0


def _array_size_or_zero(array: Column) -> Column:
    return coalesce(array_size(array), lit(0))


def _build_schema(paths: Iterable[str]) -> StructType:
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition("/")
        children.setdefault(name, []).extend([subpath] if subpath else [])
    return StructType(
        [
            StructField(
                name, ArrayType(_build_schema(subpaths) if subpaths else StringType())
            )
            for name, subpaths in children.items()
        ]
    )
