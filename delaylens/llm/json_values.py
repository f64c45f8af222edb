"""Canonical JSON and JSON Schema validation, as expressions over Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    coalesce,
    concat,
    flatten,
    format_string,
    lit,
    map_entries,
    map_keys,
    parse_json,
    regexp_count,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from delaylens.llm.expressions import bind_once

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_TRAVERSAL_STATE_SCHEMA = "struct<pending: array<struct<path: string, value: variant, schema: variant>>, errors: array<string>>"


def canonical_json(value: Column) -> Column:
    """Serialize a struct, map or variant to compact JSON, sorting keys recursively and omitting null struct fields.

    Equal values produce identical text: escapes are normalised, and trailing zeros are stripped from decimals.
    """
    return to_json(parse_json(to_json(value)))


def json_type(value: Column) -> Column:
    """Return the variant's JSON Schema type name; a number with no fractional part is an ``integer``."""
    json_text = to_json(value)
    type_name = when(json_text == "null", "null").when(
        json_text.isin("true", "false"), "boolean"
    )
    for prefix, name in (("{", "object"), ("[", "array"), ('"', "string")):
        type_name = type_name.when(json_text.startswith(prefix), name)
    return type_name.when(value.try_cast("double") % 1 == 0, "integer").when(
        value.isNotNull(), "number"
    )


def schema_errors(value: Column, schema: Column) -> Column:
    """Validate a variant against a JSON Schema, also a variant, and return sorted ``path: keyword`` errors.

    The keywords checked, at any depth, are ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``,
    ``maxLength``, ``minItems``, ``maxItems``, ``items``, ``required``, ``properties`` and
    ``additionalProperties``. Others are ignored. Traversal is breadth-first, one level per iteration.
    """

    def validate_level(state: Column, _: Column) -> Column:
        children = flatten(transform(state["pending"], _get_child_nodes))
        errors = flatten(transform(state["pending"], _validate_node))
        return struct(children, concat(state["errors"], errors)).cast(
            _TRAVERSAL_STATE_SCHEMA
        )

    initial_state = struct(array(struct(lit("$"), value, schema)), array()).cast(
        _TRAVERSAL_STATE_SCHEMA
    )
    levels = sequence(
        lit(0),
        regexp_count(to_json(schema), lit('"(items|properties|additionalProperties)"')),
    )
    return sort_array(aggregate(levels, initial_state, validate_level)["errors"])


def _get_schema_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{keyword}", data_type)


def _validate_node(node: Column) -> Column:
    value, path = node["value"], node["path"]

    def check_constraints(type_name: Column) -> Column:
        allowed_types = coalesce(
            _get_schema_keyword(node, "type", "array<string>"),
            array(_get_schema_keyword(node, "type", "string")),
        )
        is_number = type_name.isin("integer", "number")
        number = when(is_number, value.try_cast("double"))
        length = when(type_name == "string", F.length(value.cast("string")))
        n_items = array_size(value.try_cast(_ARRAY))
        enum_values = transform(
            _get_schema_keyword(node, "enum", _ARRAY),
            lambda enum_value: to_json(enum_value),
        )
        violations = {
            "not allowed": to_json(node["schema"]) == "false",
            "type": ~(
                array_contains(allowed_types, type_name)
                | is_number & array_contains(allowed_types, "number")
            ),
            "enum": ~array_contains(enum_values, to_json(value)),
            "minimum": number < _get_schema_keyword(node, "minimum", "double"),
            "maximum": number > _get_schema_keyword(node, "maximum", "double"),
            "minLength": length < _get_schema_keyword(node, "minLength", "long"),
            "maxLength": length > _get_schema_keyword(node, "maxLength", "long"),
            "minItems": n_items < _get_schema_keyword(node, "minItems", "long"),
            "maxItems": n_items > _get_schema_keyword(node, "maxItems", "long"),
        }
        return array(
            *(
                when(condition, concat(path, lit(f": {name}")))
                for name, condition in violations.items()
            )
        )

    missing_keys = array_except(
        _get_schema_keyword(node, "required", "array<string>"),
        map_keys(value.try_cast(_OBJECT)),
    )
    required_errors = transform(
        missing_keys, lambda key: concat(path, lit("."), key, lit(": required"))
    )
    return array_compact(
        concat(
            bind_once(json_type(value), check_constraints),
            coalesce(required_errors, array()),
        )
    )


def _get_child_nodes(node: Column) -> Column:
    """Return a child node for each object property or array item that has a subschema."""

    def build_child_node(path_segment: Column, value: Column, schema: Column) -> Column:
        return struct(
            concat(node["path"], path_segment).alias("path"),
            value.alias("value"),
            schema.alias("schema"),
        )

    def build_property_node(entry: Column) -> Column:
        declared_schema = _get_schema_keyword(node, "properties", _OBJECT)[entry["key"]]
        schema = coalesce(
            declared_schema,
            _get_schema_keyword(node, "additionalProperties", "variant"),
        )
        return build_child_node(concat(lit("."), entry["key"]), entry["value"], schema)

    def build_item_node(value: Column, index: Column) -> Column:
        return build_child_node(
            format_string("[%d]", index),
            value,
            _get_schema_keyword(node, "items", "variant"),
        )

    properties = transform(
        map_entries(node["value"].try_cast(_OBJECT)), build_property_node
    )
    items = transform(node["value"].try_cast(_ARRAY), build_item_node)
    return F.filter(
        coalesce(properties, items, array()), lambda child: child["schema"].isNotNull()
    )
