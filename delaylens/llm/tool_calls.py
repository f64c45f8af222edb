"""Format conversations with tool calls using only DataFrame expressions.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, a list of ``id``,
``name`` and ``arguments`` (JSON text), or be a tool result, with role ``tool`` and a ``tool_call_id``.
An argument ``{"$ref": ID}`` references the result of another call, which must be ordered first.

Conversations are never aggregated as a whole: joins use a composite key of conversation id and
call id, and each output message carries a sort key.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    parse_json,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from delaylens.llm.expressions import nested_literal, bind_once
from delaylens.llm.json_values import canonical_json, schema_errors
from delaylens.operators.lookup import join_lookup
from delaylens.schemas import require_columns
from delaylens.storage.scratch import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"

_CALL_KEYS = ["conv_id", "call_id"]
_REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]|\\.)*+")\}'


def build_tool_catalogue(spark: SparkSession, schemas: Mapping[str, dict]) -> DataFrame:
    """Build a DataFrame with each tool's ``name`` and the JSON Schema of its arguments as ``parameters``."""
    rows = [
        {"name": name, "parameters": json.dumps(schema)}
        for name, schema in schemas.items()
    ]
    tools_array = nested_literal(
        rows, "array<struct<name: string, parameters: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(tools_array))


def format_conversations(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per text, call and result, with its ``kind``, ``conv_id``, ``turn`` and ``call_id``.

    Sorting a conversation by ``sequence``, then ``json``, gives a topological order: a turn's text, the
    calls with no dependencies in that turn, their results, the calls that depend on those, and so on,
    regardless of where the results were logged. ``json`` holds the message as canonical JSON.

    Invalid rows are kept, with their validation errors in ``problems``. Call errors are ``missing_id``,
    ``duplicate_id``, ``unanswered``, ``unknown_tool``, ``malformed_arguments``, each schema violation,
    ``unresolved_reference`` (the referenced call is missing or in a later turn) and ``cyclic_reference``
    (the call is part of a cycle or depends on one; such calls sort last in their turn). Result errors are
    ``orphan_result`` (the result stays in its own turn) and ``duplicate_result``.

    Results follow the first call with their id. Duplicate rows are preserved, null conversation ids
    form one conversation, null turns sort first, and null fields are omitted from the JSON.
    """
    rows = _normalise_messages(messages)
    is_result = col("role").eqNullSafe("tool")
    calls = materialize(_extract_calls(rows.filter(~is_result)))
    results = rows.filter(is_result).select(
        "conv_id", "turn", "text", col("tool_call_id").alias("call_id")
    )
    call_lookup = materialize(_build_call_lookup(calls, results))

    texts = rows.filter(
        ~is_result & (col("text").isNotNull() | (size("tool_calls") == 0))
    )
    texts = _format_rows(
        texts.withColumn("call_id", lit(None).cast("string")),
        "text",
        _sequence_key(col("turn"), lit(0), lit(0)),
        struct("role", col("text").alias("content")),
        array().cast("array<string>"),
    )
    return texts.union(_format_calls(calls, call_lookup, tools)).union(
        _format_results(results, call_lookup)
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    require_columns(messages, ("conv_id", "turn", "role", "text"), "conversations")
    calls, call_id = (
        col(x) if x in messages.columns else lit(None)
        for x in ("tool_calls", "tool_call_id")
    )
    return messages.select(
        "conv_id",
        col("turn").cast("long"),
        "role",
        "text",
        coalesce(calls, array().cast(TOOL_CALLS_SCHEMA)).alias("tool_calls"),
        call_id.cast("string").alias("tool_call_id"),
    )


def _extract_calls(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per call, with its parsed arguments, referenced ids and ``sequence``."""

    def parse_call(call: Column) -> Column:
        def build_call_struct(arguments: Column) -> Column:
            quoted_ids = regexp_extract_all(
                coalesce(to_json(arguments), lit("")), lit(_REFERENCE_PATTERN)
            )
            refs = array_distinct(
                transform(quoted_ids, lambda text: parse_json(text).cast("string"))
            )
            call_fields = (
                call["id"].alias("call_id"),
                call["name"].alias("name"),
                call["arguments"].alias("raw"),
            )
            return struct(
                *call_fields, arguments.alias("arguments"), refs.alias("refs")
            )

        return bind_once(try_parse_json(call["arguments"]), build_call_struct)

    parsed = messages.filter(size("tool_calls") > 0).withColumn(
        "calls", transform("tool_calls", parse_call)
    )
    with_layers = parsed.select(
        "conv_id", "turn", "calls", _topological_layers(col("calls")).alias("layers")
    )
    calls = with_layers.select(
        "conv_id", "turn", "layers", posexplode_outer("calls").alias("place", "call")
    )
    layer = col("layers")[col("place")]
    sequence = _sequence_key(
        col("turn"), 2 * coalesce(layer, size("layers")) + 1, col("place")
    )
    return calls.select(
        "conv_id",
        "turn",
        "call.*",
        layer.isNull().alias("is_cyclic"),
        sequence.alias("sequence"),
    )


def _topological_layers(calls: Column) -> Column:
    """Assign each call in a message a topological layer using Kahn's algorithm, or null if a cycle blocks it."""

    def assign_next_layer(layers: Column, depth: Column) -> Column:
        def assign_ready_calls(pending_ids: Column) -> Column:
            def resolve_layer(call: Column, layer: Column) -> Column:
                return coalesce(
                    layer, when(~arrays_overlap(call["refs"], pending_ids), depth)
                )

            return zip_with(calls, layers, resolve_layer)

        pending_ids = array_compact(
            zip_with(
                calls, layers, lambda call, layer: when(layer.isNull(), call["call_id"])
            )
        )
        made_progress = (depth == 0) | (array_max(layers) == depth - 1)
        return when(
            made_progress, bind_once(pending_ids, assign_ready_calls)
        ).otherwise(layers)

    initial_layers = array_repeat(lit(None).cast("int"), size(calls))
    return aggregate(
        F.sequence(lit(0), size(calls) - 1), initial_layers, assign_next_layer
    )


def _build_call_lookup(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate to one row per conversation and call id, so joins stay many-to-one even when ids are reused."""
    occurrences = calls.select(*_CALL_KEYS, struct("sequence", "name").alias("call"))
    occurrences = occurrences.unionByName(
        results.select(*_CALL_KEYS), allowMissingColumns=True
    ).filter("call_id IS NOT NULL")
    return occurrences.groupBy(*_CALL_KEYS).agg(
        F.min("call").alias("first_call"),
        count("call").alias("n_calls"),
        count_if(col("call").isNull()).alias("n_results"),
    )


def _join_call_lookup(df: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Hash join with the lookup as the build side, since its keys are unique and therefore evenly distributed."""
    return join_lookup(df, call_lookup.hint("shuffle_hash"), _CALL_KEYS)


def _format_calls(
    calls: DataFrame, call_lookup: DataFrame, tools: DataFrame
) -> DataFrame:
    ref_keys = ["conv_id", "turn", "refs"]
    references = _join_call_lookup(
        calls.select(*ref_keys, explode("refs").alias("call_id")), call_lookup
    )
    unresolved = references.filter(
        "first_call IS NULL OR first_call.sequence.turn > turn"
    )
    unresolved = unresolved.select(
        *ref_keys, lit(True).alias("is_unresolved")
    ).distinct()
    schemas = (
        tools.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(try_parse_json(F.max("parameters")).alias("schema"))
    )
    joined = join_lookup(
        join_lookup(_join_call_lookup(calls, call_lookup), unresolved, ref_keys),
        schemas,
        ["name"],
    )

    problems = _collect_problems(
        missing_id=col("call_id").isNull(),
        duplicate_id=col("n_calls") > 1,
        unanswered=col("n_results") == 0,
        unknown_tool=col("schema").isNull(),
        malformed_arguments=col("arguments").isNull(),
        unresolved_reference=col("is_unresolved"),
        cyclic_reference=col("is_cyclic"),
    )
    violations = when(
        col("arguments").isNotNull(), schema_errors(col("arguments"), col("schema"))
    )
    arguments = coalesce("arguments", col("raw").cast("variant"))
    call = struct(col("call_id").alias("id"), "name", arguments.alias("arguments"))
    message = struct(lit("assistant").alias("role"), array(call).alias("tool_calls"))
    return _format_rows(
        joined,
        "call",
        col("sequence"),
        message,
        concat(problems, coalesce(violations, array())),
    )


def _format_results(results: DataFrame, call_lookup: DataFrame) -> DataFrame:
    call_sequence = col("first_call.sequence")
    sequence = coalesce(
        call_sequence.withField("step", call_sequence["step"] + 1),
        _sequence_key(col("turn"), lit(0), lit(0)),
    )
    message = struct(
        lit("tool").alias("role"),
        col("call_id").alias("tool_call_id"),
        col("first_call.name").alias("name"),
        col("text").alias("content"),
    )
    problems = _collect_problems(
        orphan_result=col("first_call").isNull(), duplicate_result=col("n_results") > 1
    )
    return _format_rows(
        _join_call_lookup(results, call_lookup), "result", sequence, message, problems
    )


def _sequence_key(turn: Column, step: Column, position: Column) -> Column:
    """Build the sort key: step 0 is a turn's text, step 1 its first layer of calls, step 2 their results, and so on."""
    return struct(turn.alias("turn"), step.alias("step"), position.alias("place"))


def _collect_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _format_rows(
    df: DataFrame, kind: str, sequence: Column, message: Column, problems: Column
) -> DataFrame:
    return df.select(
        "conv_id",
        "turn",
        lit(kind).alias("kind"),
        "call_id",
        sequence.alias("sequence"),
        canonical_json(message).alias("json"),
        problems.alias("problems"),
    )
