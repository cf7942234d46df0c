"""Linking tool calls in chats to their results.

A call names a tool, carries JSON arguments and may build on the result of an
earlier call.  Calls and results are joined by identifier, calls are ordered so
that none stands before the one it builds on, arguments are checked against the
tool's schema, and each exchange is written as canonical JSON: keys sorted at
every level, no spaces between tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import stored

# Type names of JSON schemas, and how the types of parsed values begin.
JSON_TYPES = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
    "null": ("VOID",),
}


def argument_errors(tool: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with parsed arguments: an array of texts, empty if they fit.

    ``schemas`` maps a tool to its JSON schema, of which "properties" with their
    "type", "required" and "additionalProperties": false are checked.
    """
    errors = F.array(F.lit("unknown tool"))
    for name, schema in schemas.items():
        properties, found = schema.get("properties", {}), []
        for field in schema.get("required", []):
            value = F.try_variant_get(arguments, _path(field), "variant")
            found.append(F.when(value.isNull(), F.lit(f"{field}: missing")))
        for field, rule in properties.items():
            value = F.try_variant_get(arguments, _path(field), "variant")
            kind = F.schema_of_variant(value)
            fits = F.lit(False)
            for start in JSON_TYPES[rule["type"]]:
                fits = fits | kind.startswith(start)
            found.append(F.when(value.isNotNull() & ~fits, F.lit(f"{field}: not {rule['type']}")))
        if schema.get("additionalProperties") is False:
            keys = F.json_object_keys(F.to_json(arguments))
            extra = F.array_except(keys, F.array(*map(F.lit, properties)).cast("array<string>"))
            found.append(F.when(F.size(extra) > 0, F.concat(F.array_join(F.array_sort(extra), ", "), F.lit(": not expected"))))
        errors = F.when(tool == name, F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")).otherwise(errors)
    is_object = F.schema_of_variant(arguments).startswith("OBJECT")
    return F.when(F.coalesce(is_object, F.lit(False)), errors).otherwise(F.array(F.lit("arguments are no JSON object")))


def _path(field: str) -> str:
    return f"$['{field}']"


def call_levels(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on, directly or not: conv_id, call_id and ``level``.

    ``calls`` has conv_id, call_id and after (the call built on, or null).  An
    ``after`` that isn't a call of the conversation counts as null.  Calls in or
    behind a circle get a null level.  Each round doubles the distance that a
    call has looked back, so a chain of n calls takes about log2(n) rounds.
    """
    key = ["conv_id", "call_id"]
    one = calls.groupBy(*key).agg(F.min("after").alias("up"))
    known = one.select("conv_id", F.col("call_id").alias("up"))
    linked = one.where(F.col("up").isNotNull()).join(known, ["conv_id", "up"]).select(*key, "up", F.lit(1).cast("long").alias("level"))
    open_calls = stored(linked)
    none = F.lit(None).cast("string")
    state = stored(one.select(*key).join(open_calls, key, "left_anti").select(*key, none.alias("up"), F.lit(0).cast("long").alias("level")).union(open_calls))
    waiting, calls_in_all, looked = open_calls.count(), state.count(), 1
    while waiting and looked <= calls_in_all:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("higher"), F.col("level").alias("more"))
        step = state.join(above, ["conv_id", "up"], "left")
        state = stored(step.select(*key, F.col("higher").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")))
        waiting, looked = state.where(F.col("up").isNotNull()).count(), 2 * looked
    return state.select(*key, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per exchange: conv_id, level, turn, call_id, tool, errors, status and its JSON.

    ``calls`` has conv_id, turn, call_id, tool, arguments (JSON text) and after;
    ``results`` has conv_id, turn, call_id and content.  Sort by conv_id, level,
    turn and call_id for an order in which every call follows the one it builds on.

    ``status`` is "answered", "unanswered" (no result) or "orphan" (a result without
    its call; such a row has no tool, errors or level).  Repeated rows of an
    identifier count once, with the lowest turn.  Rows without conv_id or call_id
    can't be linked and stay out.  Arguments that aren't JSON are kept as text.
    """
    key = ["conv_id", "call_id"]
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    asked = F.min(F.struct("turn", "tool", "arguments", "after"))
    asked = stored(calls.where(linkable).groupBy(*key).agg(asked.alias("c")).select(*key, "c.*"))
    answered = results.where(linkable).groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("r"))
    levels = call_levels(asked.select(*key, "after"))
    linked = asked.withColumn("called", F.lit(True)).join(levels, key).join(answered, key, "full")

    parsed = F.try_parse_json("arguments")
    called, replied = F.col("called").isNotNull(), F.col("r").isNotNull()
    call = F.when(called, F.struct(F.coalesce(F.to_json(parsed), F.to_json(F.struct("arguments"))).alias("arguments"), F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"))).alias("named")))
    call_json = F.concat(F.lit('{"arguments":'), call["arguments"], F.lit(","), F.substr(call["named"], F.lit(2)))
    result_json = F.to_json(F.struct(F.col("r.content").alias("content"), F.col("call_id").alias("tool_call_id")))
    parts = F.array_compact(F.array(F.when(called, F.concat(F.lit('"call":'), call_json)), F.when(replied, F.concat(F.lit('"result":'), result_json))))
    return linked.select(
        "conv_id",
        "level",
        F.coalesce("turn", "r.turn").alias("turn"),
        "call_id",
        "tool",
        F.when(called, argument_errors(F.col("tool"), parsed, schemas)).alias("errors"),
        F.when(~called, "orphan").when(replied, "answered").otherwise("unanswered").alias("status"),
        F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}")).alias("json"),
    )
