"""Linking tool calls with their results in conversations.

Calls and results are hash-joined by conversation, identifier and use of the
identifier, ordered so that a call comes after those whose results its arguments
use, validated against the tools' schemas and written as canonical JSON. Only
DataFrame functions are used. ``link`` takes calls and results as tables,
``link_tool_calls`` finds them in the JSON texts of messages.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.storage import stored

CALLS = "tool_calls array<struct<id: string, name: string, arguments: string>>"
RESULT = "tool_call_id string, content string"
REFERENCE = r"\$\{([^}]+)\}"
#: What a value of each schema type looks like as a variant.
KINDS = {
    "string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "boolean": "^BOOLEAN",
    "object": "^OBJECT", "array": "^ARRAY",
}
KEY = ["conv_id", "call_id"]
USE = [*KEY, "use"]


def problems(name: Column, arguments: Column, tools: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call, as an array of texts; one expression for all tools.

    ``tools`` maps names to schemas with ``properties`` (each with a ``type``),
    ``required`` and ``anyOf``, a list of ``required`` sets of which one must be
    complete. A reference to another call's result fits any type.
    """
    parsed = F.try_parse_json(arguments)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    found = F.array(F.lit("unknown tool"))
    schemas = list(tools.values())
    for schema in (s for i, s in enumerate(schemas) if s not in schemas[:i]):
        names = [n for n, other in tools.items() if other == schema]
        checks = []
        for parameter, rule in schema.get("properties", {}).items():
            path = f"$['{parameter}']"
            value = F.try_variant_get(parsed, path, "variant")
            refers = F.coalesce(F.try_variant_get(parsed, path, "string").rlike(f"^{REFERENCE}$"), F.lit(False))
            fits = refers | F.schema_of_variant(value).rlike(KINDS[rule["type"]])
            checks.append(F.when(value.isNotNull() & ~fits, f"{parameter} is not of type {rule['type']}"))
            if parameter in schema.get("required", ()):
                checks.append(F.when(value.isNull(), f"{parameter} is missing"))
        if "anyOf" in schema:
            sets = [[F.try_variant_get(parsed, f"$['{p}']", "variant").isNotNull() for p in s["required"]] for s in schema["anyOf"]]
            complete = reduce(or_, (reduce(and_, present) for present in sets))
            wanted = " or ".join(" and ".join(s["required"]) for s in schema["anyOf"])
            checks.append(F.when(~complete, f"{wanted} is missing"))
        known = F.array(*map(F.lit, schema.get("properties", {}))).cast("array<string>")
        others = F.transform(F.array_except(F.json_object_keys(arguments), known), lambda k: F.concat(k, F.lit(" is unknown")))
        checked = F.concat(F.array_compact(F.array(*checks).cast("array<string>")), F.coalesce(others, F.array().cast("array<string>")))
        found = F.when(name.isin(names), F.when(is_object, checked).otherwise(F.array(F.lit("arguments are no object")))).otherwise(found)
    return found


def _latest(asked: DataFrame, calls: DataFrame) -> DataFrame:
    """``asked`` with ``latest``: the last use of its identifier up to its turn, or else the first turn's last use.

    Null for an identifier that no call has. ``early`` marks rows before any use.
    """
    both = asked.withColumn("asks", F.lit(True)).unionByName(calls.select(*KEY, "turn", "last"), allowMissingColumns=True)
    whole = Window.partitionBy(*KEY)
    both = both.withColumn("until", F.max("last").over(whole.orderBy("turn"))).withColumn("first", F.min("last").over(whole))
    both = both.where("asks").withColumn("early", F.col("until").isNull())
    return both.withColumn("latest", F.coalesce("until", "first")).drop("asks", "last", "until", "first")


def _levels(calls: DataFrame, uses: Column) -> DataFrame:
    """``conv_id, call_id, use, level`` of the calls that use others' results.

    A call's level is one above the highest that it uses. Each round settles the
    calls whose needs are all settled; those in a cycle never are and get no row.
    A reference means the identifier's latest use, but not the call itself if
    there is an earlier one.
    """
    needs = calls.select(
        "conv_id", "turn", F.col("call_id").alias("user"), "use",
        F.explode(F.array_distinct(uses)).alias("call_id"),
    )
    needs = _latest(needs, calls).where("latest is not null")
    itself = (F.col("user") == F.col("call_id")) & (F.col("latest") >= F.col("use")) & (F.col("use") > 1)
    needs = needs.select(
        "conv_id", F.col("user").alias("call_id"), "use", F.col("call_id").alias("needed"),
        F.when(itself, F.col("use") - 1).otherwise(F.col("latest")).alias("needed_use"),
    )
    needs = stored(needs, "needs")
    users = needs.select(*USE).distinct()
    used = needs.select("conv_id", F.col("needed").alias("call_id"), F.col("needed_use").alias("use")).distinct()
    settled = stored(used.join(users, USE, "left_anti").withColumn("level", F.lit(0)), "levels")
    done = settled
    while settled.count():
        open_ = needs.join(done.select(*USE), USE, "left_anti")
        at = open_.join(done.toDF("conv_id", "needed", "needed_use", "level"), ["conv_id", "needed", "needed_use"], "left")
        ready = at.groupBy(*USE).agg(F.count_if(F.col("level").isNull()).alias("waiting"), (F.max("level") + 1).alias("level"))
        settled = stored(ready.where("waiting = 0").select(*USE, "level"), "levels")
        done = done.union(settled)
    return users.join(done, USE, "left")


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """The calls and results in the texts of ``messages``, linked as by ``link``.

    ``messages`` has ``conv_id, turn, role, text``. An assistant message may hold
    ``{"tool_calls": [{"id", "name", "arguments"}]}``, a tool message
    ``{"tool_call_id", "content"}``; arguments name another call's result as ``${id}``.
    Messages that hold neither calls nor results are passed over, nulls included.
    Other columns are ignored.
    """
    calls = messages.where("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call")
    )
    calls = calls.where("call is not null").select("conv_id", F.col("call.id").alias("call_id"), "turn", "place", "call.name", "call.arguments")
    results = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("r"))
    results = results.select("conv_id", F.col("r.tool_call_id").alias("call_id"), "turn", "r.content")
    return link(calls, results, tools, F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))


def link(calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping], uses: Column) -> DataFrame:
    """One row per call, and per result without a call.

    ``calls`` has ``conv_id, call_id, turn, place, name, arguments`` (``place`` counts
    the calls of a message), ``results`` has ``conv_id, call_id, turn, content``.
    ``uses`` is the array of identifiers whose results a call's ``arguments`` use.
    Returns ``conv_id, call_id, level, turn, place, name, status, problems, record``;
    within a conversation, the order ``level, turn, place`` is topological. ``status``
    is ``ok``, ``invalid``, ``cyclic``, ``unanswered``, ``orphan`` (a result without a
    call) or ``unidentified`` (a call or result without an identifier, which nothing
    can be linked with). ``record`` is JSON with sorted keys and no spaces.

    An identifier may be used again in a conversation: a result belongs to the
    latest turn that used it, and there the n-th result to the n-th call. A result
    ahead of every call is taken only where no later one is left. Repeated rows count once. Without a conversation id nothing is linked: calls are
    ``unanswered`` and results ``orphan``. A result with neither identifier nor
    content is passed over.
    """
    calls = stored(calls.distinct(), "calls")
    unnamed = calls.where("call_id is null")
    by_key = Window.partitionBy(*KEY)
    calls = calls.where("call_id is not null").withColumn("use", F.row_number().over(by_key.orderBy("turn", "place", "name", "arguments")))
    calls = stored(calls.withColumn("last", F.max("use").over(Window.partitionBy(*KEY, "turn"))), "uses")

    results = results.distinct()
    lost = results.where("call_id is null and content is not null")
    results = _latest(results.where("call_id is not null"), calls)
    nth = F.row_number().over(Window.partitionBy(*KEY, "latest").orderBy("early", "turn", "content"))
    results = results.select(*KEY, F.struct("turn", "content").alias("result"), F.col("latest").alias("last"), nth.alias("nth"))

    levels = _levels(calls, uses).withColumn("uses", F.lit(True))
    nth = F.row_number().over(Window.partitionBy(*KEY, "last").orderBy("use"))
    linked = calls.join(levels, USE, "left").withColumn("called", F.lit(True)).withColumn("nth", nth)
    linked = linked.join(results, [*KEY, "last", "nth"], "full")
    linked = linked.unionByName(unnamed.withColumn("called", F.lit(True)), allowMissingColumns=True)
    linked = linked.unionByName(lost.select("conv_id", "call_id", F.struct("turn", "content").alias("result")), allowMissingColumns=True)
    wrong = problems(F.col("name"), F.col("arguments"), tools)
    linked = linked.withColumn("problems", F.when(F.col("called"), wrong))
    status = (
        F.when(F.col("call_id").isNull(), "unidentified")
        .when(F.col("called").isNull(), "orphan")
        .when(F.col("uses") & F.col("level").isNull(), "cyclic")
        .when(F.size("problems") > 0, "invalid")
        .when(F.col("result").isNull(), "unanswered")
        .otherwise("ok")
    )
    record = F.to_json(F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name",
        F.col("result.content").alias("result"),
    ))
    level = F.when(F.col("uses"), F.col("level")).when(F.col("called"), 0)
    return linked.select(
        *KEY, level.alias("level"), F.when(F.col("called"), F.col("turn")).otherwise(F.col("result.turn")).alias("turn"), "place", "name",
        status.alias("status"), "problems", record.alias("record"),
    )
