"""Formatting tool use in chats: calls linked to results, ordered, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taquilla.session import saved

CALL = ["conv_id", "call_id"]
#: One use of an identifier: the turn that calls with it, and which of that turn's calls with it.
USE = [*CALL, "asked", "nth"]
#: An assistant's message that calls tools, maybe with words beside the calls.
CALLS = "struct<content: string, tool_calls: array<struct<id: string, name: string, arguments: string, after: string>>>"
#: A tool's answer.
ANSWER = "struct<tool_call_id: string, content: string>"


def tool_calls(messages: DataFrame) -> DataFrame:
    """One row for each call in the assistant's messages: ``turn``, its place ``at`` there, ``call_id``, ``tool``, ``arguments`` and ``after``."""
    asked = messages.where("role = 'assistant'").select("conv_id", "turn", F.from_json("text", CALLS).alias("said"))
    return asked.select("conv_id", "turn", F.posexplode("said.tool_calls").alias("at", "call")).select(
        "conv_id", "turn", "at", F.col("call.id").alias("call_id"), F.col("call.name").alias("tool"), "call.arguments", "call.after"
    )


def tool_results(messages: DataFrame) -> DataFrame:
    """One row for each tool's answer: ``result_turn``, ``call_id`` and ``content``."""
    return messages.where("role = 'tool'").select(
        "conv_id", F.col("turn").alias("result_turn"), F.from_json("text", ANSWER).alias("said")
    ).select("conv_id", "result_turn", F.col("said.tool_call_id").alias("call_id"), "said.content")


def plain_messages(messages: DataFrame) -> DataFrame:
    """Messages that neither call a tool nor answer a call, and tools' answers that don't say to which call."""
    calls = (F.col("role") == "assistant") & (F.size(F.from_json("text", CALLS)["tool_calls"]) > 0)
    answers = (F.col("role") == "tool") & F.col("conv_id").isNotNull() & F.from_json("text", ANSWER)["tool_call_id"].isNotNull()
    return messages.where(~F.coalesce(calls, F.lit(False)) & ~F.coalesce(answers, F.lit(False)))


def words_beside_calls(messages: DataFrame) -> DataFrame:
    """What the assistant says in messages that also call tools, as plain messages."""
    said = messages.where("role = 'assistant'").withColumn("said", F.from_json("text", CALLS))
    return said.where("size(said.tool_calls) > 0 and said.content != ''").withColumn("text", F.col("said.content")).drop("said")


def call_depths(calls: DataFrame) -> DataFrame:
    """``depth`` of each call: how many others, one after another, it waits for.

    ``calls`` has ``conv_id``, ``call_id`` and ``after``, the call whose result it
    uses, or null. Each turn doubles how far every call looks back, so long
    chains take few turns. Calls that wait for themselves, or for calls that
    do, have a null depth. A call that is not there is not waited for.
    """
    there = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("steps"))
    back = calls.select(*CALL, "after").join(there, ["conv_id", "after"], "left").select(
        *CALL, F.when(F.col("steps") == 1, F.col("after")).alias("up"), F.coalesce("steps", F.lit(0)).cast("long").alias("depth")
    )
    waiting = None
    while True:
        back = saved(back, "call-depths")
        last, waiting = waiting, back.where("up is not null").count()
        if waiting in (0, last):  # chains get shorter each time, circles never do
            return back.select(*CALL, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))
        above = back.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        back = back.join(above, ["conv_id", "up"], "left").select(
            *CALL, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )


def numbered_calls(calls: DataFrame) -> DataFrame:
    """``calls`` with their ``number`` in the conversation, and as ``awaits`` the number of the call named in ``after``.

    A name used several times means its last call before this one, or its first if none is before.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "at", "call_id", "tool", "arguments", "after")
    numbered = saved(calls.withColumn("number", F.row_number().over(in_order)), "tool-calls")
    named = numbered.groupBy("conv_id", F.col("call_id").alias("after")).agg(F.collect_list("number").alias("numbers"))
    before = F.array_max(F.filter("numbers", lambda n: n < F.col("number")))
    return numbered.join(named, ["conv_id", "after"], "left").withColumn("awaits", F.coalesce(before, F.array_min("numbers"))).drop("numbers")


def linked_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Each call beside its answer, calls without answers, and answers without calls.

    An answer belongs to the last turn before it that calls with its identifier. If
    that turn has several such calls, they take the answers in order.
    """
    nth = lambda turn, *order: F.row_number().over(Window.partitionBy(*CALL, turn).orderBy(*order))
    asked = calls.withColumn("asked", F.col("turn")).withColumn("nth", nth("turn", "number")).withColumn("called", F.lit(True))
    events = results.withColumn("at_turn", F.col("result_turn")).unionByName(
        calls.select(*CALL, F.col("turn").alias("at_turn"), F.col("turn").alias("asked")), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*CALL).orderBy("at_turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = events.withColumn("last", F.max("asked").over(so_far)).where("asked is null").select(
        *CALL, F.col("last").alias("asked"), "result_turn", "content"
    )
    return asked.join(answers.withColumn("nth", nth("asked", "result_turn", "content")), USE, "full")


def argument_fault(arguments: Column, schema: Column) -> Column:
    """What is wrong with a call's arguments, or null.

    ``schema`` maps each parameter to a struct of its JSON ``type`` and whether
    it is ``required``; it is null for an unknown tool.
    """
    given = F.transform_values(F.from_json(arguments, "map<string, variant>"), lambda _, v: _json_type(v))
    missing = F.filter(F.map_keys(schema), lambda p: schema[p]["required"] & ~F.map_contains_key(given, p))
    unknown = F.filter(F.map_keys(given), lambda p: ~F.map_contains_key(schema, p))
    fits = lambda p: (given[p] == schema[p]["type"]) | ((given[p] == "integer") & (schema[p]["type"] == "number"))
    wrong = F.filter(F.map_keys(given), lambda p: F.map_contains_key(schema, p) & ~fits(p))
    return (
        F.when(schema.isNull(), "unknown tool")
        .when(F.try_parse_json(arguments).isNull() | given.isNull(), "arguments are not a JSON object")
        .when(F.size(missing) > 0, F.concat(F.lit("missing argument: "), F.array_min(missing)))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown argument: "), F.array_min(unknown)))
        .when(F.size(wrong) > 0, F.concat(F.lit("wrong type: "), F.array_min(wrong)))
    )


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string").when(kind == "BIGINT", "integer").when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null").when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def format_tool_use(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Whole chats as canonical JSON: a row for each tool call with its result, and one for each plain message.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. A call message is
    ``{"content", "tool_calls": [{"id", "name", "arguments", "after"}]}``, where
    ``after`` may name the call whose result it uses; an answer is ``{"tool_call_id",
    "content"}``. ``schemas`` has a row for each ``tool`` and ``parameter`` with
    its JSON ``type`` and whether it is ``required``.

    Rows are in order of conversations and turns; a call stands at its own turn,
    with the answer's as ``result_turn``. Sorting a conversation's calls by ``depth``,
    ``turn`` and ``call_id`` puts each after those it depends on. Any other message,
    null ones included, has its role and text in ``message_json`` and no call, and
    so have words that stand beside calls.

    Canonical JSON has sorted keys, no spaces, and numbers in their shortest form.
    ``fault`` names the first thing wrong: an identifier is missing, calls wait in a circle, the arguments don't fit
    the schema, or there is no result. An answer without a call has a row
    with the fault ``no call``, and one to a call that has its answer already,
    ``answered before``. An identifier may be used again in a conversation: each
    call has its own row, with the next answer to it.
    """
    calls, results = tool_calls(messages), tool_results(messages)
    known = " and ".join(f"{c} is not null" for c in CALL)
    linked = numbered_calls(calls.where(known))
    waits = linked.select("conv_id", F.col("number").alias("call_id"), F.col("awaits").alias("after"))
    depths = call_depths(waits).withColumnRenamed("call_id", "number")
    parameters = schemas.groupBy("tool", "parameter").agg(F.struct(F.first("type").alias("type"), F.first("required").alias("required")).alias("of"))
    by_tool = parameters.groupBy("tool").agg(F.map_from_entries(F.collect_list(F.struct("parameter", "of"))).alias("schema"))

    whole = (
        linked_results(linked.join(depths, ["conv_id", "number"], "left"), results.where(known))
        .join(by_tool, "tool", "left")
        .select(*CALL, "turn", "depth", "tool", "arguments", "result_turn", "content", "schema", "called", "asked")
    )
    nameless = calls.where(f"not ({known})").select(
        *CALL, "turn", F.lit(0).cast("long").alias("depth"), "tool", "arguments", F.lit(None).cast("long").alias("result_turn"),
        F.lit(None).cast("string").alias("content"), F.lit(None).cast(by_tool.schema["schema"].dataType).alias("schema"), F.lit(True).alias("called"),
        F.col("turn").alias("asked"),
    )
    fault = (
        F.when(F.col("called").isNull(), F.when(F.col("asked").isNull(), "no call").otherwise("answered before"))
        .when(~F.expr(known), "no identifier")
        .when(F.col("depth").isNull(), "calls wait in a circle")
        .otherwise(F.coalesce(argument_fault(F.col("arguments"), F.col("schema")), F.when(F.col("result_turn").isNull(), "no result")))
    )
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    call = F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"))
    answer = F.struct("content", F.col("call_id").alias("tool_call_id"))
    used = whole.unionByName(nameless).select(
        *CALL, "depth", "turn", "result_turn", "tool", fault.alias("fault"),
        F.when(F.col("called"), F.to_json(call)).alias("call_json"),
        F.when(F.col("result_turn").isNotNull(), F.to_json(answer)).alias("result_json"),
    )
    plain = plain_messages(messages).unionByName(words_beside_calls(messages)).select(
        "conv_id", "turn", F.when(F.col("role") == "tool", "no identifier").alias("fault"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("message_json"),
    )
    return used.unionByName(plain, allowMissingColumns=True).orderBy("conv_id", F.coalesce("turn", "result_turn"), "depth", "call_id")
