"""Chat messages with tool calls as canonical JSON lines in a sound order.

Calls and results are joined by conversation and call identifier. A call may
name an earlier call whose result it uses; calls are then ordered such that
each comes after the calls it depends on and after their results. Pointers to
the needed call double their reach in every step, so long chains take few.

Arguments are checked against the tools' parameters and written with sorted
keys. All of this is DataFrame functions: nothing collects a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catlens.sources.storage import materialize

NUMBER = "BIGINT|DOUBLE|FLOAT|DECIMAL"
#: Parameter kinds and the beginnings of the JSON types that satisfy them.
KINDS = {"string": "STRING", "integer": NUMBER, "number": NUMBER, "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}

CALL = ["conv_id", "call_id"]


def _ordered_calls(messages: DataFrame) -> DataFrame:
    """For each call: answered, the turn it can take place in, how many calls it follows, and whether it needs itself."""
    calls = messages.where("role != 'tool' and call_id is not null").groupBy(*CALL).agg(F.min("turn").alias("turn"), F.min_by("after", "turn").alias("after"))
    results = messages.where("role = 'tool'").groupBy(*CALL).agg(F.max("turn").alias("result"))
    done = materialize(calls.join(results, CALL, "left"))
    needed = done.select("conv_id", F.col("call_id").alias("after"), F.greatest("turn", "result").alias("wait"))
    steps = materialize(done.join(needed, ["conv_id", "after"], "left").select(
        *CALL, F.col("turn").alias("called"), F.col("result").isNotNull().alias("answered"), F.when(F.col("wait").isNotNull(), F.col("after")).alias("up"), "wait",
        F.when(F.col("wait").isNotNull(), 1).otherwise(0).cast("long").alias("depth")))
    for _ in range(steps.count().bit_length() + 1):
        if steps.where("up is not null").isEmpty():
            break
        above = steps.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("up2"), F.col("wait").alias("wait2"), F.col("depth").alias("depth2"))
        steps = materialize(steps.join(above, ["conv_id", "up"], "left").select(
            *CALL, "called", "answered", F.col("up2").alias("up"), F.greatest("wait", "wait2").alias("wait"), (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth")))
    circular = F.col("up").isNotNull()
    return steps.select(*CALL, "answered", F.greatest("called", F.when(~circular, F.col("wait"))).alias("called"), F.when(circular, 0).otherwise(F.col("depth")).alias("depth"), circular.alias("circular"))


def _fault(given: Column, parameters: Column) -> Column:
    """What is wrong with some arguments, or null."""
    def kind_fits(p: Column) -> Column:
        value = F.element_at(given, p["parameter"])
        found = F.schema_of_variant(value)
        # 5.0 and numbers beyond 64 bits are integers too
        real = F.try_variant_get(value, "$", "double")
        whole = F.to_json(value).rlike(r"^-?[0-9]+$") | (found.rlike("^(DOUBLE|FLOAT)") & (real % 1 == 0))
        fits = F.lit(False)
        for kind, types in KINDS.items():
            fits = fits | ((p["kind"] == kind) & found.rlike(f"^({types})") & (whole if kind == "integer" else F.lit(True)))
        return fits

    has = lambda p: F.array_contains(F.map_keys(given), p["parameter"])
    return (F.when(F.exists(parameters, lambda p: p["required"] & ~has(p)), "missing_argument")
            .when(F.exists(F.map_keys(given), lambda k: ~F.exists(parameters, lambda p: p["parameter"] == k)), "unknown_argument")
            .when(F.exists(parameters, lambda p: has(p) & ~F.coalesce(kind_fits(p), F.lit(False))), "wrong_type"))


def format_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message with its place in the conversation, its fault and its JSON line.

    ``messages`` has conv_id, turn, role, text, call_id, tool, arguments (JSON)
    and after (the call whose result this one needs); results have role "tool".
    ``tools`` has tool, parameter, kind (see KINDS) and required; a tool without
    parameters has one row with a null parameter.

    Returns conv_id, turn, role, call_id, fault, line, and order_turn,
    order_depth and order_step, by which the messages of a conversation are
    sorted. Faults: no_call (a result without a call), bad_json, unknown_tool,
    missing_argument, unknown_argument, wrong_type, circular, unanswered, or
    null. Faulty messages stay, arguments that are no JSON as a string. A
    repeated call counts once for linking; an unknown ``after`` is ignored.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "after")
    rows = rows.withColumn("role", F.coalesce("role", F.lit("")))
    known = tools.groupBy("tool").agg(F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct(
        "parameter", "kind", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters"))
    value = F.try_parse_json("arguments")
    given = F.from_json("arguments", "map<string,variant>")
    is_result, is_call = F.col("role") == "tool", (F.col("role") != "tool") & F.col("call_id").isNotNull()
    fault = (F.when(is_result & F.col("answered").isNull(), "no_call")
             .when(is_call & (value.isNull() | given.isNull()), "bad_json")
             .when(is_call & F.col("parameters").isNull(), "unknown_tool")
             .when(is_call, F.coalesce(_fault(given, F.col("parameters")), F.when(F.col("circular"), "circular"), F.when(~F.col("answered"), "unanswered"))))
    line = F.to_json(F.struct(
        F.coalesce(value, F.col("arguments").cast("variant")).alias("arguments"), "call_id", F.col("text").alias("content"), F.col("tool").alias("name"), "role"))
    return rows.join(_ordered_calls(rows), CALL, "left").join(known, "tool", "left").select(
        "conv_id", "turn", "role", "call_id", fault.alias("fault"), line.alias("line"),
        F.greatest("turn", "called").alias("order_turn"), F.coalesce("depth", F.lit(0)).alias("order_depth"), is_result.cast("int").alias("order_step"))
