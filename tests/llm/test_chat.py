"""Order, faults and JSON lines of made-up tool calls."""

import json

from catlens.llm.chat import format_messages

MESSAGES = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, after string, line string"


def run(spark, rows):
    tools = spark.createDataFrame([("find", "query", "string", True), ("find", "limit", "integer", None), ("now", None, None, None)],
                                  "tool string, parameter string, kind string, required boolean")
    return format_messages(spark.createDataFrame([(*r, "extra") for r in rows], MESSAGES), tools).collect()


def call(turn, name, arguments, after=None, tool="find"):
    return (1, turn, "assistant", None, name, tool, arguments, after)


def test_order_follows_needs_and_results(spark):
    rows = [(1, 0, "user", "hi", None, None, None, None), call(1, "c", '{"query":"x"}', after="b"), call(2, "b", '{"query":"y"}', after="a"),
            call(3, "a", '{"query":"z","limit":1}'), *[(1, t, "tool", "r", c, None, None, None) for t, c in ((0, "a"), (9, "b"), (1, "c"))]]
    found = sorted(run(spark, rows), key=lambda r: (r.order_turn, r.order_depth, r.order_step))
    assert [(r.role[0], r.call_id) for r in found] == [("u", None), ("a", "a"), ("t", "a"), ("a", "b"), ("t", "b"), ("a", "c"), ("t", "c")]
    assert {r.fault for r in found} == {None}
    assert found[1].line == '{"arguments":{"limit":1,"query":"z"},"call_id":"a","name":"find","role":"assistant"}'


def test_faults(spark):
    cases = {"bad_json": "{", "missing_argument": "{}", "unknown_argument": '{"query":"a","page":1}', "wrong_type": '{"query":5}'}
    rows = [call(1, k, v) for k, v in cases.items()] + [call(1, "unknown_tool", "{}", tool="fly"), call(1, "unanswered", "{}", tool="now"),
            call(2, "circular", "{}", "other", "now"), call(2, "other", "{}", "circular", "now")]
    rows += [(1, 3, "tool", "r", x[4], None, None, None) for x in rows if x[4] != "unanswered"]
    rows += [(1, 1, "tool", "r", "no_call", None, None, None), (None, None, None, None, None, None, None, None)]
    found = run(spark, rows)
    assert len(found) == len(rows)
    faults = {r.call_id: r.fault for r in found if r.role == "assistant" or r.call_id == "no_call"}
    assert faults.pop("other") == "circular"
    assert all(k == v for k, v in faults.items())
    assert json.loads(next(r.line for r in found if r.call_id == "bad_json" and r.role == "assistant"))["arguments"] == "{"


def test_a_long_chain(spark):
    rows = [call(1, str(i), "{}", str(i - 1), "now") for i in range(300)]
    assert sorted(r.order_depth for r in run(spark, rows)) == list(range(300))


def test_whole_numbers_are_integers(spark):
    numbers = {"5": None, "5.0": None, "-7.00": None, "123456789012345678901234567890": None, "1e300": None, "5.5": "wrong_type", "15e-1": "wrong_type", "true": "wrong_type"}
    rows = [call(1, x, f'{{"query":"a","limit":{x}}}') for x in numbers] + [(1, 2, "tool", "r", x, None, None, None) for x in numbers]
    assert {r.call_id: r.fault for r in run(spark, rows) if r.role == "assistant"} == numbers


def test_repeated_calls_and_an_empty_table(spark):
    rows = [call(1, "a", "{}", tool="now")] * 2 + [(1, 2, "tool", "r", "a", None, None, None)] * 2
    assert [r.fault for r in run(spark, rows)] == [None] * 4
    assert run(spark, []) == []
