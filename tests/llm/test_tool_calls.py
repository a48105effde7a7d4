"""Linking, order and checks of tool calls; the conversations are made up for the test."""

from __future__ import annotations

import json

from voltaic.llm.tool_calls import fault, link_calls

SCHEMAS = {"f": {"type": "object", "required": ["x"], "additionalProperties": False, "properties": {"x": {"type": "integer"}, "y": {"enum": ["a"]}, "z": {"type": "array", "items": {"type": "string"}}}}}
CALLS, RESULTS = "conv_id bigint, turn bigint, call_id string, tool string, arguments string, status string", "conv_id bigint, turn bigint, call_id string, content string"


def use(*names):
    return json.dumps({"x": {"$result": names[0]}, "z": [{"$result": n} for n in names[1:]]})


def test_links_order_and_status(spark):
    chain = [(2, 20 - i, f"c{i}", "f", use(f"c{i - 1}") if i else '{"x":0}', "s") for i in range(12)]
    calls = [(1, 1, "a", "f", use("b"), "s"), (1, 2, "b", "f", '{ "y": "a", "x": 3 }', "s"), (1, 2, "b", "f", '{ "y": "a", "x": 3 }', "s"), (1, 3, "c", "f", use("a", "b"), "s"),
             (1, 4, "d", "g", "{}", "s"), (1, 5, "e", "f", "{", "s"), (1, 6, "g", "f", None, "s"), (1, 7, "h", "f", '{"x":true}', "s"), (1, 8, "i", "f", use("nowhere"), "s"),
             (1, 9, "j", "f", '{"x":1}', "s"), (3, 1, "p", "f", use("q"), "s"), (3, 2, "q", "f", use("p"), "s"), (3, 3, "r", "f", use("q"), "s"), (None, 1, "a", "f", "{}", "s"), *chain]
    results = [(c[0], 50, c[2], 'say "é"') for c in calls if c[2] != "j"] + [(1, 60, "b", "later"), (9, 1, "a", "x")]
    rows = link_calls(spark, spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    status = {(r.conv_id, r.call_id): r.status for r in rows}
    assert len(rows) == len(status) == 12 + 12
    assert [status[1, c] for c in "abcdeghij"] == ["ok", "ok", "ok", "unknown_tool", "bad_json", "bad_json", "bad_arguments", "missing_call", "no_result"]
    assert [status[3, c] for c in "pqr"] == ["cyclic"] * 3
    place = {(r.conv_id, r.call_id): (r.last_turn, r.depth) for r in rows}
    assert place[1, "b"] < place[1, "a"] < place[1, "c"]
    assert sorted(range(12), key=lambda i: place[2, f"c{i}"]) == list(range(12))
    record = next(r.record for r in rows if (r.conv_id, r.call_id) == (1, "b"))
    assert record == '{"arguments":{"x":3,"y":"a"},"id":"b","result":"say \\"é\\"","tool":"f"}'


def test_schema_faults():
    assert fault({"x": 1, "z": ["a"]}, SCHEMAS["f"]) is None
    assert fault({"z": []}, SCHEMAS["f"]) == "arguments.x is missing"
    assert fault({"x": 1, "q": 1}, SCHEMAS["f"]) == "arguments.q is unknown"
    assert fault({"x": 1, "y": "b"}, SCHEMAS["f"]) == "arguments.y is not an allowed value"
    assert fault({"x": 1, "z": ["a", 2]}, SCHEMAS["f"]) == "arguments.z[1] is not of type string"


def test_empty_tables(spark):
    assert link_calls(spark, spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0


def test_arguments_that_are_no_plain_json(spark):
    odd = ["NaN", '{"x":1e999}', '{"x":"\\ud800"}', "[" * 3000 + "]" * 3000, '{"x":1} {', ""]
    calls = [(1, i, f"c{i}", "f", text, "s") for i, text in enumerate(odd)]
    rows = link_calls(spark, spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    assert [r.status for r in rows] == ["bad_json"] * len(odd)
