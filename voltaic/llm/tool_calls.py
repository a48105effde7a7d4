"""Tool calls of conversations: linked to their results, ordered, checked and serialised.

A call may use results of other calls, which it names as
``{"$result": "<call id>"}`` in its arguments.  Calls are ordered so that
each comes after those it uses, and otherwise as they were made.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.storage import materialize

TYPES: dict[str, tuple[type, ...]] = {
    "string": (str,), "integer": (int,), "number": (int, float), "boolean": (bool,), "object": (dict,), "array": (list,), "null": (type(None),)}


def canonical(value: Any) -> str:
    """JSON with sorted keys and no optional white space.  Infinite numbers and NaN have none: a ValueError."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def fault(value: Any, schema: dict, where: str = "arguments") -> str | None:
    """The first way in which a value departs from its schema.

    Understands type, enum, properties, required, additionalProperties and
    items.  A reference to a result fits any schema.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return None
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind not in ("boolean",)):
        return f"{where} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{where}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if found := fault(value[name], known[name], f"{where}.{name}"):
                    return found
            elif schema.get("additionalProperties") is False:
                return f"{where}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        return next((f for i, x in enumerate(value) if (f := fault(x, schema["items"], f"{where}[{i}]"))), None)
    return None


def used_calls(value: Any) -> list[str]:
    """Ids of the calls whose results the arguments refer to."""
    if isinstance(value, dict):
        if value.keys() == {"$result"}:
            return [str(value["$result"])]
        value = list(value.values())
    return sorted({x for v in value for x in used_calls(v)}) if isinstance(value, list) else []


def ordered(spark: SparkSession, calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``calls`` (conv_id, call_id, turn) with their place: (last_turn, depth), and cyclic.

    ``last_turn`` is the latest turn among a call and all it depends on;
    ``depth`` counts the steps since that turn's call.  Sorting by both
    puts each call behind those it uses (``uses``: conv_id, call_id,
    used).  Calls made in order are placed at once; each further round
    moves those behind calls made later.  A call that depends on itself is
    cyclic: its depth outgrows the number of calls.
    """
    key = ["conv_id", "call_id"]
    place = calls.select(*key, F.struct(F.col("turn").alias("last_turn"), F.lit(0).cast("long").alias("depth")).alias("place"), F.lit(False).alias("cyclic"))
    limit = None
    while True:
        before = place.select("conv_id", F.col("call_id").alias("used"), F.col("place").alias("p"), F.col("cyclic").alias("c"))
        after = uses.join(before, ["conv_id", "used"]).groupBy(*key).agg(
            F.max(F.struct(F.col("p.last_turn"), (F.col("p.depth") + 1).alias("depth"))).alias("least"), F.max("c").alias("c"))
        moved = place.join(after, key, "left")
        late = F.coalesce(F.col("least") > F.col("place"), F.lit(False)) & ~F.col("cyclic")
        if limit is None:
            limit = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        cyclic = F.col("cyclic") | F.coalesce("c", F.lit(False)) | (late & (F.col("least.depth") > limit))
        moved = moved.select(*key, F.when(late, F.col("least")).otherwise(F.col("place")).alias("place"), cyclic.alias("cyclic"), (late | (cyclic != F.col("cyclic"))).alias("moved"))
        moved = materialize(moved, spark, "call_order")
        place = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return place.select(*key, "place.last_turn", "place.depth", "cyclic")


def link_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: its place in the conversation, status and canonical JSON.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text);
    ``results``: conv_id, turn, call_id, content.  The first of several
    calls or results with one id counts (by turn, then content).  Status
    is the first that applies of: bad_json, unknown_tool, bad_arguments,
    cyclic, missing_call (it uses a call that is not there), no_result
    and ok; ``problem`` says more.  Rows without conv_id or call_id are
    left out; results without a call are too.  Arguments nested too deep
    to walk, with numbers beyond a double's range or with half a surrogate
    pair are bad_json.
    """
    first = lambda df, *columns: df.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", *columns)).alias("v")).select("conv_id", "call_id", "v.*")

    @F.udf("struct<status:string,problem:string,arguments:string,uses:array<string>>", useArrow=True)
    def check(tool, arguments):
        try:
            value = json.loads(arguments or "")
            text, uses = canonical(value), used_calls(value)
            text.encode()  # half a surrogate pair is no text
            found = fault(value, schemas[tool]) if tool in schemas else f"no tool named {tool}"
        except (ValueError, RecursionError) as e:
            return "bad_json", str(e), None, []
        return None if found is None else "bad_arguments" if tool in schemas else "unknown_tool", found, text, uses

    checked = materialize(first(calls, "tool", "arguments").select("conv_id", "call_id", "turn", "tool", check("tool", "arguments").alias("c")), spark, "calls")
    uses = checked.select("conv_id", "call_id", F.explode("c.uses").alias("used"))
    there = checked.select("conv_id", F.col("call_id").alias("used"))
    missing = uses.join(there, ["conv_id", "used"], "left_anti").groupBy("conv_id", "call_id").agg(F.min("used").alias("missing"))
    answers = first(results, "content").select("conv_id", "call_id", F.col("turn").alias("result_turn"), "content")
    row = checked.join(ordered(spark, checked, uses), ["conv_id", "call_id"]).join(missing, ["conv_id", "call_id"], "left").join(answers, ["conv_id", "call_id"], "left")
    status = F.coalesce("c.status", F.when(F.col("cyclic"), "cyclic"), F.when(F.col("missing").isNotNull(), "missing_call"),
                        F.when(F.col("result_turn").isNull(), "no_result"), F.lit("ok"))
    text = lambda c: F.coalesce(F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2), F.lit("null"))
    record = F.concat(F.lit('{"arguments":'), F.coalesce("c.arguments", F.lit("null")), F.lit(',"id":'), text(F.col("call_id")),
                      F.lit(',"result":'), text(F.col("content")), F.lit(',"tool":'), text(F.col("tool")), F.lit("}"))
    return row.select("conv_id", "last_turn", "depth", "call_id", status.alias("status"),
                      F.coalesce("c.problem", F.concat(F.lit("no call "), "missing")).alias("problem"), record.alias("record"))
