"""Tool calls of conversations, linked with their results and put in an order in which they can run.

A call names its tool, has arguments as a JSON object, and may use the results of earlier calls: an
argument ``{"$result": ID}`` stands for the result of the call ID of the same conversation.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import ge, gt, le, lt
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.session import materialize

REFERENCE = "$result"
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
          "null": type(None)}
_LIMITS = {"minimum": ("number", ge), "maximum": ("number", le), "exclusiveMinimum": ("number", gt),
           "exclusiveMaximum": ("number", lt), "minLength": ("string", ge), "maxLength": ("string", le),
           "minItems": ("array", ge), "maxItems": ("array", le), "minProperties": ("object", ge),
           "maxProperties": ("object", le)}
_CHECKED = {*_LIMITS, "type", "enum", "const", "multipleOf", "pattern", "required", "properties", "patternProperties",
            "additionalProperties", "prefixItems", "items", "additionalItems", "uniqueItems", "$ref", "allOf", "anyOf",
            "oneOf", "not"}
# Keywords that constrain nothing.
_NOTES = {"title", "description", "default", "example", "examples", "deprecated", "readOnly", "writeOnly", "$comment",
          "$schema", "$id", "$defs", "definitions"}


def canonical(value) -> str:
    """JSON with sorted keys and no spaces, so that equal values are equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def references(value) -> Iterator[str]:
    """The ids of the calls whose results a value uses."""
    stack = [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            if set(value) == {REFERENCE}:
                yield str(value[REFERENCE])
            else:
                stack += value.values()
        elif isinstance(value, list):
            stack += value


def _key(value) -> str:
    """Equal for values that JSON schema takes as equal, such as 1 and 1.0."""
    def plain(x):
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() else x
    return canonical(plain(value))


def _is(value, kind: str) -> bool:
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))


def _matches(pattern: str, text: str) -> bool:
    """Whether a pattern of a schema is found in a text; unlike in Python, its $ is only the very end."""
    ends = re.sub(r"\\.|\[(?:\\.|[^]\\])*]|\$", lambda m: r"\Z" if m[0] == "$" else m[0], pattern, flags=re.DOTALL)
    return re.search(ends, text, re.ASCII) is not None


def _target(root, reference: str):
    """The part of a schema that a reference such as ``#/$defs/name`` points to."""
    if reference != "#" and not reference.startswith("#/"):
        raise LookupError(reference)
    for step in unquote(reference).split("/")[1:]:
        step = step.replace("~1", "/").replace("~0", "~")
        root = root[int(step) if isinstance(root, list) else step]
    return root


def _faults(value, schema, path: str, root) -> Iterator[tuple[bool, str]]:
    """Each fault, and whether it is certain; constraints that cannot be checked give uncertain ones."""
    if schema is True or (isinstance(value, dict) and set(value) == {REFERENCE}):
        return
    if schema is False:
        yield True, f"{path} is not allowed"
        return
    for name in sorted(set(schema) - _CHECKED - _NOTES):
        if not name.startswith("x-"):
            yield False, f"{path} is not checked for {name}"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        yield True, f"{path} is not of type {' or '.join(kinds)}"
    open_value = next(references(value), None) is not None  # a part of it is known only when the call runs
    allowed = schema.get("enum", [schema["const"]] if "const" in schema else None)
    if "enum" in schema and "const" in schema:
        allowed = [x for x in allowed if _key(x) == _key(schema["const"])]
    if allowed is not None and not open_value and _key(value) not in map(_key, allowed):
        yield True, f"{path} is none of the allowed values"
    for name, (kind, fits) in _LIMITS.items():
        if name in schema and _is(value, kind):
            if isinstance(schema[name], bool):
                yield False, f"{path} is not checked for {name}"
            elif not fits(value if kind == "number" else len(value), schema[name]):
                yield True, f"{path} breaks {name} {schema[name]}"
    if "multipleOf" in schema and _is(value, "number") and Fraction(str(value)) % Fraction(str(schema["multipleOf"])):
        yield True, f"{path} breaks multipleOf {schema['multipleOf']}"
    if "pattern" in schema and isinstance(value, str):
        try:
            if not _matches(schema["pattern"], value):
                yield True, f"{path} does not match {schema['pattern']}"
        except re.error:
            yield False, f"{path} is not checked for pattern"

    if isinstance(value, dict):
        known, patterns = schema.get("properties", {}), schema.get("patternProperties", {})
        for name in schema.get("required", []):
            if name not in value:
                yield True, f"{path}.{name} is missing"
        for name in sorted(value):
            try:
                parts = [x for pattern, x in patterns.items() if _matches(pattern, name)]
            except re.error:
                yield False, f"{path}.{name} is not checked for patternProperties"
                continue
            parts += [known[name]] if name in known else []
            if not parts and schema.get("additionalProperties") is False:
                yield True, f"{path}.{name} is not known"
            for part in parts or [schema.get("additionalProperties", True)]:
                if part is not False or parts:
                    yield from _faults(value[name], part, f"{path}.{name}", root)
    if isinstance(value, list):
        first, rest = schema.get("prefixItems", []), schema.get("items", True)
        if isinstance(rest, list):
            first, rest = rest, schema.get("additionalItems", True)
        for i, item in enumerate(value):
            yield from _faults(item, first[i] if i < len(first) else rest, f"{path}[{i}]", root)
        if schema.get("uniqueItems") and len(set(map(_key, value))) < len(value):
            yield True, f"{path} has equal items"

    if "$ref" in schema:
        try:
            part = _target(root, schema["$ref"])
        except (LookupError, ValueError, TypeError):
            yield False, f"{path} is not checked for $ref {schema['$ref']}"
        else:
            yield from _faults(value, part, path, root)
    for part in schema.get("allOf", []):
        yield from _faults(value, part, path, root)
    for name in [x for x in ("anyOf", "oneOf", "not") if x in schema]:
        parts = [schema[name]] if name == "not" else schema[name]
        found = [_worst(_faults(value, part, path, root)) for part in parts]
        fitting, unsure = found.count(None), [x for x in found if x and not x[0]]
        if name == "anyOf":
            good, bad = fitting > 0, not unsure
        else:
            most = int(name == "oneOf")
            good = (fitting == most and not unsure) or (fitting > most and open_value)
            bad = fitting > most or not unsure
        if not good:
            yield (True, f"{path} does not fit {name}") if bad else unsure[0]


def _worst(faults: Iterator[tuple[bool, str]]) -> tuple[bool, str] | None:
    """The first certain fault, else the first uncertain one."""
    unsure = None
    for fault in faults:
        if fault[0]:
            return fault
        unsure = unsure or fault
    return unsure


def schema_fault(value, schema: dict | bool) -> str | None:
    """The first way in which arguments depart from a JSON schema, or None if they are valid.

    Where they keep to all that is understood, but the schema has a constraint that is not (such as format or
    if), the answer says that it is not checked.  A reference to a result fits every schema.
    """
    try:
        fault = _worst(_faults(value, schema, "arguments", schema))
    except (ArithmeticError, AttributeError, LookupError, RecursionError, TypeError, ValueError):
        return "arguments are not checked, as the schema is broken"
    return fault and fault[1]


def _parsed(schema: str):
    """A schema from its JSON, or None if it is broken."""
    try:
        return json.loads(schema)
    except (ValueError, RecursionError):
        return None


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        faults, texts, used = [], [], []
        schemas = {s: _parsed(s) for s in batch["schema"].unique().to_pylist() if s is not None}
        for arguments, schema in zip(batch["arguments"].to_pylist(), batch["schema"].to_pylist(), strict=True):
            fault = text = None
            needs = []
            try:
                value = json.loads(arguments or "")
            except (ValueError, RecursionError):
                fault = "arguments are not JSON"
            else:
                try:
                    text, needs = canonical(value), sorted(set(references(value)))
                    text.encode()
                except (ValueError, RecursionError):  # such as 1e400, or half of a surrogate pair
                    text, needs, fault = None, [], "arguments hold a value that can't be written"
                else:
                    fault = "the tool is not known" if schema is None else schema_fault(value, schemas[schema])
            faults.append(fault)
            texts.append(text)
            used.append(needs)
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["arguments", "schema"]).columns, pa.array(texts, pa.string()),
             pa.array(faults, pa.string()), pa.array(used, pa.list_(pa.string()))],
            names=["row", "conv_id", "call_id", "tool", "turn", "canonical", "fault", "needs"])


def _serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [canonical({"id": row["call_id"], "tool": row["tool"], "result": row["result"],
                            "arguments": row["canonical"] and json.loads(row["canonical"])})
                 for row in batch.select(["call_id", "tool", "canonical", "result"]).to_pylist()]
        yield batch.drop_columns(["tool", "canonical", "result"]).append_column("message", pa.array(texts, pa.string()))


def _settle_rows(rows: list[dict]) -> None:
    """Set the level of every call whose needs are settled, and take settled needs from the others."""
    users = defaultdict(list)
    for row in rows:
        row["needs"] = set(row["needs"])
        for need in row["needs"]:
            users[row["conv_id"], need].append(row)
    ready = [row for row in rows if not row["needs"]]
    while ready:
        row = ready.pop()
        row["level"] = row["least"]
        for user in users[row["conv_id"], row["name"]] if row["name"] is not None else ():
            user["least"] = max(user["least"], row["level"] + 1)
            user["needs"].remove(row["name"])
            if not user["needs"]:
                ready.append(user)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle calls that come sorted by conversation, holding no more than a batch and one conversation."""
    held, schema = [], None
    for batch in batches:
        schema, rows = batch.schema, batch.to_pylist()
        last = rows[-1]["conv_id"] if rows else None
        cut = next((i for i in range(len(rows), 0, -1) if rows[i - 1]["conv_id"] != last), 0)
        if cut or (rows and held and held[-1]["conv_id"] != last):
            _settle_rows(done := held + rows[:cut])
            yield pa.RecordBatch.from_pylist(done, schema)
            held = []
        held += rows[cut:]
    if held:
        _settle_rows(held)
        yield pa.RecordBatch.from_pylist(held, schema)


def _levels(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """``row, level``: 0 for calls that need no other, else one more than the highest they need.

    ``calls`` has ``row, conv_id, turn, name, needs``, where ``name`` is the id that the row stands for.  Calls
    are dealt out in the order of conversations and turns, so that a task settles whole chains at once and a
    long conversation is spread over tasks.  Only calls that wait for another task's go on to the next round;
    what is left when a round settles nothing waits for itself or for a call that does not exist.
    """
    order, levels = ["conv_id", "turn", "row"], []
    waiting = calls.select(*order, "name", "needs", F.lit(0).alias("least"), F.lit(None).cast("int").alias("level"))
    while True:
        dealt = waiting.repartitionByRange(*order).sortWithinPartitions(*order)
        tried = materialize(spark, dealt.mapInArrow(_settle, waiting.schema), "call-levels")
        newest, rest = tried.where("level is not null"), tried.where("level is null")
        levels.append(newest.select("row", "level"))
        if newest.isEmpty() or rest.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        met = newest.select("conv_id", F.col("name").alias("need"), F.col("level").alias("met"))
        needs = rest.select("row", "conv_id", F.explode("needs").alias("need")).join(met, ["conv_id", "need"], "left")
        needs = needs.groupBy("row").agg(F.collect_list(F.when(F.col("met").isNull(), F.col("need"))).alias("needs"),
                                         F.max("met").alias("met"))
        waiting = rest.drop("needs").join(needs, "row").withColumn(
            "least", F.greatest("least", F.col("met") + 1)).select(waiting.columns)


def link_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Link calls (``conv_id, turn, call_id, tool, arguments``) with results (``conv_id, call_id, result``).

    ``tools`` has a JSON ``schema`` for the arguments of each ``tool``.  Returns a row for every row of ``calls``:
    ``conv_id``, ``call_id``, ``turn``, ``level`` (calls in ascending level, then turn, can run one after another;
    null for calls in a cycle or with a missing need), ``fault`` (what is wrong with the id or the arguments, or
    null), ``linked`` (a result exists), ``other_results`` and ``message``, the call with its result as canonical JSON.

    An id that repeats within a conversation stands for its first call, which gets the references and results;
    the others have a fault, as have calls without an id or conversation.  Of several results the message has the
    least in code points and ``other_results`` the rest.
    """
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    schemas = tools.where("tool is not null").groupBy("tool").agg(F.min("schema").alias("schema"))
    calls = calls.join(schemas, "tool", "left").select(
        F.monotonically_increasing_id().alias("row"), "conv_id", "call_id", "tool", "turn", "arguments", "schema")
    text = F.lit(None).cast("string")
    schema = calls.select("row", "conv_id", "call_id", "tool", "turn", text.alias("canonical"), text.alias("fault"),
                          F.array(text).alias("needs")).schema
    checked = materialize(spark, calls.mapInArrow(_check, schema), "checked-calls")
    # Calls alike in turn, tool and arguments give equal rows, so it does not matter which of them is the first.
    first = F.min(F.struct("turn", "tool", F.xxhash64("canonical").alias("hash"), "row"))
    named = materialize(spark, checked.where(known).groupBy("conv_id", "call_id").agg(first["row"].alias("row")),
                        "named-calls")
    answers = results.where(known).groupBy("conv_id", "call_id").agg(
        F.array_sort(F.transform(F.collect_list(F.struct("result")), lambda x: x["result"])).alias("answers"))
    answered = named.join(answers, ["conv_id", "call_id"], "left").select("row", "answers", F.lit(True).alias("first"))
    names = named.select("row", F.col("call_id").alias("name"))
    levels = _levels(spark, checked.select("row", "conv_id", "turn", "needs").join(names, "row", "left"))
    linked = checked.join(answered, "row", "left").join(levels, "row", "left")

    misnamed = (F.when(F.col("conv_id").isNull(), "the conversation is missing")
                .when(F.col("call_id").isNull(), "the id is missing")
                .when(F.col("first").isNull(), "the id stands for another call"))
    rows = linked.select(
        "conv_id", "call_id", "turn", "level", F.nullif(F.concat_ws("; ", misnamed, "fault"), F.lit("")).alias("fault"),
        F.col("answers").isNotNull().alias("linked"),
        F.coalesce(F.slice("answers", 2, F.size("answers")), F.array().cast("array<string>")).alias("other_results"),
        "tool", "canonical", F.get("answers", F.lit(0)).alias("result"))
    return rows.mapInArrow(_serialise, rows.drop("tool", "canonical", "result").withColumn("message", text).schema)
