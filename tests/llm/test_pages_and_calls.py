"""URL rules, archives, duplicate tracking and tool calls on small made-up rows."""

import io
import json
import re

import pytest
from pyspark.errors import PySparkException

from cafecast.llm import tool_calls
from cafecast.llm.dedup_stream import resolve_texts, sha256, track_texts
from cafecast.llm.tool_calls import canonical, link_tool_calls, schema_fault
from cafecast.llm.url_rules import judge_urls
from cafecast.llm.warc import parse_record, read_archive, read_archives, record, write_archive, write_archives
from cafecast.session import materialize
from cafecast.streaming.common import file_stream, run_to_end

RULES = [("com", "/", "allow"), ("Example.com", "/en", "block"), ("www.example.com", "/en/a/", "allow"), ("net", None, "block")]


def test_longest_rule_decides(spark):
    wanted = {"http://A.com": None, "http://a.com/": "com/", "x://b.example.com/english?y": "example.com/en",
              "https://www.EXAMPLE.com/en/a/b#c": "www.example.com/en/a/", "https://notexample.com/en/": "com/",
              "http://é.net?x=/": "net", "net/": None, "": None, None: None, "http:///en": None, "http://com/": "com/"}
    pages = spark.createDataFrame([(u, "mine") for u in [*wanted, "http://a.com/"]], "url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(got) == len(wanted) + 1
    assert {r.page.url: r.rule for r in got} == wanted
    assert {r.verdict for r in got if r.rule is None} == {"allow"}
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, none).where("verdict = 'allow' and rule is null").count() == len(got)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (5, None, "same"), (3, "u", None), (2, "u", ""), (None, "u", "same"),
             (9, "u", "é\r\n\r\n" * 90_000), (9, "u", "other")]
    archives = write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string"),
                              str(tmp_path), "2024-01-01T00:00:00Z")
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(archives).collect()}
    assert got == {(1, 4, "revisit", 5), (5, 4, "response", None), (3, 0, "response", None), (2, 0, "revisit", 3),
                   (None, 4, "revisit", 5), (9, 540_000, "response", None), (9, 5, "response", None)}


def test_broken_archives_are_refused():
    records = [record({"page_id": i, "url": "u", "html": f"<p>{i}</p>" * 50, "refers_to": None}, "d") for i in range(200)]
    out = io.BytesIO()
    assert write_archive(out, iter(records)) == 200
    assert [*read_archive(io.BytesIO(out.getvalue()))] == records
    with pytest.raises(ValueError, match="inside a record"):
        [*read_archive(io.BytesIO(out.getvalue()[:-3]))]
    with pytest.raises(ValueError, match="broken record"):
        parse_record(records[0][:-5])
    with pytest.raises(ValueError, match="differs"):
        parse_record(records[0].replace(b"<p>0</p>", b"<p>1</p>"))


def test_stream_remembers_texts_between_runs(spark, tmp_path):
    def land(rows):
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(source)

    def run():
        run_to_end(track_texts(file_stream(spark, source), f"{tmp_path}/known", f"{tmp_path}/checkpoint"))
        found = resolve_texts(spark, spark.read.parquet(source), spark.read.parquet(f"{tmp_path}/known"))
        return sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in found.collect())

    source = f"{tmp_path}/texts"
    land([(5, "a  b"), (6, "a\nb"), (7, None), (8, "c")])
    assert run() == [("5", 5, 2, True), ("6", 5, 2, False), ("7", 7, 1, True), ("8", 8, 1, True)]
    land([(2, "a b"), (2, "a b"), (None, "c"), (9, "")])
    assert run() == [("2", 2, 4, False), ("2", 2, 4, True), ("5", 2, 4, False), ("6", 2, 4, False), ("7", 7, 2, True),
                     ("8", 8, 2, True), ("9", 7, 2, False), ("None", 8, 2, False)]


def test_texts_that_share_a_digest_are_not_dropped(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    digest = lambda text: sha256(text).substr(1, 0)  # every text gets the same one
    run_to_end(track_texts(file_stream(spark, f"{tmp_path}/texts"), f"{tmp_path}/known", f"{tmp_path}/c", digest=digest))
    found = resolve_texts(spark, spark.read.parquet(f"{tmp_path}/texts"), spark.read.parquet(f"{tmp_path}/known"),
                          digest=digest)
    with pytest.raises(PySparkException, match="same digest"):
        found.collect()


def test_tool_calls_are_ordered_checked_and_linked(spark):
    need = lambda *ids: json.dumps({"q": [{"$result": x} for x in ids]})
    calls = [(1, 3, "c", "t", need("a", "b")), (1, 2, "b", "t", need("a")), (1, 1, "a", "t", '{"z": 1, "q": []}'),
             (1, 4, "x", "t", need("y")), (1, 5, "y", "t", need("x")), (1, 6, "lost", "t", need("nowhere")),
             (2, 1, "a", "none", "{}"), (2, 2, "bad", "t", "{"), (2, 3, None, "t", "{}"), (2, 4, "null", None, None)]
    results = [(1, "a", 'say "hi"'), (1, "a", "zz"), (1, "b", None), (3, "a", "stray")]
    tools = [("t", '{"type":"object","required":["q"],"properties":{"z":{"type":"string"}}}')]
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(
        spark, spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, result string"),
        spark.createDataFrame(tools, "tool string, schema string")).collect()}
    assert {k: r.level for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "x"): None, (1, "y"): None, (1, "lost"): None, (2, "a"): 0,
        (2, "bad"): 0, (2, None): 0, (2, "null"): 0}
    assert got[1, "a"].fault == "arguments.z is not of type string"
    assert got[2, "a"].fault == "the tool is not known"
    assert got[2, "bad"].fault == "arguments are not JSON"
    assert got[1, "b"].fault is None
    assert got[1, "b"].linked
    assert got[1, "a"].message == '{"arguments":{"q":[],"z":1},"id":"a","result":"say \\"hi\\"","tool":"t"}'


def test_every_tool_call_is_returned(spark):
    # Calls made up for the test, with ids that are missing or used twice.
    need = '{"q": {"$result": "a"}}'
    calls = [(1, 1, "a", "t", "{}"), (1, 2, "a", "t", need), (1, 2, "a", "t", need), (1, 3, "b", "t", need),
             (1, 4, None, "t", "{"), (None, 5, "a", "t", need), (None, None, None, "t", "{}")]
    results = [(1, "a", "y"), (1, "a", None), (1, "a", "x"), (None, "a", "z")]
    got = link_tool_calls(
        spark, spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, result string"),
        spark.createDataFrame([("t", "{}")], "tool string, schema string")).collect()
    taken = (1, "a", 2, 1, "the id stands for another call", False, [])
    assert sorted((tuple(r)[:-1] for r in got), key=str) == sorted([
        (1, "a", 1, 0, None, True, ["y", None]), taken, taken, (1, "b", 3, 1, None, False, []),
        (1, None, 4, 0, "the id is missing; arguments are not JSON", False, []),
        (None, "a", 5, None, "the conversation is missing", False, []),
        (None, None, None, 0, "the conversation is missing", False, [])], key=str)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(tool_calls, "materialize", lambda s, df, name: tables.append(name) or materialize(s, df, name))
    # Calls made up for the test: each needs the one before, over more than one task.
    calls = spark.range(600).selectExpr(
        "id div 500 conv_id", "id turn", "string(id) call_id", "'t' tool",
        "if(id % 500 = 0, '{}', concat('{\"q\": {\"$result\": ', id - 1, '}}')) arguments")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = link_tool_calls(spark, calls, spark.createDataFrame([], "conv_id long, call_id string, result string"),
                              spark.createDataFrame([("t", "{}")], "tool string, schema string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.turn, r.level) for r in got) == [(i, i % 500) for i in range(600)]
    assert 1 < tables.count("call-levels") < 30


def test_schema_faults():
    assert schema_fault(True, {"type": "integer"})
    assert schema_fault([1, "x"], {"type": "array", "items": {"type": "integer"}}) == "arguments[1] is not of type integer"
    assert schema_fault({"a": 1}, {"additionalProperties": False}) == "arguments.a is not known"
    assert schema_fault("b", {"enum": ["a"]})
    assert canonical({"b": 1, "a": "é"}) == '{"a":"é","b":1}'


@pytest.mark.parametrize(("schema", "good", "bad"), [
    ({"minimum": 1, "exclusiveMaximum": 3}, [1, 2.5, "x"], [0, 3]),
    ({"multipleOf": 0.1}, [0.3, 2], [0.25]),
    ({"pattern": "^a+$", "maxLength": 2}, ["a", "aa", 7], ["b", "a\n", "aaa"]),
    ({"const": 1}, [1, 1.0], [True, "1"]),
    ({"type": "integer"}, [1, 2.0], [True, 1.5]),
    ({"uniqueItems": True, "minItems": 1}, [[1, True]], [[], [1, 1.0]]),
    ({"prefixItems": [{"type": "string"}], "items": False}, [["a"], []], [[1], ["a", 1]]),
    ({"patternProperties": {"^x": {"type": "null"}}, "additionalProperties": {"type": "string"}},
     [{"x1": None, "y": "a"}], [{"x1": "a"}, {"y": None}]),
    ({"anyOf": [{"type": "string"}, {"minimum": 5}]}, ["a", 5], [4]),
    ({"oneOf": [{"type": "number"}, {"minimum": 5}]}, [4, "a"], [6]),
    ({"not": {"type": "string"}}, [1, {"$result": "a"}], ["a"]),
    ({"oneOf": [{"required": ["a"]}, {"properties": {"a": {"type": "null"}}}]}, [{"a": {"$result": "b"}}, {}], [{"a": None}]),
    ({"$ref": "#/$defs/a~1b", "$defs": {"a/b": {"items": {"$ref": "#/$defs/a~1b"}, "type": "array"}}}, [[[]]], [[1]]),
])
def test_schema_keywords(schema, good, bad):
    assert [schema_fault(x, schema) for x in good] == [None] * len(good)
    assert all("not checked" not in schema_fault(x, schema) for x in bad)


def test_unknown_constraints_do_not_pass():
    assert schema_fault("x", {"type": "string", "format": "date"}) == "arguments is not checked for format"
    assert schema_fault(1, {"type": "string", "format": "date"}) == "arguments is not of type string"
    assert schema_fault(1, {"not": {"format": "date"}}) == "arguments is not checked for format"
    assert schema_fault(1, {"$ref": "http://localhost/a"}) == "arguments is not checked for $ref http://localhost/a"
    assert "broken" in schema_fault(1, {"$ref": "#"})
    assert "broken" in schema_fault({}, None)
    assert schema_fault(1, {"title": "a", "description": "b", "default": 1}) is None


def test_values_that_cannot_be_written_are_faults_of_their_call(spark):
    # Calls made up for the test: half a surrogate pair and a number beyond the range.
    calls = [("c", 1, "a", "t", '{"q": "\\ud800"}'), ("c", 2, "b", "t", '{"q": 1e400}'), ("c", 3, "d", "t", '{"q": 1}')]
    linked = link_tool_calls(spark, spark.createDataFrame(calls, "conv_id string, turn int, call_id string, tool string, arguments string"),
                             spark.createDataFrame([], "conv_id string, call_id string, result string"),
                             spark.createDataFrame([("t", "{}")], "tool string, schema string"))
    faults = {r.call_id: r.fault for r in linked.collect()}
    assert faults["a"] == faults["b"] == "arguments hold a value that can't be written" and faults["d"] is None


def test_rules_meet_urls_by_the_short_prefix_alone(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    plan = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    plan = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith(digest" in plan and not re.search(r"\(digest#\d+ = digest#\d+\)", plan)
