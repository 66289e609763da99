"""Column expressions on small hand-built inputs, including odd values."""

from pyspark.sql import functions as F

from logloom.functions import json as J


def one(spark, expr, ddl, rows):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_scalar_text_only_scalars(spark):
    rows = [('{"a": "x"}',), ('{"a": 5}',), ('{"a": true}',), ('{"a": {"b": 1}}',), ('{"a": [1]}',),
            ('{"a": null}',), ('{}',), ('{"a": "{\\"tool\\": 1}"}',), ('not json',), (None,)]
    got = one(spark, J.text(J.parse("t"), "a"), "t string", rows)
    assert got == ["x", "5", "true", None, None, None, None, '{"tool": 1}', None, None]


def test_both_spellings_camel_first(spark):
    rows = [('{"logMetadata": {"methodName": "A"}}',), ('{"logmetadata": {"methodname": "B"}}',),
            ('{"logMetadata": {"methodName": "A"}, "logmetadata": {"methodname": "B"}}',)]
    assert one(spark, J.text(J.parse("t"), "logMetadata.methodName"), "t string", rows) == ["A", "B", "A"]


def test_resource_id_and_fallthrough(spark):
    rows = [('{"request": {"name": "p/engines/e1/x", "parent": "p/engines/e2"}}',),
            ('{"request": {"name": "no-engine-here", "parent": "p/engines/e2"}}',),
            ('{"request": {"name": "p/engines//x"}}',), ('{}',)]
    expr = J.first_resource_id(J.parse("t"), ["request.name", "request.parent"], "engines")
    assert one(spark, expr, "t string", rows) == ["e1", "e2", None, None]


def test_last_component(spark):
    rows = [("projects/p/traces/abc",), ("projects/p/traces/abc/",), ("abc",), (None,)]
    assert one(spark, J.last_component(F.col("t")), "t string", rows) == ["abc", None, "abc", None]


def test_integer_value(spark):
    rows = [('{"n": 12}',), ('{"n": "34"}',), ('{"n": "-5"}',), ('{"n": 1.5}',), ('{"n": "1.5"}',),
            ('{"n": "n/a"}',), ('{"n": null}',), ('{"n": true}',), ('{}',)]
    got = one(spark, J.integer_value(J.node(J.parse("t"), "n")), "t string", rows)
    assert got == [12, 34, -5, None, None, None, None, None, None]


def test_joined_part_texts(spark):
    rows = [('{"request": {"query": {"parts": [{"text": "a"}, {}, {"fileData": 1}, {"text": "b"}]}}}',),
            ('{"request": {"query": {"parts": []}}}',), ('{"request": {"query": {"parts": [{"text": ""}]}}}',),
            ('{"request": {"query": "plain"}}',)]
    assert one(spark, J.joined_part_texts(J.parse("t")), "t string", rows) == ["a\nb", None, "", None]


def test_parse_once_plan(spark):
    df = spark.createDataFrame([('{"a": {"b": "x"}}',)], "json_payload string")
    parsed = J.with_parsed(df).where(J.text(F.col("payload"), "a.b") == "x")
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_only_one_whole_json_value_is_parsed(spark):
    rows = [(t,) for t in ('{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1},"#end"', '{"a":1},"#end",null', '{"a":1},"#end","#end"', '{"a":1},2')]
    assert one(spark, J.parse("t").isNotNull(), "t string", rows) == [True, True] + [False] * 5
