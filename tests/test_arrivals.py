"""Odd payloads, missing tables and files that arrive between two calls.  All entries are made up for these tests."""

import json
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.functions.time import iso_instant
from logloom.operators import routing
from logloom.plans import dashboard
from logloom.session import use_utc

LOG = "projects/p/logs/activity"
ENGINE = "projects/p/engines/e1"


def entry(n: int, method: str, **request) -> dict:
    at = datetime(2026, 8, 1, 0, 0, n)
    payload = {"logMetadata": {"methodName": method}, "userIamPrincipal": "u", "request": {"name": ENGINE, **request}}
    return {"insert_id": str(n), "timestamp": at, "receive_timestamp": at, "log_name": LOG, "severity": None, "trace": None,
            "span_id": None, "json_payload": json.dumps(payload)}


def write(path, rows: list[dict]) -> None:
    frame = pd.DataFrame(rows)
    for c in ("severity", "trace", "span_id"):
        if c in frame:
            frame[c] = frame[c].astype("string")
    frame.to_parquet(path, coerce_timestamps="us")


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "activity_log.parquet").mkdir()
    write(tmp_path / "activity_log.parquet/a.parquet", [entry(1, "CreateAgent", agent={"displayName": "Old"}), entry(2, "Assist")])
    write(tmp_path / "route_rule.parquet", [{"method": m, "product": "assistant", "log_name": LOG} for m in ("CreateAgent", "Assist")])
    return tmp_path


def test_new_agent_names_count_at_once_and_missing_tables_are_empty(spark, folder):
    assert {r["agent_display_name"] for r in dashboard.assistant_logs_latest_name(spark, str(folder)).collect()} == {"Old"}
    assert dashboard.assistant_logs(spark, str(folder)).count() == 2
    write(folder / "activity_log.parquet/b.parquet", [entry(3, "CreateAgent", agent={"displayName": "New"})])
    assert {r["agent_display_name"] for r in dashboard.assistant_logs_latest_name(spark, str(folder)).collect()} == {"New"}
    assert dashboard.assistant_logs(spark, str(folder)).count() == 6
    assert dashboard.token_usage(spark, str(folder)).count() == 0


def test_only_whole_json_values_parse(spark):
    use_utc(spark)
    texts = {'{"a":1}': "1", ' {"a":1}\n': "1", '{"a":1} junk': None, '{"a":1},"#end"': None, '{"a":1}{': None, '{"a":1,"a":2}': "2",
             '{"a":': None, "": None, "[]": None, '{"a":1}] x': None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.text(J.parse("t"), "a").alias("a")).collect()
    assert {r["t"]: r["a"] for r in rows} == texts


def test_routing_does_not_depend_on_the_number_of_rules(spark, folder):
    logs = spark.read.parquet(str(folder / "activity_log.parquet"))
    few = [(LOG, "Assist", "assistant")]
    many = few + [(LOG, f"Method{i}", "notebook") for i in range(6000)]
    found = [sorted(map(tuple, routing.routing_summary(logs, routing.RouteRules.of(r)).collect())) for r in (few, many)]
    assert found[0] == found[1]


def test_only_whole_instants_are_read(spark):
    use_utc(spark)
    texts = {"2026-08-01T10:00:00Z": "2026-08-01 10:00:00", "2026-08-01T10:00:00.123456-02:00": "2026-08-01 12:00:00.123456",
             "12:30:00": None, "2025": None, "2026-08-01T10:00:00": None, "2026-13-01T10:00:00Z": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", iso_instant(F.col("t")).cast("string").alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == texts
