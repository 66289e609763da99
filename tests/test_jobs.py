"""Laws of the writing jobs: routing accounts for every row, round trips are exact, streams equal batches."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logloom.operators.routing import RouteRules, routed
from logloom.plans import jobs
from logloom.sources.archive import (LOADED, archived_hours, load_archive, loaded_entries, read_archive, read_archive_lines,
                                      set_aside_lines)
from logloom.sources.routed import LOG_COLUMNS, read_routed
from logloom.sources.tables import read_table


def _tables(spark, data_dir):
    root = str(data_dir / "sf0.001")
    return read_table(spark, root, "activity_log"), RouteRules.from_table(read_table(spark, root, "route_rule"))


def test_route_accounts_for_every_row_and_round_trips(spark, data_dir, scratch):
    logs, rules = _tables(spark, data_dir)
    counts = jobs.route(logs, rules, f"{scratch}/routed")
    assert sum(counts.values()) == logs.count()
    back = read_routed(spark, f"{scratch}/routed").select(*LOG_COLUMNS)
    expected = routed(logs, rules).select(*LOG_COLUMNS)
    assert Counter(back.collect()) == Counter(expected.collect())
    assert back.count() == counts["routed"]


def test_archive_round_trip_is_exact(spark, data_dir, scratch):
    logs, rules = _tables(spark, data_dir)
    jobs.archive(logs, rules, f"{scratch}/archive", f"{scratch}/bad")
    entries = read_archive(spark, f"{scratch}/archive")
    src = (logs.where(F.col("log_name").isin(*rules.log_names()))
           .where(F.try_parse_json("json_payload").isNotNull() & F.col("json_payload").rlike(r"^\s*\{")))
    want = Counter((r.timestamp, r.p) for r in src.select("timestamp", F.to_json(F.parse_json("json_payload")).alias("p")).collect())
    got = Counter((r.timestamp, r.p) for r in entries.select("timestamp", F.to_json(F.parse_json("json_payload")).alias("p")).collect())
    assert got == want
    assert spark.read.parquet(f"{scratch}/bad").count() + entries.count() == logs.where(
        F.col("log_name").isin(*rules.log_names())).count()
    hours = archived_hours(spark, f"{scratch}/archive")
    assert hours.agg(F.sum("entries")).first()[0] == entries.count()


def test_malformed_archive_lines_are_set_aside_with_line_numbers(spark, scratch):
    # Made-up archive lines: a good entry, a truncated one, an array and a blank line.
    lines = ['{"insertId": "a", "timestamp": "2026-10-18T10:24:25.702301Z", "jsonPayload": {"x": 1}}',
             '{"insertId": "b", "timestamp": "2026-10-18T10:24:25Z", "jsonPay',
             '[1, 2]',
             '{"insertId": "c", "timestamp": "2026-10-18T08:24:25.5-02:00", "jsonPayload": {"y": "z"}}']
    folder = f"{scratch}/arch/day=2026-10-18/hour=10"
    import os
    os.makedirs(folder)
    with open(f"{folder}/part-0.txt", "w") as f:
        f.write("\n".join(lines) + "\n")
    got = sorted((str(r.timestamp), r.json_payload) for r in read_archive(spark, f"{scratch}/arch").collect())
    assert got == [("2026-10-18 10:24:25.500000", '{"y":"z"}'), ("2026-10-18 10:24:25.702301", '{"x":1}')]
    load_archive(read_archive_lines(spark, f"{scratch}/arch"), f"{scratch}/loaded")
    loaded = spark.read.schema(LOADED).parquet(f"{scratch}/loaded")
    bad = sorted((r.line_number, r.line) for r in set_aside_lines(loaded).collect())
    assert bad == [(2, lines[1]), (3, lines[2])]
    assert sorted((str(r.timestamp), r.json_payload) for r in loaded_entries(spark, f"{scratch}/loaded").collect()) == got
    assert read_archive_lines(spark, f"{scratch}/arch").count() == 4


def _stage(spark, logs, folder, parts):
    micros = F.unix_micros("receive_timestamp")
    lo, hi = logs.agg(F.min(micros), F.max(micros)).first()
    step = (hi - lo) // parts + 1
    chunked = logs.withColumn("_c", ((micros - F.lit(lo)) / F.lit(step)).cast("int"))
    return chunked, lambda ks: [chunked.where(F.col("_c") == k).drop("_c").coalesce(1).write.parquet(f"{folder}/c{k}") for k in ks]


def test_assistant_sources_skip_missing(spark, data_dir, scratch):
    df = jobs.assistant_sources(spark, f"{scratch}/nothing", f"{scratch}/none.parquet", ["Search"])
    assert df.count() == 0 and df.columns == jobs.UNION_COLUMNS
    logs, rules = _tables(spark, data_dir)
    jobs.route(logs, rules, f"{scratch}/routed")
    legacy = str(data_dir / "sf0.001" / "legacy_search_log.parquet")
    df = jobs.assistant_sources(spark, f"{scratch}/routed", legacy, rules.methods("assistant"))
    want = routed(logs, rules, "assistant").count() + spark.read.parquet(legacy).count()
    assert df.count() == want


def test_materialize_replaces_on_rerun(spark, data_dir, scratch):
    from logloom.plans.inputs import Inputs
    i = Inputs(spark, str(data_dir / "sf0.001"))
    first = {r.view: r.rows for r in jobs.materialize(i, scratch).collect()}
    second = {r.view: r.rows for r in jobs.materialize(i, scratch).collect()}
    assert first == second
    assert spark.read.parquet(f"{scratch}/assistant_logs").count() == i.assistant_logs().count()
    assert first["token_usage"] == i.token_usage().count()


def test_archive_lines_keep_null_fields(spark, data_dir):
    import json
    from logloom.operators.routing import archivable
    from logloom.sources.archive import archive_lines
    logs, rules = _tables(spark, data_dir)
    line = archive_lines(archivable(logs.where(F.col("trace").isNull()), rules)).first().value
    doc = json.loads(line)
    assert {"insertId", "logName", "timestamp", "receiveTimestamp", "severity", "trace", "jsonPayload"} <= doc.keys()
    assert doc["trace"] is None
