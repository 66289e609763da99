"""The best copy of each entry from the live log and the archive.  All entries are made up."""

import json

from logloom.operators.repair import clean_log
from logloom.operators.routing import RouteRules
from logloom.plans.jobs import publish_clean_log
from logloom.sources.tables import ARCHIVE_LINE
from rows import RULES, log_rows, payload, ts

RULE_SET = RouteRules.of(RULES)


def line(entry_id, **fields):
    return json.dumps({"insertId": entry_id, "timestamp": "2026-08-09T01:00:00-02:00",
                       "jsonPayload": {"logMetadata": {"methodName": "Archived"}}} | fields)


LIVE = [{"insert_id": "twice", "timestamp": ts(2), "receive_timestamp": ts(3), "json_payload": payload("Later")},
        {"insert_id": "twice", "timestamp": ts(2), "receive_timestamp": ts(2), "json_payload": payload("First", lower=True)},
        {"insert_id": "cut", "timestamp": ts(1), "json_payload": '{"logMet'},
        {"insert_id": "mixed", "timestamp": None, "receive_timestamp": ts(1), "json_payload": "[]"},
        {"insert_id": "mixed", "timestamp": ts(5), "json_payload": payload("Whole")},
        {"insert_id": "lost", "timestamp": None, "receive_timestamp": ts(4), "json_payload": None},
        {"insert_id": "lost", "timestamp": ts(4), "receive_timestamp": ts(4), "json_payload": "null"},
        {"insert_id": "other", "timestamp": ts(1), "log_name": "another log", "json_payload": payload("Search")}]
LINES = [("b", 1, line("cut", jsonPayload={"later": 1})), ("a", 9, line("cut", jsonPayload={"x": [1, None], "logMetadata": {"methodName": 5}})),
         ("a", 10, line("cut")), ("a", 2, line("twice")), ("a", 3, line("archived")), ("a", 4, line(7)), ("a", 5, line("text", jsonPayload="{}")),
         ("a", 6, line("lost", jsonPayload=None)), ("a", 7, line("archived")[:40]), ("a", 8, "[]")]


def cleaned(spark, live=LIVE, lines=LINES):
    return clean_log(log_rows(spark, live), spark.createDataFrame(lines, ARCHIVE_LINE), RULE_SET)


def test_the_best_copy_of_each_entry(spark):
    found = {r.insert_id: (r.source, r.timestamp and (r.timestamp.day, r.timestamp.hour), r.methodName, r.deliveries)
             for r in cleaned(spark).collect()}
    assert found == {"twice": ("live", (2, 12), "First", 2), "cut": ("archive", (9, 3), "5", 1), "mixed": ("live", (5, 12), "Whole", 2),
                     "lost": ("lost", (4, 12), None, 2), "archived": ("archive", (9, 3), "Archived", 0)}
    text = {r.insert_id: r.json_payload for r in cleaned(spark).collect()}
    assert text["twice"] == LIVE[1]["json_payload"] and json.loads(text["cut"]) == {"x": [1, None], "logMetadata": {"methodName": 5}}


def test_delivering_rows_again_changes_only_their_number(spark):
    columns = ["insert_id", "source", "timestamp", "methodName", "json_payload"]
    once, again = cleaned(spark).collect(), cleaned(spark, LIVE * 2).collect()
    assert {tuple(r[c] for c in columns) + (2 * r.deliveries,) for r in once} == {tuple(r[c] for c in columns) + (r.deliveries,) for r in again}


def test_a_rerun_replaces_what_readers_see(spark):
    first = publish_clean_log(cleaned(spark), "clean_log_of_a_test")
    assert spark.table("clean_log_of_a_test").count() == 5
    publish_clean_log(cleaned(spark, LIVE[:2], LINES[:1]), "clean_log_of_a_test")
    assert {r.insert_id for r in spark.table("clean_log_of_a_test").collect()} == {"twice", "cut"}
    assert spark.read.parquet(first).count() == 5
    spark.sql("DROP VIEW clean_log_of_a_test")
