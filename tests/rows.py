"""Builders of small input tables for tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from logloom.sources.tables import ACTIVITY_LOG, TRACE_SPAN

LOG = "projects/demo/logs/user_activity"
ENGINE = "projects/1/locations/global/collections/c/engines/{e}/assistants/default"


def ts(day: int, hour: int = 12, minute: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, minute, 0, micro, tzinfo=dt.timezone.utc)


def payload(method: str, lower: bool = False, **fields) -> str:
    doc = {"logMetadata": {"methodName": method, "serviceLabel": "assistant", "serviceName": "demo"}, **fields}
    if lower:
        doc = _lower(doc)
    return json.dumps(doc)


def _lower(v):
    if isinstance(v, dict):
        return {k.lower(): _lower(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_lower(x) for x in v]
    return v


def log_rows(spark, rows):
    """rows: dicts with insert_id, timestamp, json_payload and optional other columns."""
    full = []
    for i, r in enumerate(rows):
        t = r.get("timestamp")
        full.append((r.get("insert_id", f"id{i:04d}"), t, r.get("receive_timestamp", t or ts(1)),
                     r.get("log_name", LOG), r.get("severity"), r.get("trace"), r.get("span_id"), r.get("json_payload")))
    return spark.createDataFrame(full, ACTIVITY_LOG)


def span_rows(spark, rows):
    full = []
    for r in rows:
        start = r.get("start_time", ts(1))
        full.append((r["span_id"], r.get("trace_id", "t1"), r.get("parent_span_id"), r.get("name", "generate_content chat"),
                     "CLIENT", start, start, "OK", r.get("attributes")))
    return spark.createDataFrame(full, TRACE_SPAN)


RULES = [(LOG, m, "assistant") for m in ["Search", "Assist", "StreamAssist", "CreateAgent", "UpdateAgent", "WriteUserEvent"]] + \
        [(LOG, m, "notebook") for m in ["GetNotebook", "InteractSources"]]
