"""Approximate reports stay within their bounds; merges are idempotent and equal one-shot counts."""

from collections import Counter
import math

from pyspark.sql import functions as F

from logloom.operators import activity, approx, tokens
from logloom.plans import jobs, dashboard
from logloom.sources.store import VersionedTable


def test_approx_top_queries_within_bound(spark, data_dir):
    logs = dashboard.Inputs(spark, str(data_dir / "sf0.01")).assistant_logs()
    q = F.col("userQuery")
    plain = logs.where(q.isNotNull() & (q != "") & ~q.startswith('{"'))
    exact = Counter({r.userQuery: r.n for r in plain.groupBy("userQuery").agg(F.count("*").alias("n")).collect()})
    n = sum(exact.values())
    c8 = sorted(exact.values(), reverse=True)[7]
    got = {r.query: r["count"] for r in approx.approx_top_queries(logs).collect()}
    assert len(got) <= 8
    for text, c in got.items():
        assert abs(c - exact[text]) <= 0.001 * n and exact[text] >= c8 - 0.002 * n
    for text, c in exact.items():
        if c > c8 + 0.002 * n:
            assert text in got


def test_token_quantiles_exact_for_small_groups(spark):
    rows = [("m", i, 0) for i in range(1, 38)] + [(None, 5, 5), (None, 1, None)]
    df = spark.createDataFrame(rows, "model string, input_tokens bigint, output_tokens bigint")
    got = {r.model: (r.calls, r.p50, r.p90, r.p99) for r in tokens.token_quantiles_by_model(df).collect()}
    vals = list(range(1, 38))
    def at(q):
        return vals[math.ceil(q * len(vals)) - 1]
    assert got == {"m": (37, at(0.5), at(0.9), at(0.99)), None: (1, 10, 10, 10)}


def test_approx_distinct_close_to_exact(spark, data_dir):
    i = dashboard.Inputs(spark, str(data_dir / "sf0.01"))
    a, nb = i.assistant_logs(mapping="latest"), i.notebook_logs()
    exact = {r.date: r.users for r in activity.daily_active_users(a, nb).where(F.col("product") == "all").collect()}
    est = {r.date: r.users for r in activity.approx_daily_active_users(a, nb).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[d] - exact[d]) <= max(1, 0.05 * exact[d]) for d in exact)


def test_versioned_merge_is_idempotent(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/daily", jobs.DAILY_VOLUME_SCHEMA)
    b1 = spark.createDataFrame([("2026-08-01", 3), ("2026-08-02", 1)], "date string, count bigint")
    b2 = spark.createDataFrame([("2026-08-01", 2)], "date string, count bigint")
    assert jobs.merge_daily_volume(t, b1, "2026-08-01")
    assert jobs.merge_daily_volume(t, b2, "2026-08-02")
    assert not jobs.merge_daily_volume(t, b1, "2026-08-01")
    got = {r.date: (r["count"], r.batches) for r in t.current().collect()}
    assert got == {"2026-08-01": (5, 2), "2026-08-02": (1, 1)}


def test_upsert_daily_volume_equals_one_shot(spark, data_dir):
    root = str(data_dir / "sf0.001")
    stored = {r.date: r["count"] for r in jobs.upsert_daily_volume(spark, root).collect()}
    from logloom.operators.routing import routed, ASSISTANT
    i = dashboard.Inputs(spark, root)
    once = {r.date: r.n for r in routed(i.tables.activity_log, i.rules, ASSISTANT).where(F.col("timestamp").isNotNull())
            .groupBy(F.date_format("timestamp", "yyyy-MM-dd").alias("date")).agg(F.count("*").alias("n")).collect()}
    assert stored == once


def test_upsert_agent_names_equals_latest(spark, data_dir):
    root = str(data_dir / "sf0.01")
    stored = {r.engine_id: r.agent_display_name for r in jobs.upsert_agent_names(spark, root).collect()}
    from logloom.operators import views
    i = dashboard.Inputs(spark, root)
    latest = {r.engine_id: r.agent_display_name for r in views.latest_agent_names(i.assistant_raw(legacy=False)).collect()}
    assert stored == latest


def test_approx_engine_reach_within_bound(spark, data_dir):
    logs = dashboard.Inputs(spark, str(data_dir / "sf0.01")).assistant_logs(mapping="latest")
    exact = {r.engine_id: (r.entries, r.users, r.sessions) for r in activity.engine_usage(logs).collect()}
    est = {r.engine_id: (r.entries, r.users, r.sessions) for r in activity.approx_engine_reach(logs).collect()}
    assert exact.keys() == est.keys()
    for k, (entries, users, sessions) in exact.items():
        e_entries, e_users, e_sessions = est[k]
        assert e_entries == entries
        for got, want in ((e_users, users), (e_sessions, sessions)):
            assert abs(got - want) <= (1 if want < 100 else 0.05 * want)


def test_token_quantile_ranks_within_one_percent(spark, data_dir):
    spans = tokens.span_tokens(dashboard.Inputs(spark, str(data_dir / "sf0.01")).tables.trace_span)
    full = spans.where(F.col("input_tokens").isNotNull() & F.col("output_tokens").isNotNull())
    values = {}
    for r in full.select("model", (F.col("input_tokens") + F.col("output_tokens")).alias("v")).collect():
        values.setdefault(r.model, []).append(r.v)
    for r in tokens.token_quantiles_by_model(spans).collect():
        v = sorted(values[r.model])
        assert r.calls == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            if len(v) < 100:
                assert got == v[target - 1]
            else:
                ranks = [i + 1 for i, x in enumerate(v) if x == got]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v)
