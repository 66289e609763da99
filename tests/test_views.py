"""View semantics on small hand-built logs."""

from logloom.operators import sources, views
from logloom.operators.routing import RouteRules
from rows import ENGINE, LOG, log_rows, payload, ts

RULES = RouteRules.of([(r[0], r[1], r[2]) for r in __import__("rows").RULES])


def agent(e, name, day, lower=False):
    return {"timestamp": ts(day), "json_payload": payload(
        "CreateAgent", lower, request={"parent": ENGINE.format(e=e), "agent": {"displayName": name}},
        response={"name": ENGINE.format(e=e) + "/agents/a1"})}


def search(e, q, user="u@example.com", day=2, lower=False):
    return {"timestamp": ts(day), "json_payload": payload(
        "Search", lower, userIamPrincipal=user, request={"query": q, "servingConfig": f"x/engines/{e}/servingConfigs/s"},
        response={"attributionToken": "tok"})}


def test_strict_keys_leaves_lower_case_gaps(spark):
    ev = {"timestamp": ts(2), "json_payload": payload(
        "WriteUserEvent", True, userIamPrincipal="u", request={"userEvent": {"eventType": "search"}})}
    logs = log_rows(spark, [ev, search("e1", "hello", lower=True)])
    raw = sources.assistant_raw(logs, RULES)
    loose = {r.methodName: r.userQuery for r in views.assistant_logs(raw).collect()}
    strict = {r.methodName: r.userQuery for r in views.assistant_logs(raw, strict=True).collect()}
    assert loose == {"WriteUserEvent": "search", "Search": "hello"}
    assert strict == {"WriteUserEvent": None, "Search": "hello"}


def test_query_object_is_not_a_prompt_in_the_view(spark):
    row = {"timestamp": ts(2), "json_payload": payload("StreamAssist", request={"query": {"text": "whole"}})}
    raw = sources.assistant_raw(log_rows(spark, [row]), RULES)
    assert views.assistant_logs(raw).first().userQuery is None


def test_quarantine_and_drop(spark):
    logs = log_rows(spark, [{"timestamp": ts(1), "json_payload": "[]"}, {"timestamp": ts(1), "json_payload": None},
                            {"timestamp": ts(1), "json_payload": '{"truncated": '},
                            {"timestamp": ts(1), "json_payload": payload("Unlisted")},
                            {"timestamp": ts(1), "json_payload": payload("Search"), "log_name": "projects/demo/logs/other"},
                            search("e1", "q")])
    from logloom.operators.routing import routing_summary
    got = {(r.method, r.outcome): r.rows for r in routing_summary(logs, RULES).collect()}
    assert got == {(None, "quarantined"): 3, ("Unlisted", "dropped"): 1, ("Search", "dropped"): 1, ("Search", "routed"): 1}


def test_struct_payloads_read_like_text(spark):
    # Made-up entries whose payload arrives as a struct, as a table sink stores it.
    ddl = ("insert_id string, timestamp timestamp, log_name string, trace string, json_payload struct<"
           "logMetadata: struct<methodName: string>, userIamPrincipal: string, request: struct<query: string>>")
    df = spark.createDataFrame([("a", ts(1), LOG, None, (("Search",), "u@example.com", ("hello",)))], ddl)
    raw = sources.assistant_raw(df, RULES)
    got = views.flatten_assistant(raw).select("methodName", "userIamPrincipal", "userQuery").collect()
    assert [tuple(r) for r in got] == [("Search", "u@example.com", "hello")]


def test_registered_views_answer_sql(spark, data_dir):
    from logloom.plans.dashboard import register_views
    names = register_views(spark, str(data_dir / "sf0.001"), prefix="t_")
    assert names == ["t_assistant_logs", "t_notebook_logs", "t_archive_logs", "t_token_usage"]
    got = {r.methodName: r.n for r in spark.sql("SELECT methodName, count(*) AS n FROM t_archive_logs GROUP BY methodName").collect()}
    assert sum(got.values()) == spark.table("t_archive_logs").count() > 0


def test_struct_payload_agent_names(spark):
    # Made-up agent creation entry with a struct payload.
    ddl = ("insert_id string, timestamp timestamp, log_name string, trace string, json_payload struct<"
           "logMetadata: struct<methodName: string>, request: struct<parent: string, agent: struct<displayName: string>>>")
    df = spark.createDataFrame([("a", ts(1), LOG, None, (("CreateAgent",), (ENGINE.format(e="e9"), ("Helper",))))], ddl)
    raw = sources.assistant_raw(df, RULES)
    assert [tuple(r) for r in views.agent_mappings(raw).collect()] == [("e9", "Helper")]
    assert sources.method_raw(df, RULES, ["CreateAgent"]).count() == 1


def test_refresh_bundle_equals_single_queries(spark, data_dir):
    from collections import Counter
    from logloom.plans import dashboard
    root = str(data_dir / "sf0.001")
    bundle = dashboard.refresh(spark, root)
    assert sorted(bundle) == ["daily_tokens", "daily_volume", "kpis", "recent_activity", "tokens_by_model",
                              "top_queries", "top_users"]
    for name, df in bundle.items():
        single = getattr(dashboard, name)(spark, root)
        assert df.columns == single.columns
        assert Counter(df.collect()) == Counter(single.collect()), name
    empty = dashboard.refresh(spark, root, with_tokens=False)
    assert empty["tokens_by_model"].count() == 0 and empty["daily_tokens"].count() == 0
