"""Strict key spellings of the views, and queries on installations without a log.  All entries are made up."""

from logloom.operators import views
from logloom.plans import dashboard, reports
from logloom.sources.tables import ROUTE_RULE
from rows import LOG, log_rows, payload, ts


def test_gaps_of_strict_spellings(spark):
    rows = [{"timestamp": ts(1), "json_payload": payload("GetNotebook", lower=lower, request={"userQuery": "Q"}, userIamPrincipal="ann")}
            for lower in (True, False, False)]
    names = ["methodName", "userIamPrincipal", "serviceAttributionToken"]

    def gaps(columns):
        return {tuple(r)[1:] for r in views.spelling_gaps("v", log_rows(spark, rows), columns, names).collect()}

    assert gaps(views.notebook_columns) == {("methodName", 3, 3, 1, 2), ("userIamPrincipal", 3, 3, 1, 2), ("serviceAttributionToken", 3, 0, 0, 0)}
    assert gaps(views.archive_columns) == {("methodName", 3, 3, 2, 1), ("userIamPrincipal", 3, 3, 2, 1), ("serviceAttributionToken", 3, 0, 0, 0)}
    assert [r.userQuery for r in views.notebook_logs(log_rows(spark, rows), strict=True).collect()].count("Q") == 1
    assert [r.methodName for r in views.archive_logs(log_rows(spark, rows), strict=True).collect()].count(None) == 1


def test_queries_without_any_log(spark, scratch):
    """A new installation has routing rules only."""
    spark.createDataFrame([("Search", "assistant", LOG), ("GetNotebook", "notebook", LOG)], ROUTE_RULE).write.parquet(f"{scratch}/route_rule.parquet")
    assert tuple(dashboard.kpis(spark, scratch).first()) == (0, 0, 0, 0)
    for query in (dashboard.assistant_logs, dashboard.notebook_logs, dashboard.archive_logs, dashboard.token_usage,
                  dashboard.routing_summary, reports.session_summary, reports.user_events, reports.engine_usage,
                  reports.engine_access_history, reports.weekly_user_retention, reports.request_time_breakdown):
        assert query(spark, scratch).count() == 0, query.__name__
    assert {tuple(r)[2:] for r in reports.view_spelling_gaps(spark, scratch).collect()} == {(0, 0, 0, 0)}
