"""The dashboard refreshed from stored tables: equal to its parts, pruned, and complete while tables are missing."""

import contextlib
import io

import pytest

from logloom.operators.routing import RouteRules
from logloom.plans import dashboard, refresh
from logloom.sources.tables import read_table, table_path

SETS = ["kpis", "daily_volume", "top_users", "top_queries", "recent_activity", "tokens_by_model", "daily_tokens"]


def test_refresh_shows_what_each_metric_returns(spark, data_dir):
    root = str(data_dir / "sf0.001")
    found = {(r.result, r.position, r.field): r.value for r in refresh.dashboard_refresh(spark, root).collect()}
    expected = {}
    for name in SETS:
        rows = getattr(dashboard, name)(spark, root)
        rows = rows.drop("total_tokens") if name == "tokens_by_model" else rows
        for place, row in enumerate(rows.collect(), 1):
            expected |= {(name, place, field): None if v is None else str(v) for field, v in row.asDict().items()}
    assert found == expected


@pytest.fixture(scope="module")
def rules(spark, data_dir):
    return RouteRules.from_table(read_table(spark, str(data_dir / "sf0.001"), "route_rule"))


def test_missing_tables_count_as_empty(spark, data_dir, rules, scratch):
    nothing = refresh.refresh_stored(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/c", rules)
    assert [tuple(r) for r in nothing["kpis"].collect()] == [(0, 0, 0, 0)]
    assert all(nothing[name].count() == 0 for name in SETS[1:])
    legacy = table_path(str(data_dir / "sf0.001"), "legacy_search_log")
    only_history = refresh.refresh_stored(spark, f"{scratch}/a", legacy, f"{scratch}/c", rules)
    assert only_history["kpis"].first().total_queries == spark.read.parquet(legacy).count()
    assert only_history["tokens_by_model"].columns == ["model", "input_tokens", "output_tokens"]


def test_only_folders_of_assistant_methods_are_read(spark, data_dir, rules, scratch):
    root = str(data_dir / "sf0.001")
    refresh.route(read_table(spark, root, "activity_log"), rules, f"{scratch}/routed")
    usage = refresh.stored_token_usage(spark, f"{scratch}/routed", table_path(root, "trace_span"))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        usage.explain("formatted")
    filters = next(line for line in plan.getvalue().splitlines() if "PartitionFilters" in line)
    assert "= routed" in filters and "= assistant" in filters and "= streamassist" in filters
