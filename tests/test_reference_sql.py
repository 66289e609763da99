"""Each query with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from compare import diff, duckdb_rows, rows_of, spark_rows
from logloom.plans import dashboard, jobs, reports
from logloom.plans.reference_sql import JSON_VIEW_SQL, REFERENCE_SQL

MODULES = (dashboard, reports, jobs)
# Queries whose plan lives in the library; the streaming ones need their
# input laid out as arriving files first and are compared elsewhere.
NAMES = sorted(n for n in REFERENCE_SQL if any(hasattr(m, n) for m in MODULES))


def plan(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    cols, expected = duckdb_rows(root, REFERENCE_SQL[name])
    got_cols, got = spark_rows(plan(name)(spark, root))
    assert got_cols == cols
    a, b = rows_of(got), rows_of(expected)
    assert a == b, diff(a, b)


def canonical_json(rows, cols, json_cols):
    import json
    idx = [cols.index(c) for c in json_cols]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JSON_VIEW_SQL))
def test_view_matches_reference(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    sql, json_cols = JSON_VIEW_SQL[name]
    cols, expected = duckdb_rows(root, sql)
    got_cols, got = spark_rows(plan(name)(spark, root))
    assert got_cols == cols
    a = rows_of(canonical_json(got, got_cols, json_cols))
    b = rows_of(canonical_json(expected, cols, json_cols))
    assert a == b, diff(a, b)
