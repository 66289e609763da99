"""Cohorts followed over weeks.  All people are made up."""

from logloom.operators.activity import weekly_retention
from rows import ts


def test_cohorts(spark):
    # 2026-08-03 is a Monday.
    visits = {"ann": [2, 3, 17], "bob": [3, 9, 10], "Bob": [9], "cat": [10, 24, 24], None: [3], "dan": [None]}
    rows = [(who, day and ts(day, 23, 59)) for who, days in visits.items() for day in days]
    found = weekly_retention(spark.createDataFrame(rows + rows, "userIamPrincipal string, timestamp timestamp")).collect()
    assert {tuple(r) for r in found} == {
        ("2026-07-27", 0, 1, 1), ("2026-07-27", 1, 1, 1), ("2026-07-27", 3, 1, 1),
        ("2026-08-03", 0, 2, 2), ("2026-08-03", 1, 2, 1), ("2026-08-10", 0, 1, 1), ("2026-08-10", 2, 1, 1)}
    assert len(found) == 7
