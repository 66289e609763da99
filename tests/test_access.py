"""Grants over successive policies.  All people, engines and policies are made up."""

import json

from logloom.functions import json as J
from logloom.operators.access import access_history, policy_changes
from rows import ENGINE, log_rows, ts


def change(day, grants, engine="e1", by="admin@x", lower=False, **policy):
    bindings = {} if grants is None else {"bindings": [{"role": r, "members": m} for r, m in grants]}
    return {"timestamp": ts(day) if day else None, "json_payload": json.dumps({
        "useriamprincipal" if lower else "userIamPrincipal": by,
        "request": {"name": ENGINE.format(e=engine), "policy": bindings | policy}})}


def history(spark, rows):
    return {(r.engine_id, r.role, r.member, r.granted_at.day, r.granted_by, r.revoked_at and r.revoked_at.day, r.revoked_by)
            for r in access_history(policy_changes(J.with_parsed(log_rows(spark, rows)))).collect()}


def test_revoking_and_granting_again_gives_two_rows(spark):
    rows = [change(1, [("viewer", ["ann", "bob"])]), change(2, [("viewer", ["ann"]), ("editor", ["bob"])], by="boss"),
            change(3, [("viewer", ["bob", "ann"])], lower=True), change(4, None, by=None), change(5, [("viewer", ["ann"])])]
    expected = {("e1", "viewer", "ann", 1, "admin@x", 4, None), ("e1", "viewer", "ann", 5, "admin@x", None, None),
                ("e1", "viewer", "bob", 1, "admin@x", 2, "boss"), ("e1", "viewer", "bob", 3, "admin@x", 4, None),
                ("e1", "editor", "bob", 2, "boss", 3, "admin@x")}
    assert history(spark, rows) == expected
    assert history(spark, rows + rows[::2]) == expected  # delivered again


def test_changes_at_one_instant_act_as_one_and_odd_policies_grant_nothing(spark):
    rows = [change(1, [("viewer", ["ann"])], by="zoe"), change(1, [("viewer", ["bob"]), ("viewer", ["ann"])], by="amy"),
            change(1, [("viewer", ["cat"])], engine="e2"), change(None, [("viewer", ["dan"])]),
            change(2, [("viewer", ["ann", 5, None]), (7, ["bob"]), ("viewer", None), ("viewer", "bob")]), change(3, None, bindings="none"),
            {"timestamp": ts(4), "json_payload": '{"request": {"name": "no engine", "policy": {}}}'}]
    assert history(spark, rows) == {("e1", "viewer", "ann", 1, "amy", 3, "admin@x"), ("e1", "viewer", "bob", 1, "amy", 2, "admin@x"),
                                    ("e2", "viewer", "cat", 1, "admin@x", None, None)}
    assert history(spark, []) == set()
