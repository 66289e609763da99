"""Pseudonyms against the standard library's HMAC, and a search for the secret.  All people are made up."""

import contextlib
import hashlib
import hmac
import io

import pytest
from pyspark.sql import functions as F

from logloom.operators.privacy import pseudonymised
from logloom.plans.jobs import pseudonymised_usage_export

SECRET = b"made up for this test"
SCHEMA = "product string, timestamp timestamp, methodName string, engine_id string, userIamPrincipal string, session_id string, userQuery string"


def expected(text, secret):
    return None if text is None else hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("secret", [SECRET, b"x" * 64, b"long " * 40])
def test_keys_are_hmacs(spark, secret):
    people = ["ann@x", "Ann@x", "", None, "日本 é"]
    rows = [("assistant", None, "Search", "e", who, "s1", text) for who, text in zip(people, ["a b", "", None, "日😀", " "])]
    found = pseudonymised(spark.createDataFrame(rows, SCHEMA), secret).collect()
    assert {(r.user_key, r.session_key, r.prompt_chars) for r in found} == {
        (expected(who, secret), expected("s1", secret), n) for who, n in zip(people, [3, 0, None, 2, 1])}


def test_an_empty_secret_is_refused(spark):
    with pytest.raises(ValueError):
        pseudonymised(spark.createDataFrame([], SCHEMA), b"")


def test_neither_plan_nor_export_shows_the_secret_or_people(spark, data_dir):
    usage = spark.createDataFrame([("assistant", None, "Search", "e", "ann@x", None, "a")], SCHEMA)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        pseudonymised(usage, SECRET).explain("extended")
    inner = bytes(b ^ 0x36 for b in SECRET)
    assert all(form not in plan.getvalue().lower() for form in (SECRET.decode(), SECRET.hex(), inner.hex(), inner.decode("latin-1").lower()))

    root = str(data_dir / "sf0.001")
    shared = pseudonymised_usage_export(spark, root, SECRET)
    from logloom.plans.dashboard import assistant_logs_latest_name, notebook_logs
    people = assistant_logs_latest_name(spark, root).select("userIamPrincipal").unionByName(notebook_logs(spark, root).select("userIamPrincipal"))
    counts = {expected(r[0], SECRET): r[1] for r in people.groupBy("userIamPrincipal").count().collect()}
    assert {r[0]: r[1] for r in shared.groupBy("user_key").agg(F.count("*")).collect()} == counts
