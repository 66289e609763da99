"""Consolidating date-sharded tables: overlaps, repeats, missing columns and interrupted loads.  All rows are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows import RULES, log_rows, payload, ts

from logloom.operators.routing import RouteRules
from logloom.sources import shards
from logloom.sources.tables import ACTIVITY_LOG, LEGACY_SEARCH_LOG

RULE_SET = RouteRules.of(RULES)


@pytest.fixture()
def source(spark, scratch):
    """Two daily tables of one method, one of another product, and a legacy table with fewer columns."""
    root = f"{scratch}/source"

    def write(name, *rows):
        log_rows(spark, rows).write.parquet(f"{root}/{name}")

    search = {"timestamp": ts(1, 23, 59, 123456), "json_payload": payload("Search", note="ä  b")}
    write("search/activity_20260801", search, search)
    write("search/activity_20260802", {"timestamp": ts(1), "json_payload": "x"}, {"timestamp": None, "receive_timestamp": ts(2)})
    write("getnotebook/activity_20260801", {"timestamp": ts(3), "json_payload": payload("GetNotebook")})
    write("unlisted/activity_20260801", {"timestamp": ts(3)})
    spark.createDataFrame([("old", ts(1), "log", None, "{}")], LEGACY_SEARCH_LOG).write.parquet(f"{root}/search/activity_legacy")
    return root


def volume(spark, target):
    return {tuple(r) for r in shards.history_volume(spark, target).collect()}


EXPECTED = {("assistant", "search", "2026-08-01", 4, 1), ("assistant", "search", None, 1, 0), ("notebook", "getnotebook", "2026-08-03", 1, 0)}


def test_each_table_is_loaded_once_though_patterns_overlap(spark, source, scratch):
    target = f"{scratch}/target"
    assert volume(spark, target) == set()
    loaded = shards.consolidate(spark, source, RULE_SET, target)
    assert loaded == ["getnotebook/activity_20260801", "search/activity_20260801", "search/activity_20260802", "search/activity_legacy"]
    assert volume(spark, target) == EXPECTED
    assert shards.consolidate(spark, source, RULE_SET, target) == [] and volume(spark, target) == EXPECTED
    log_rows(spark, [{"timestamp": ts(1)}]).write.parquet(f"{source}/search/activity_20260803")
    assert shards.consolidate(spark, source, RULE_SET, target) == ["search/activity_20260803"]
    assert ("assistant", "search", "2026-08-01", 5, 1) in volume(spark, target)


def test_rows_are_unchanged(spark, source, scratch):
    shards.consolidate(spark, source, RULE_SET, f"{scratch}/target", ["search/activity_2026*"])
    rows = spark.read.schema(ACTIVITY_LOG).parquet(f"{source}/search/activity_20260801", f"{source}/search/activity_20260802")
    assert Counter(shards.read_history(spark, f"{scratch}/target").select(*ACTIVITY_LOG.names).collect()) == Counter(rows.collect())


def test_an_interrupted_load_is_repeated_without_double_rows(spark, source, scratch):
    """A load that wrote some rows but did not record its tables, as when the job is killed."""
    target = f"{scratch}/target"
    (shards.read_shards(spark, source, ["search/activity_20260801"], RULE_SET)
     .write.partitionBy(*shards.LOG_PARTITIONS).parquet(f"{target}/log"))
    shards.consolidate(spark, source, RULE_SET, target)
    assert volume(spark, target) == EXPECTED


def test_nothing_to_find(spark, scratch):
    assert shards.consolidate(spark, f"{scratch}/none", RULE_SET, f"{scratch}/target") == []
    assert shards.read_history(spark, f"{scratch}/target").agg(F.count("*")).first()[0] == 0
