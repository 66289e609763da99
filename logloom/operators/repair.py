"""A clean log from two sources: the live log, and the hourly archive where the live log is damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.functions.time import iso_instant
from logloom.operators.routing import RouteRules, is_object, method_of, payload_is_object

LIVE, ARCHIVE, LOST = "live", "archive", "lost"
SOURCES = [LIVE, ARCHIVE, LOST]  # in order of preference


def _live_rows(logs: DataFrame, rules: RouteRules) -> DataFrame:
    df = J.with_parsed(logs.where(F.col("log_name").isin(*rules.log_names())))
    whole = payload_is_object(df)
    return df.select(
        "insert_id", F.lit(1).alias("delivery"),
        F.struct(F.when(whole, 0).otherwise(2).alias("source"), "receive_timestamp", F.col("timestamp").isNull().alias("no_time"),
                 F.col("timestamp").alias("live_time"), F.col("json_payload").alias("live_payload"),
                 F.lit(None).cast("string").alias("object_name"), F.lit(None).cast("int").alias("line_number"),
                 F.lit(None).cast("timestamp").alias("archive_time"), F.lit(None).cast("string").alias("archive_payload"),
                 F.when(whole, method_of("payload")).alias("method")).alias("entry"))


def _archive_rows(lines: DataFrame) -> DataFrame:
    df = J.with_parsed(lines, "line", "_entry")
    e = F.col("_entry")
    named = F.schema_of_variant(J.node("_entry", "insertId")) == "STRING"
    df = (df.where(is_object(F.col("line"), e) & named)
          .select("object_name", "line_number", J.text_at("_entry", "insertId").alias("insert_id"),
                  iso_instant(J.text_at("_entry", "timestamp")).alias("time"),
                  F.to_json(J.node("_entry", "jsonPayload")).alias("text"),
                  F.coalesce(*[J.text_at("_entry", f"jsonPayload.{p}") for p in J.spellings("logMetadata.methodName")]).alias("method")))
    return df.where(F.col("text").startswith("{")).select(
        "insert_id", F.lit(0).alias("delivery"),
        F.struct(F.lit(1).alias("source"), F.lit(None).cast("timestamp").alias("receive_timestamp"), F.lit(False).alias("no_time"),
                 F.lit(None).cast("timestamp").alias("live_time"), F.lit(None).cast("string").alias("live_payload"),
                 "object_name", "line_number", F.col("time").alias("archive_time"), F.col("text").alias("archive_payload"),
                 "method").alias("entry"))


def clean_log(logs: DataFrame, lines: DataFrame, rules: RouteRules) -> DataFrame:
    """One row per entry id, from the best copy of the entry.

    That is the first delivery with a whole payload; else the first archive
    line that has one; else the first damaged delivery, and the entry is lost.
    ``source`` says which, and ``deliveries`` counts the id's live rows.

    An entry's struct begins with what ranks it, so the least one is the best,
    and repeats are dropped before the shuffle.
    """
    best = (_live_rows(logs, rules).unionByName(_archive_rows(lines)).groupBy("insert_id")
            .agg(F.min("entry").alias("e"), F.sum("delivery").alias("deliveries")))
    return best.select("insert_id", F.element_at(F.array(*map(F.lit, SOURCES)), F.col("e.source") + 1).alias("source"),
                       F.coalesce("e.live_time", "e.archive_time").alias("timestamp"), F.col("e.method").alias("methodName"),
                       "deliveries", F.coalesce("e.live_payload", "e.archive_payload").alias("json_payload"))
