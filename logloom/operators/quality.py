"""Data-quality and completeness reports on the raw log and its archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import count_if
from logloom.functions import json as J
from logloom.functions.time import day_label
from logloom.operators.routing import is_object, method_of
from logloom.sources.archive import parse_archive_lines

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

QUALITY_CHECKS = ["payload_not_object", "timestamp_null", "trace_unparseable", "no_principal",
                  "repeated_insert_id", "late_arrival"]



def lag_micros(df_receive: Column, df_event: Column) -> Column:
    return F.unix_micros(df_receive) - F.unix_micros(df_event)


def activity_log_quality(logs: DataFrame) -> DataFrame:
    """Rows failing each of six checks, one row per check, in one pass over the log.

    ``repeated_insert_id`` is rows minus distinct insert ids, which equals the
    sum over ids of (count - 1).
    """
    df = J.with_parsed(logs)
    obj = is_object(F.col("json_payload"), F.col("payload"))
    principal = F.coalesce(*[J.node("payload", s) for s in J.spellings("userIamPrincipal")])
    has_principal = principal.isNotNull() & (F.schema_of_variant(principal) == "STRING")
    trace = F.col("trace")
    agg = df.agg(
        count_if(~obj).alias("payload_not_object"),
        count_if(F.col("timestamp").isNull()).alias("timestamp_null"),
        count_if(trace.isNotNull() & J.last_component(trace).isNull()).alias("trace_unparseable"),
        count_if(obj & ~has_principal).alias("no_principal"),
        (F.count("insert_id") - F.count_distinct("insert_id")).alias("repeated_insert_id"),
        count_if(lag_micros(F.col("receive_timestamp"), F.col("timestamp")) > MICROS_PER_DAY).alias("late_arrival"),
    )
    return agg.unpivot([], QUALITY_CHECKS, "check", "rows").select("check", F.col("rows").cast("bigint"))


def ingest_lag_by_day(logs: DataFrame) -> DataFrame:
    """Entries, late entries and the largest lag per UTC event day."""
    lag = lag_micros(F.col("receive_timestamp"), F.col("timestamp"))
    return (logs.where(F.col("timestamp").isNotNull())
            .groupBy(day_label(F.col("timestamp")).alias("date"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 count_if(lag > MICROS_PER_HOUR).alias("late_1h"),
                 count_if(lag > MICROS_PER_DAY).alias("late_1d"),
                 F.floor(F.max(lag) / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds")))


def file_hour(object_name: Column) -> Column:
    """Start of the UTC hour an archive file covers, from ``.../YYYY/MM/DD/HH...`` in its path."""
    m = r"(\d{4})/(\d{2})/(\d{2})/(\d{2})[^/]*$"
    parts = [F.regexp_extract(object_name, m, i) for i in range(1, 5)]
    text = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "), parts[3], F.lit(":00:00"))
    return F.when(parts[0] != "", text).try_cast("timestamp")


def hourly_archive_volume(lines: DataFrame) -> DataFrame:
    """Files, lines, malformed lines and lines repeated from an earlier hour, per file hour.

    A well-formed line is repeated when its insert id also occurs in an
    earlier hour.  The earliest hour per id is an aggregation (partial, so a
    hot id collapses before the shuffle) joined back to the lines.
    """
    df = parse_archive_lines(lines).withColumn("hour", file_hour(F.col("object_name")))
    ok = df.where(F.col("well_formed") & F.col("insert_id").isNotNull()).select("hour", "insert_id")
    first = ok.groupBy("insert_id").agg(F.min("hour").alias("_first_hour"))
    repeated = (ok.join(first, "insert_id").where(F.col("hour") > F.col("_first_hour"))
                .groupBy("hour").agg(F.count(F.lit(1)).alias("repeated")))
    per_hour = (df.groupBy("hour")
                .agg(F.count_distinct("object_name").alias("files"), F.count(F.lit(1)).alias("lines"),
                     count_if(~F.col("well_formed")).alias("malformed")))
    return (per_hour.join(repeated, per_hour.hour.eqNullSafe(repeated.hour), "left")
            .select(per_hour.hour, "files", "lines", "malformed",
                    F.coalesce(F.col("repeated"), F.lit(0)).cast("bigint").alias("repeated")))


def reconcile_archive(archived: DataFrame, logged: DataFrame) -> DataFrame:
    """Ids per (day, method) found in the archive, in the log, and in both.

    ``archived`` and ``logged`` carry ``insert_id``, ``timestamp`` and
    ``methodName``.  Each id is placed once: by a log row if it has one, else
    by an archive line; among several, the least timestamp (NULL last), ties
    by method.  One aggregation per id, then one per (day, method).
    """
    u = (archived.select("insert_id", "timestamp", "methodName", F.lit(1).alias("_side"))
         .unionByName(logged.select("insert_id", "timestamp", "methodName", F.lit(0).alias("_side"))))
    ts, m = F.col("timestamp"), F.col("methodName")
    per_id = (u.groupBy("insert_id")
              .agg(F.min_by(F.struct(ts.alias("ts"), m.alias("m")), F.struct(F.col("_side"), ts.isNull(), ts, m)).alias("at"),
                   F.max((F.col("_side") == 1).cast("int")).alias("in_archive"),
                   F.max((F.col("_side") == 0).cast("int")).alias("in_log")))
    return (per_id.groupBy(day_label(F.col("at.ts")).alias("date"), F.col("at.m").alias("methodName"))
            .agg(F.sum("in_archive").cast("bigint").alias("archived"), F.sum("in_log").cast("bigint").alias("logged"),
                 count_if((F.col("in_archive") == 1) & (F.col("in_log") == 1)).alias("both")))


def logged_entries(logs: DataFrame, log_names: list[str]) -> DataFrame:
    """Object-payload entries of the given logs with id, time and method, for reconciliation."""
    df = J.with_parsed(logs.where(F.col("log_name").isin(*log_names)))
    return (df.where(is_object(F.col("json_payload"), F.col("payload")))
            .select("insert_id", "timestamp", method_of("payload").alias("methodName")))
