"""Activity reports over the flat views: days, engines, sessions and users.

Every report is one or two aggregations.  Distinct counts are exact unless
the function name says ``approx``; the approximate ones use HyperLogLog
sketches (Spark's ``hll_sketch_agg``), which merge partial results, keep
memory per group bounded, and stay in a compact, nearly exact sparse form
for small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.aggregates import count_if
from logloom.functions import json as J
from logloom.functions.labels import ANONYMOUS_GROUP, is_plain_query, non_empty
from logloom.functions.time import day_label, whole_seconds_between

ALL_PRODUCTS = "all"

# HyperLogLog size as log2 of the register count; 16 gives a relative
# standard error of about 0.4%.
HLL_LG_K = 16


def approx_distinct(c: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))



def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp").isNotNull()).withColumn("date", day_label(F.col("timestamp")))


def daily_sessions(logs: DataFrame) -> DataFrame:
    """Distinct sessions and entries per UTC day with entries, ascending."""
    return (_dated(logs).groupBy("date")
            .agg(F.count_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("entries"))
            .orderBy("date"))


def product_rows(assistant: DataFrame, notebook: DataFrame, *cols: str) -> DataFrame:
    """Rows of both products' views with a ``product`` column."""
    return (assistant.select(F.lit("assistant").alias("product"), *cols)
            .unionByName(notebook.select(F.lit("notebook").alias("product"), *cols)))


def daily_active_users(assistant: DataFrame, notebook: DataFrame) -> DataFrame:
    """Distinct principals and entries per UTC day and product, plus an ``all`` row per day.

    A rollup computes the per-product and per-day groups in one pass over
    the input; the grand total it also produces is dropped.
    """
    df = _dated(product_rows(assistant, notebook, "userIamPrincipal", "timestamp"))
    agg = (df.rollup("date", "product")
           .agg(F.count_distinct("userIamPrincipal").alias("users"), F.count(F.lit(1)).alias("entries"),
                F.grouping_id().alias("_g")))
    return (agg.where(F.col("_g") < 3)
            .select("date", F.when(F.col("_g") == 1, F.lit(ALL_PRODUCTS)).otherwise(F.col("product")).alias("product"),
                    "users", "entries"))


def approx_daily_active_users(assistant: DataFrame, notebook: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Entries and an estimate of distinct principals per UTC day over both products."""
    df = _dated(product_rows(assistant, notebook, "userIamPrincipal", "timestamp"))
    return (df.groupBy("date")
            .agg(F.count(F.lit(1)).alias("entries"), approx_distinct("userIamPrincipal", lg_k).alias("users")))


def notebook_method_daily_counts(logs: DataFrame) -> DataFrame:
    """Entries, users and prompts per UTC day and method of the notebook view."""
    return (_dated(logs).groupBy("date", "methodName")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("userIamPrincipal").alias("users"),
                 count_if(non_empty(F.col("userQuery"))).alias("queries")))


def method_daily_counts(logs: DataFrame) -> DataFrame:
    """Entries per UTC day and method; a NULL day or method is its own group."""
    return (logs.groupBy(day_label(F.col("timestamp")).alias("date"), "methodName")
            .agg(F.count(F.lit(1)).alias("entries")))


def method_counts(logs: DataFrame) -> DataFrame:
    """Entries per method; NULL is one group."""
    return logs.groupBy("methodName").agg(F.count(F.lit(1)).alias("count"))


def engine_usage(logs: DataFrame) -> DataFrame:
    """Entries, users, sessions, answers and time span per engine of a one-name-per-engine view."""
    return (logs.groupBy("engine_id")
            .agg(F.max("agent_display_name").alias("agent_display_name"),
                 F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("userIamPrincipal").alias("users"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("answer_id").alias("answers"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def approx_engine_reach(logs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Entries and estimated distinct users and sessions per engine."""
    return (logs.groupBy("engine_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 approx_distinct("userIamPrincipal", lg_k).alias("users"),
                 approx_distinct("session_id", lg_k).alias("sessions")))


def _earliest(c: str) -> Column:
    # Earliest non-NULL value by (timestamp, value), NULL timestamps last.
    ts, v = F.col("timestamp"), F.col(c)
    return F.min_by(v, F.struct(v.isNull(), ts.isNull(), ts, v))


def session_summary(logs: DataFrame, feedback_method: str = "WriteUserEvent") -> DataFrame:
    """One row per session id: user, engine, size, answers, feedback and time span."""
    agg = (logs.where(F.col("session_id").isNotNull())
           .groupBy("session_id")
           .agg(_earliest("userIamPrincipal").alias("user_principal"),
                _earliest("engine_id").alias("engine_id"),
                F.count(F.lit(1)).alias("entries"),
                F.count_distinct("answer_id").alias("answers"),
                count_if(F.col("methodName") == feedback_method).alias("feedback"),
                F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    return agg.withColumn("duration_seconds", whole_seconds_between(F.col("last_seen"), F.col("first_seen")))


def daily_new_users(logs: DataFrame) -> DataFrame:
    """Principals first seen on each UTC day, with the running total.

    The running total is a window over the per-day rows, one per calendar
    day, so it stays small however many principals there are.
    """
    u = F.col("userIamPrincipal")
    first = (logs.where(u.isNotNull() & F.col("timestamp").isNotNull())
             .groupBy(u).agg(F.min("timestamp").alias("first_ts")))
    per_day = first.groupBy(day_label(F.col("first_ts")).alias("date")).agg(F.count(F.lit(1)).alias("new_users"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("date", "new_users", F.sum("new_users").over(running).cast("bigint").alias("cumulative_users"))


def top_queries_per_engine(logs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent plain prompts of each engine, ranked by count then text.

    Counting happens per (engine, query) first; the rank filter lets Spark
    keep only the top ``k`` rows per engine in each partition before the
    window's shuffle, so a hot engine never sends all its queries to one task.
    """
    q = F.col("userQuery")
    counts = (logs.where(F.col("engine_id").isNotNull() & is_plain_query(q))
              .groupBy("engine_id", q.alias("query")).agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("engine_id").orderBy(F.col("count").desc(), F.col("query").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("engine_id", "rank", "query", "count"))


def user_activity_profile(assistant: DataFrame, notebook: DataFrame) -> DataFrame:
    """Per principal: entries per product, sessions, first and last seen, most used method.

    The most used method is the deterministic mode (lowest name among ties);
    it keeps one counter per distinct method of the user, so its state is
    bounded by the number of methods.
    """
    # The notebook view has no sessions.
    nb = notebook.select("userIamPrincipal", F.lit(None).cast("string").alias("session_id"), "timestamp", "methodName")
    df = product_rows(assistant, nb, "userIamPrincipal", "session_id", "timestamp", "methodName")
    prod = F.col("product")
    return (df.where(F.col("userIamPrincipal").isNotNull())
            .groupBy(F.col("userIamPrincipal").alias("user"))
            .agg(count_if(prod == "assistant").alias("assistant_entries"),
                 count_if(prod == "notebook").alias("notebook_entries"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.mode("methodName", deterministic=True).alias("top_method")))


def search_usage_by_engine(logs: DataFrame) -> DataFrame:
    """Search and answer-query calls per UTC day, engine and method.

    ``logs`` carries the assistant view's columns plus ``serving_engine``,
    the engine named by ``request.servingConfig``, which takes precedence.
    """
    df = (_dated(logs.where(F.col("methodName").isin("Search", "AnswerQuery")))
          .withColumn("engine", F.coalesce("serving_engine", "engine_id")))
    return (df.groupBy("date", F.col("engine").alias("engine_id"), "methodName")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("userIamPrincipal").alias("users"),
                 count_if(F.col("serviceAttributionToken").isNotNull()).alias("with_token")))


def failed_answers_by_day(raw: DataFrame) -> DataFrame:
    """Assist calls per UTC day and method, with failed and missing answer states.

    ``raw`` holds parsed assist entries with ``severity``.
    """
    p = "payload"
    df = _dated(J.with_parsed(raw).select(
        "timestamp", "severity",
        J.text(p, "logMetadata.methodName").alias("methodName"),
        J.text(p, "response.answer.state").alias("state")))
    st = F.col("state")
    return (df.groupBy("date", "methodName")
            .agg(F.count(F.lit(1)).alias("calls"), count_if(st == "FAILED").alias("failed"),
                 count_if(st.isNull()).alias("no_answer"), count_if(F.col("severity") == "ERROR").alias("error_severity")))


def notebook_top_users(logs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most active notebook principals, anonymous entries as one group."""
    return (logs.groupBy(F.coalesce("userIamPrincipal", F.lit(ANONYMOUS_GROUP)).alias("user"))
            .agg(F.count(F.lit(1)).alias("count"), count_if(non_empty(F.col("userQuery"))).alias("queries"))
            .orderBy(F.col("count").desc(), F.col("user").asc())
            .limit(k))


def weekly_retention(entries: DataFrame) -> DataFrame:
    """How many of the users who first came in a week have entries in it and in later ones.

    ``entries`` have userIamPrincipal and timestamp; rows without either are
    left out.  Weeks start on Monday, UTC.  A user's weeks are gathered in one
    small set, whose least one is the user's cohort, so the log is not joined
    with itself.
    """
    week = F.to_date(F.date_trunc("week", "timestamp"))
    users = (entries.where(F.col("userIamPrincipal").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("userIamPrincipal").agg(F.collect_set(week).alias("weeks")))
    active = (users.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
              .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users")))
    own_week = F.when(F.col("week") == F.col("cohort"), F.col("active_users"))
    return active.select(F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"),
                         (F.datediff("week", "cohort") / 7).cast("int").alias("week_number"),
                         F.max(own_week).over(Window.partitionBy("cohort")).alias("cohort_users"), "active_users")
