"""User interface events: page views, searches, likes and dislikes.

The assistant logs every interface event as a ``WriteUserEvent`` call whose
``request.userEvent`` object carries the event.  ``user_events`` turns those
payloads into typed columns; the other functions here are reports over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import count_if
from logloom.functions import json as J
from logloom.functions.time import iso_instant
from logloom.functions.labels import non_empty

EVENT = "request.userEvent"

PAGE_VIEW = "view-category-page"
SEARCH = "search"
FEEDBACK = "add-feedback"
LIKE = "LIKE"
DISLIKE = "DISLIKE"

USER_EVENT_COLUMNS = [
    "timestamp", "user_principal", "event_type", "event_time", "engine_id", "user_pseudo_id",
    "page_type", "agent_id", "search_query", "search_offset", "documents", "feedback_type",
    "comment", "model_version", "reasons", "feedback_session_id", "user_agent",
]


def _e(field: str) -> str:
    return f"{EVENT}.{field}"


def event_columns(p: Column) -> list[Column]:
    """Typed user-event columns of a parsed payload, in ``USER_EVENT_COLUMNS`` order after ``timestamp``."""
    docs = J.array_at(p, _e("documents"))
    reasons = J.array_at(p, _e("feedback.reasons"))
    return [
        J.text(p, "userIamPrincipal").alias("user_principal"),
        J.text(p, _e("eventType")).alias("event_type"),
        iso_instant(J.text(p, _e("eventTime"))).alias("event_time"),
        J.resource_id(J.text(p, _e("engine")), "engines").alias("engine_id"),
        J.text(p, _e("userPseudoId")).alias("user_pseudo_id"),
        J.text(p, _e("portalInfo.portalPageType")).alias("page_type"),
        J.text(p, _e("portalInfo.agentInfo.agentId")).alias("agent_id"),
        J.text(p, _e("searchInfo.searchQuery")).alias("search_query"),
        J.first_integer(p, _e("searchInfo.offset")).alias("search_offset"),
        F.transform(docs, lambda d: J.scalar_text(F.variant_get(d, "$.name", "variant"))).alias("documents"),
        J.text(p, _e("feedback.feedbackType")).alias("feedback_type"),
        J.text(p, _e("feedback.comment")).alias("comment"),
        J.text(p, _e("feedback.llmModelVersion")).alias("model_version"),
        F.transform(reasons, J.scalar_text).alias("reasons"),
        J.resource_id(J.text(p, _e("feedback.conversationInfo.session")), "sessions").alias("feedback_session_id"),
        J.text(p, _e("userInfo.userAgent")).alias("user_agent"),
    ]


def user_events(raw: DataFrame) -> DataFrame:
    """One typed row per ``WriteUserEvent`` entry of ``raw`` (which must hold only such entries)."""
    df = J.with_parsed(raw)
    return df.select(F.col("timestamp"), *event_columns("payload"))



def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct users per (event_type, feedback_type); NULL is a value of either."""
    return (events.groupBy("event_type", "feedback_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_principal").alias("users")))


def page_visits(events: DataFrame) -> DataFrame:
    """Visits, users and first and last visit per page type of page-view events."""
    return (events.where(F.col("event_type") == PAGE_VIEW)
            .groupBy("page_type")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_principal").alias("users"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def agent_names_by_id(raw: DataFrame) -> DataFrame:
    """Latest display name per agent id from agent creation and update entries.

    ``raw`` holds the ``CreateAgent`` and ``UpdateAgent`` entries.  The agent
    id is the ``/agents/`` part of ``response.name``; the name is the
    request's display name, else the response's.  Among an id's named
    entries the one with the greatest timestamp wins (NULL timestamps are
    oldest), ties by the greatest name.
    """
    p = "payload"
    df = J.with_parsed(raw).select(
        J.resource_id(J.text(p, "response.name"), "agents").alias("agent_id"),
        J.first_text(p, ["request.agent.displayName", "response.displayName"]).alias("name"),
        F.col("timestamp"),
    ).where(F.col("agent_id").isNotNull() & F.col("name").isNotNull())
    ts = F.col("timestamp")
    return df.groupBy("agent_id").agg(
        F.max_by("name", F.struct(ts.isNotNull(), ts, F.col("name"))).alias("agent_name"))


def agent_visits(events: DataFrame, naming_raw: DataFrame) -> DataFrame:
    """Visits and users per agent page, with the agent's latest known name.

    Visits are aggregated per agent before the join, so the join sees one
    row per agent on each side.
    """
    visits = (events.where((F.col("event_type") == PAGE_VIEW) & F.col("agent_id").isNotNull())
              .groupBy("agent_id")
              .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_principal").alias("users")))
    names = agent_names_by_id(naming_raw)
    return (visits.join(names, "agent_id", "left")
            .select("agent_id", "agent_name", "visits", "users"))


def _feedback(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == FEEDBACK)


def feedback_by_engine(events: DataFrame) -> DataFrame:
    """Likes, dislikes, other feedback, users and like share per engine."""
    ft = F.col("feedback_type")
    agg = (_feedback(events).groupBy("engine_id")
           .agg(count_if(ft == LIKE).alias("likes"), count_if(ft == DISLIKE).alias("dislikes"),
                count_if(ft.isNull() | ~ft.isin(LIKE, DISLIKE)).alias("other"),
                F.count_distinct("user_principal").alias("users")))
    rated = F.col("likes") + F.col("dislikes")
    return agg.withColumn("like_share", F.when(rated > 0, F.col("likes").cast("double") / rated))


def has_text(c: Column) -> Column:
    """Not NULL and not empty once white space (Unicode included) is trimmed."""
    return c.isNotNull() & c.rlike(r"(?U)\S")


def feedback_by_model_version(events: DataFrame) -> DataFrame:
    """Likes, dislikes, comments and rated sessions per model version."""
    ft = F.col("feedback_type")
    return (_feedback(events).groupBy("model_version")
            .agg(count_if(ft == LIKE).alias("likes"), count_if(ft == DISLIKE).alias("dislikes"),
                 count_if(has_text(F.col("comment"))).alias("with_comment"),
                 F.count_distinct("feedback_session_id").alias("sessions")))


def _distinct_with_multiplicity(arr: Column) -> Column:
    """Each distinct non-NULL element of ``arr`` with how often it occurs, as structs (v, n)."""
    return F.transform(F.array_distinct(F.array_compact(arr)),
                       lambda v: F.struct(v.alias("v"), F.size(F.filter(arr, lambda x: x == v)).alias("n")))


def feedback_reasons(events: DataFrame) -> DataFrame:
    """Mentions and events per (feedback_type, reason) over feedback reason lists.

    Each row explodes to its distinct reasons with their multiplicity, so one
    aggregation gives both the mention count and the number of rows that
    give the reason.
    """
    df = (_feedback(events).where(F.col("reasons").isNotNull())
          .select("feedback_type", F.explode(_distinct_with_multiplicity(F.col("reasons"))).alias("r")))
    return (df.groupBy("feedback_type", F.col("r.v").alias("reason"))
            .agg(F.sum("r.n").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("events")))


def dislike_comments(events: DataFrame) -> DataFrame:
    """Every dislike with a written comment, with its context; repeats kept."""
    return (_feedback(events).where((F.col("feedback_type") == DISLIKE) & has_text(F.col("comment")))
            .select("timestamp", "user_principal", "engine_id", "feedback_session_id", "model_version",
                    "reasons", "comment"))


def search_event_queries(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent exact search texts of search events, with their users."""
    q = F.col("search_query")
    return (events.where((F.col("event_type") == SEARCH) & non_empty(q))
            .groupBy(q.alias("query"))
            .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_principal").alias("users"))
            .orderBy(F.col("searches").desc(), F.col("query").asc())
            .limit(k))


def search_documents(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents returned most often in search events."""
    df = (events.where((F.col("event_type") == SEARCH) & F.col("documents").isNotNull())
          .select("engine_id", F.explode(_distinct_with_multiplicity(F.col("documents"))).alias("d")))
    return (df.groupBy(F.col("d.v").alias("document"))
            .agg(F.sum("d.n").cast("bigint").alias("appearances"), F.count(F.lit(1)).alias("searches"),
                 F.count_distinct("engine_id").alias("engines"))
            .orderBy(F.col("appearances").desc(), F.col("document").asc())
            .limit(k))


def rated_answers(feedback_raw: DataFrame, answer_raw: DataFrame, prompt: Column, engine: Column) -> DataFrame:
    """Each like or dislike joined to the assistant answer whose token it carries.

    ``feedback_raw`` holds ``WriteUserEvent`` entries and ``answer_raw`` the
    assist entries, both parsed.  ``prompt`` and ``engine`` are the
    assistant view's expressions for the answer row.  Answers are reduced
    to the earliest entry per token before the join (NULL timestamps last,
    ties by insert id), so each feedback row matches at most one answer.
    """
    p = "payload"
    fb = (J.with_parsed(feedback_raw)
          .select(F.col("timestamp").alias("feedback_time"),
                  J.text(p, _e("feedback.feedbackType")).alias("feedback_type"),
                  J.text(p, "userIamPrincipal").alias("rater"),
                  J.text(p, _e("eventType")).alias("_type"),
                  J.text(p, _e("feedback.conversationInfo.assistToken")).alias("token"))
          .where((F.col("_type") == FEEDBACK) & F.col("token").isNotNull()))
    ts = F.col("timestamp")
    ans = (J.with_parsed(answer_raw)
           .select(J.text(p, "response.assistToken").alias("token"), ts, F.col("insert_id"),
                   J.text(p, "userIamPrincipal").alias("answer_user"), prompt.alias("prompt"),
                   engine.alias("engine_id"))
           .where(F.col("token").isNotNull())
           .groupBy("token")
           .agg(F.min_by(F.struct(ts.alias("answer_time"), "answer_user", "prompt", "engine_id"),
                         F.struct(ts.isNull(), ts, F.col("insert_id"))).alias("a")))
    return (fb.join(ans, "token", "inner")
            .select("feedback_time", "feedback_type", "rater", "a.answer_time", "a.answer_user", "a.prompt",
                    "a.engine_id"))
