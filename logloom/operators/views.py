"""The uniform views over assistant, notebook and archived activity.

Each view is a function from raw entries (``timestamp`` and ``json_payload``,
optionally an already parsed ``payload`` variant) to one flat row per entry.
Payload lookups accept camelCase and all-lower-case keys; the ``strict``
assistant view reads only the spellings listed for each column, which leaves
gaps for lower-case payloads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.operators.sources import where_may_name
from logloom.session import ensure_checkpoint_dir

ASSISTANT_COLUMNS = [
    "request", "response", "serviceLabel", "methodName", "userIamPrincipal", "userQuery",
    "serviceTextReply", "serviceAttributionToken", "serviceName", "session_id", "answer_id",
    "engine_id", "timestamp", "agent_display_name",
]
NOTEBOOK_COLUMNS = [
    "request", "response", "serviceLabel", "methodName", "userIamPrincipal", "userQuery",
    "serviceTextReply", "serviceAttributionToken", "serviceName", "timestamp",
]
ARCHIVE_COLUMNS = ASSISTANT_COLUMNS[:-1]

_AGENT_METHOD = "CreateAgent"


def _p() -> str:
    return "payload"


def _common(p: J.Var, text: Callable[[str], Column] | None = None) -> list[Column]:
    text = text or (lambda path: J.text(p, path))
    return [
        J.json_text(p, "request").alias("request"),
        J.json_text(p, "response").alias("response"),
        text("logMetadata.serviceLabel").alias("serviceLabel"),
        text("logMetadata.methodName").alias("methodName"),
        text("userIamPrincipal").alias("userIamPrincipal"),
    ]


QUERY_PATHS = ["request.query.parts[0].text", "request.query", "request.userEvent.eventType"]
ENGINE_PATHS = ["request.name", "request.parent", "logMetadata.name", "response.name"]


def assistant_query(p: J.Var) -> Column:
    """The assistant view's prompt: first part's text, else the query, else the event type."""
    return J.first_text(p, QUERY_PATHS)


def assistant_engine(p: J.Var) -> Column:
    """The assistant view's engine id, from the first candidate path that names one."""
    return J.first_resource_id(p, ENGINE_PATHS, "engines")


def flatten_assistant(raw: DataFrame, strict: bool = False, extra: list[Column] | None = None) -> DataFrame:
    """Assistant columns of each entry, before the agent-name join.

    ``extra`` adds further expressions over ``payload`` after ``timestamp``.
    """
    return J.with_parsed(raw).select(*assistant_columns(strict), F.col("timestamp"), *(extra or []))


def assistant_columns(strict: bool = False) -> list[Column]:
    """The assistant view's columns but for the time and the agent name, from ``payload``."""
    p = _p()
    if not strict:
        cols = _common(p) + [
            assistant_query(p).alias("userQuery"),
            J.text(p, "serviceTextReply").alias("serviceTextReply"),
            J.first_text(p, ["response.assistToken", "response.attributionToken"]).alias("serviceAttributionToken"),
            J.text(p, "logMetadata.serviceName").alias("serviceName"),
            J.first_resource_id(p, ["response.answer.name", "request.userEvent.feedback.conversationInfo.session"], "sessions").alias("session_id"),
            J.first_resource_id(p, ["response.answer.name"], "assistAnswers").alias("answer_id"),
            assistant_engine(p).alias("engine_id"),
        ]
    else:
        def both(camel: str) -> Column:
            return J.first_text(p, [camel.lower(), camel], exact=True)
        cols = [
            J.json_text(p, "request").alias("request"),
            J.json_text(p, "response").alias("response"),
            both("logMetadata.serviceLabel").alias("serviceLabel"),
            both("logMetadata.methodName").alias("methodName"),
            both("userIamPrincipal").alias("userIamPrincipal"),
            J.first_text(p, ["request.query.parts[0].text", "request.query", "request.userEvent.eventType"], exact=True).alias("userQuery"),
            both("serviceTextReply").alias("serviceTextReply"),
            J.first_text(p, ["response.assisttoken", "response.attributiontoken", "response.assistToken"], exact=True).alias("serviceAttributionToken"),
            both("logMetadata.serviceName").alias("serviceName"),
            J.first_resource_id(p, ["response.answer.name", "request.userEvent.feedback.conversationInfo.session"], "sessions", exact=True).alias("session_id"),
            J.first_resource_id(p, ["response.answer.name"], "assistAnswers", exact=True).alias("answer_id"),
            J.first_resource_id(p, ["request.name", "request.parent", "logMetadata.name", "response.name"], "engines", exact=True).alias("engine_id"),
        ]
    return cols


def _agent_candidates(raw: DataFrame) -> DataFrame:
    # Rows that cannot name the method skip the JSON parse.
    return J.with_parsed(where_may_name(raw, [_AGENT_METHOD]))


def agent_entries(raw: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Agent creation entries with their engine, display name and timestamp (and ``keep`` columns)."""
    p = _p()
    df = _agent_candidates(raw)
    if not strict:
        method = J.text(p, "logMetadata.methodName")
        engine = J.first_resource_id(p, ["request.name", "response.name", "request.parent"], "engines")
        name = J.first_text(p, ["request.agent.displayName", "response.displayName"])
    else:
        method = J.first_text(p, ["logmetadata.methodname", "logMetadata.methodName"], exact=True)
        engine = J.first_resource_id(p, ["request.name", "response.name", "request.parent"], "engines", exact=True)
        name = J.first_text(p, ["request.agent.displayname", "request.agent.displayName",
                                "response.displayname", "response.displayName"], exact=True)
    return (df.where(method == _AGENT_METHOD)
            .select(engine.alias("engine_id"), name.alias("agent_display_name"), F.col("timestamp"), *(keep or [])))


def agent_mappings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct (engine_id, agent_display_name) pairs; NULL names and engines are kept."""
    return agent_entries(raw, strict).select("engine_id", "agent_display_name").distinct()


def latest_agent_names(raw: DataFrame) -> DataFrame:
    """Per engine, the name of its newest named creation entry; ties by greatest name.

    ``max_by`` over a struct keeps this a partial aggregation; NULL timestamps
    order before any instant, so they count as oldest.
    """
    e = agent_entries(raw).where(F.col("engine_id").isNotNull() & F.col("agent_display_name").isNotNull())
    return (e.groupBy("engine_id")
            .agg(F.max_by("agent_display_name", F.struct("timestamp", "agent_display_name")).alias("agent_display_name")))


# The name table is broadcast only when it has at most this many rows (about 10 MB).
MAX_BROADCAST_NAMES = 100_000


def with_agent_names(flat: DataFrame, names: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_NAMES) -> DataFrame:
    """Left join of entries to agent names on ``engine_id``.

    Each matching name gives one row, so an engine with n names repeats its
    entries n times; a NULL name, or no match, gives the engine id.  NULL ids
    never match.

    The name table has one row per (engine, name) pair, which tracks the
    number of agents, not the volume of activity.  Each call computes it
    afresh, so that newly arrived names count, writes it as a checkpoint and
    counts it; within ``max_broadcast_rows`` it is broadcast, so the
    entries are joined where they are read and never shuffled.  Beyond the
    bound the join stays a sort-merge join on the engine id, where adaptive
    execution splits the partition of a hot engine.
    """
    ensure_checkpoint_dir(names.sparkSession)
    m = names.select(F.col("engine_id").alias("_m_engine"), F.col("agent_display_name").alias("_m_name")).checkpoint()
    if m.count() <= max_broadcast_rows:
        m = F.broadcast(m)
    out = flat.join(m, flat.engine_id == m._m_engine, "left")
    return out.select(*[c for c in flat.columns if c != "agent_display_name"],
                      F.coalesce(F.col("_m_name"), F.col("engine_id")).alias("agent_display_name"))


def assistant_logs(raw: DataFrame, mapping: str = "all", strict: bool = False) -> DataFrame:
    """The assistant view: flat columns plus the engine's agent name.

    ``mapping="all"`` joins every distinct name of an engine (entries repeat
    once per name); ``mapping="latest"`` joins only the newest name, which
    keeps one row per entry.
    """
    flat = flatten_assistant(raw, strict)
    if mapping == "all":
        names = agent_mappings(raw, strict)
    elif mapping == "latest":
        names = latest_agent_names(raw)
    else:
        raise ValueError(f"mapping must be 'all' or 'latest', not {mapping!r}")
    return with_agent_names(flat, names).select(*ASSISTANT_COLUMNS)


def notebook_logs(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The notebook view; the attribution token column is always NULL."""
    return J.with_parsed(raw).select(*notebook_columns(strict), F.col("timestamp"))


def notebook_columns(strict: bool = False) -> list[Column]:
    """The notebook view's columns but for the time, from ``payload``; ``strict`` reads lower-case keys only."""
    p = _p()

    def text(path: str) -> Column:
        return J.first_text(p, [path.lower()], exact=True) if strict else J.text(p, path)

    return [
        *_common(p, text),
        text("request.userQuery").alias("userQuery"),
        text("serviceTextReply").alias("serviceTextReply"),
        F.lit(None).cast("string").alias("serviceAttributionToken"),
        text("logMetadata.serviceName").alias("serviceName"),
    ]


def archive_logs(entries: DataFrame, strict: bool = False) -> DataFrame:
    """The archive view over every method, with no agent-name join."""
    return J.with_parsed(entries).select(*archive_columns(strict), F.col("timestamp"))


def archive_columns(strict: bool = False) -> list[Column]:
    """The archive view's columns but for the time, from ``payload``; ``strict`` reads camelCase keys only."""
    p = _p()

    def text(*paths: str) -> Column:
        return J.first_text(p, paths, exact=strict)

    return [
        *_common(p, text),
        text("request.query.parts[0].text", "request.query").alias("userQuery"),
        text("serviceTextReply").alias("serviceTextReply"),
        text("response.assistToken", "response.attributionToken").alias("serviceAttributionToken"),
        text("logMetadata.serviceName").alias("serviceName"),
        J.first_resource_id(p, ["response.answer.name"], "sessions", exact=strict).alias("session_id"),
        J.first_resource_id(p, ["response.answer.name"], "assistAnswers", exact=strict).alias("answer_id"),
        J.first_resource_id(p, ["request.name", "request.servingConfig"], "engines", exact=strict).alias("engine_id"),
    ]


def spelling_gaps(view: str, raw: DataFrame, columns: Callable[[bool], list[Column]], names: list[str]) -> DataFrame:
    """How many values each column of a view loses or changes when keys are read strictly.

    Both readings are made of the same parsed payload, in one pass; they come
    out of an array so that each is made once, not anew for every count.  One
    row per name: rows of the view, non-NULL values of either reading, and rows
    where they differ.
    """
    readings = [F.struct(*columns(strict)).alias(name) for name, strict in (("loose", False), ("strict", True))]
    both = J.with_parsed(raw).select(F.inline(F.array(F.struct(*readings))))
    counts = [F.struct(F.lit(name).alias("column"), F.count(F.lit(1)).alias("entries"),
                       F.count(f"loose.{name}").alias("loose_values"), F.count(f"strict.{name}").alias("strict_values"),
                       F.count_if(~F.col(f"loose.{name}").eqNullSafe(F.col(f"strict.{name}"))).alias("differing")) for name in names]
    return both.agg(F.array(*counts).alias("c")).select(F.lit(view).alias("view"), F.inline("c"))
