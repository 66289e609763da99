"""Views and dashboard metrics as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.operators import metrics, routing, sources, tokens, views
from logloom.operators.routing import RouteRules
from logloom.plans.inputs import Inputs
from logloom.session import ensure_checkpoint_dir
from logloom.sources.routed import read_routed


def assistant_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every assistant entry flattened, repeated once per agent name of its engine."""
    return Inputs(spark, root).assistant_logs()


def assistant_logs_latest_name(spark: SparkSession, root: str) -> DataFrame:
    """The assistant view with only each engine's newest agent name: one row per entry."""
    return Inputs(spark, root).assistant_logs(mapping="latest")


def assistant_logs_strict_keys(spark: SparkSession, root: str) -> DataFrame:
    """The assistant view reading each path only in its listed key spellings."""
    return Inputs(spark, root).assistant_logs(strict=True)


def agent_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct engine and agent-name pairs from agent creation entries."""
    return views.agent_mappings(Inputs(spark, root).assistant_raw())


def latest_agent_names(spark: SparkSession, root: str) -> DataFrame:
    """The newest named agent of each engine."""
    return views.latest_agent_names(Inputs(spark, root).assistant_raw())


def notebook_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every notebook entry flattened."""
    return Inputs(spark, root).notebook_logs()


def routing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every activity log row accounted for as routed, dropped or quarantined."""
    i = Inputs(spark, root)
    return routing.routing_summary(i.tables.or_empty("activity_log"), i.rules)


def kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of assistant activity."""
    return metrics.kpis(Inputs(spark, root).assistant_logs())


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Assistant entries per day, the earliest 30 days with data."""
    return metrics.daily_volume(Inputs(spark, root).assistant_logs())


def daily_volume_last(spark: SparkSession, root: str) -> DataFrame:
    """Assistant entries per day, the latest 30 days with data."""
    return metrics.daily_volume(Inputs(spark, root).assistant_logs(), take="last")


def top_users(spark: SparkSession, root: str) -> DataFrame:
    """The five most active principals."""
    return metrics.top_users(Inputs(spark, root).assistant_logs())


def top_queries(spark: SparkSession, root: str) -> DataFrame:
    """The eight most frequent plain prompts."""
    return metrics.top_queries(Inputs(spark, root).assistant_logs())


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    """Five entries ranked by clock time of day, as the dashboard shows them."""
    return metrics.recent_activity(Inputs(spark, root).assistant_logs())


def recent_activity_by_time(spark: SparkSession, root: str) -> DataFrame:
    """The five newest entries by instant."""
    return metrics.recent_activity(Inputs(spark, root).assistant_logs(), order="time")


def user_display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Short display label of every principal."""
    return metrics.user_display_labels(Inputs(spark, root).assistant_logs())


def full_prompts(spark: SparkSession, root: str) -> DataFrame:
    """First-part prompt beside the whole multi-part prompt of each assist entry."""
    raw = Inputs(spark, root).method_raw("StreamAssist", "Assist")
    p = "payload"
    parts = J.array_at(p, "request.query.parts")
    return raw.select(
        "insert_id", "timestamp",
        J.text(p, "logMetadata.methodName").alias("methodName"),
        J.first_text(p, ["request.query.parts[0].text", "request.query"]).alias("first_part"),
        tokens.prompt_text(p).alias("full_prompt"),
        F.when(parts.isNotNull(), F.size(parts)).cast("int").alias("parts"),
    )


def trace_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One principal and prompt per trace from streaming assist entries."""
    return Inputs(spark, root).trace_prompts()


def span_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Model-call spans with parsed token counts."""
    return Inputs(spark, root).span_tokens()


def token_usage(spark: SparkSession, root: str) -> DataFrame:
    """Each model call's tokens with the user and prompt of its trace."""
    return Inputs(spark, root).token_usage()


def tokens_by_model(spark: SparkSession, root: str) -> DataFrame:
    """The five models with most tokens."""
    return metrics.tokens_by_model(Inputs(spark, root).token_usage())


def daily_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Total tokens per day."""
    return metrics.daily_tokens(Inputs(spark, root).token_usage())


def latest_token_usage(spark: SparkSession, root: str) -> DataFrame:
    """The five newest token rows."""
    return metrics.latest_token_usage(Inputs(spark, root).token_usage())


def assistant_logs_over_routed(spark: SparkSession, routed_path: str, legacy: DataFrame | None,
                               rules: RouteRules) -> DataFrame:
    """The assistant view over a routed table (batch or stream output) plus the legacy history.

    Only the assistant method folders are read; the routed rows already
    passed the routing test, so only their payloads are parsed.
    """
    rows = read_routed(spark, routed_path, "assistant", rules.methods("assistant")).select(*sources.RAW_COLUMNS[:-1])
    raw = J.with_parsed(rows)
    if legacy is not None:
        raw = raw.unionByName(sources.legacy_raw(legacy))
    return views.assistant_logs(raw)


def kpis_over_routed(spark: SparkSession, routed_path: str, legacy: DataFrame | None, rules: RouteRules) -> DataFrame:
    """Headline counts over everything written to a routed table so far, plus the legacy history."""
    return metrics.kpis(assistant_logs_over_routed(spark, routed_path, legacy, rules))


def archive_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed archive line flattened, all methods, no agent names."""
    return Inputs(spark, root).archive_logs()


VIEW_NAMES = ("assistant_logs", "notebook_logs", "archive_logs", "token_usage")


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Publish (or replace) the four views as temporary views for ad-hoc SQL.

    Each is registered as ``prefix + name``; for example, after
    ``register_views(spark, data)``,
    ``spark.sql("SELECT methodName, count(*) FROM archive_logs GROUP BY methodName")``
    counts archived entries per method.
    """
    i = Inputs(spark, root)
    frames = {"assistant_logs": i.assistant_logs(), "notebook_logs": i.notebook_logs(),
              "archive_logs": i.archive_logs(), "token_usage": i.token_usage()}
    for name in VIEW_NAMES:
        frames[name].createOrReplaceTempView(prefix + name)
    return [prefix + n for n in VIEW_NAMES]


# The assistant-view columns that the five log metrics read.
METRIC_COLUMNS = ["userIamPrincipal", "session_id", "engine_id", "userQuery", "methodName", "timestamp"]


def refresh(spark: SparkSession, root: str, with_tokens: bool = True) -> dict[str, DataFrame]:
    """The seven dashboard result sets of one refresh, from one snapshot of the data.

    Five of them read the assistant view.  Its narrow projection (six
    columns) is computed once and written with a reliable checkpoint to the
    shared checkpoint folder, so the payloads are parsed once per refresh,
    all five metrics see the same rows, and a lost executor does not
    recompute the view.  With ``with_tokens=False`` the token results are
    empty frames.
    """
    ensure_checkpoint_dir(spark)
    i = Inputs(spark, root)
    logs = i.assistant_logs().select(*METRIC_COLUMNS).checkpoint()
    return metrics.metrics_bundle(logs, i.token_usage() if with_tokens else None)
