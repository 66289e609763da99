"""Reports beyond the dashboard: user events, activity, tokens, traces and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.operators import access, activity, approx, events, model_load, quality, routing, spans, tokens, views
from logloom.plans.inputs import ASSIST_METHODS, Inputs

# User interface events.


def user_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed columns of every user interface event."""
    return Inputs(spark, root).user_events()


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and users per event type and feedback type."""
    return events.event_type_counts(Inputs(spark, root).user_events())


def page_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits per product page type."""
    return events.page_visits(Inputs(spark, root).user_events())


def agent_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits per agent page with the agent's latest name."""
    i = Inputs(spark, root)
    return events.agent_visits(i.user_events(), i.method_raw("CreateAgent", "UpdateAgent"))


def feedback_by_engine(spark: SparkSession, root: str) -> DataFrame:
    """Likes and dislikes per engine."""
    return events.feedback_by_engine(Inputs(spark, root).user_events())


def feedback_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Likes, dislikes and comments per model version."""
    return events.feedback_by_model_version(Inputs(spark, root).user_events())


def feedback_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of each feedback reason by feedback type."""
    return events.feedback_reasons(Inputs(spark, root).user_events())


def dislike_comments(spark: SparkSession, root: str) -> DataFrame:
    """Every commented dislike, for review."""
    return events.dislike_comments(Inputs(spark, root).user_events())


def search_event_queries(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent search texts."""
    return events.search_event_queries(Inputs(spark, root).user_events())


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most returned documents."""
    return events.search_documents(Inputs(spark, root).user_events())


def rated_answers(spark: SparkSession, root: str) -> DataFrame:
    """Likes and dislikes joined to the answers they rate."""
    i = Inputs(spark, root)
    p = "payload"
    return events.rated_answers(i.method_raw("WriteUserEvent"), i.method_raw(*ASSIST_METHODS),
                                views.assistant_query(p), views.assistant_engine(p))


# Activity.


def daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per day."""
    return activity.daily_sessions(Inputs(spark, root).assistant_logs())


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct principals per day and product."""
    i = Inputs(spark, root)
    return activity.daily_active_users(i.assistant_entries(), i.notebook_logs())


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct principals per day over both products."""
    i = Inputs(spark, root)
    return activity.approx_daily_active_users(i.assistant_entries(), i.notebook_logs())


def notebook_method_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Notebook entries per method per day."""
    return activity.notebook_method_daily_counts(Inputs(spark, root).notebook_logs())


def notebook_top_users(spark: SparkSession, root: str) -> DataFrame:
    """The five most active notebook principals."""
    return activity.notebook_top_users(Inputs(spark, root).notebook_logs())


def method_counts(spark: SparkSession, root: str) -> DataFrame:
    """Archived entries per method."""
    return activity.method_counts(Inputs(spark, root).archive_logs())


def method_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Archived entries per method per day."""
    return activity.method_daily_counts(Inputs(spark, root).archive_logs())


def engine_usage(spark: SparkSession, root: str) -> DataFrame:
    """Entries, users, sessions and answers per engine."""
    return activity.engine_usage(Inputs(spark, root).assistant_logs(mapping="latest"))


def approx_engine_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users and sessions per engine."""
    return activity.approx_engine_reach(Inputs(spark, root).assistant_entries())


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per assistant session."""
    return activity.session_summary(Inputs(spark, root).assistant_entries())


def daily_new_users(spark: SparkSession, root: str) -> DataFrame:
    """Principals first seen per day, with the running total."""
    return activity.daily_new_users(Inputs(spark, root).assistant_entries())


def top_queries_per_engine(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent plain prompts per engine."""
    return activity.top_queries_per_engine(Inputs(spark, root).assistant_entries())


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per principal activity across both products."""
    i = Inputs(spark, root)
    return activity.user_activity_profile(i.assistant_entries(), i.notebook_logs())


def search_usage_by_engine(spark: SparkSession, root: str) -> DataFrame:
    """Search and answer-query calls per engine per day."""
    i = Inputs(spark, root)
    p = "payload"
    serving = J.resource_id(J.text(p, "request.servingConfig"), "engines").alias("serving_engine")
    flat = views.flatten_assistant(i.assistant_raw(), extra=[serving])
    return activity.search_usage_by_engine(flat)


def failed_answers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Assist calls and failed answers per day."""
    return activity.failed_answers_by_day(Inputs(spark, root).method_raw(*ASSIST_METHODS))


def approx_top_queries(spark: SparkSession, root: str) -> DataFrame:
    """Estimated eight most frequent plain prompts."""
    return approx.approx_top_queries(Inputs(spark, root).assistant_logs())


# Tokens and traces.


def tokens_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Token totals per user and model."""
    return tokens.tokens_by_user(Inputs(spark, root).token_usage())


def tokens_by_model_day(spark: SparkSession, root: str) -> DataFrame:
    """Token totals per day and model."""
    return tokens.tokens_by_model_day(Inputs(spark, root).token_usage())


def top_users_by_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The ten principals with the most tokens."""
    return tokens.top_users_by_tokens(Inputs(spark, root).token_usage())


def conversation_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token totals and calls per conversation."""
    return tokens.conversation_tokens(Inputs(spark, root).span_tokens())


def span_attribution_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Attributed and incomplete model calls per day."""
    return tokens.span_attribution_coverage(Inputs(spark, root).token_usage())


def token_quantiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Approximate token quantiles per model call, per model."""
    return tokens.token_quantiles_by_model(Inputs(spark, root).span_tokens())


def trace_root_spans(spark: SparkSession, root: str) -> DataFrame:
    """Root span and depth of every span."""
    return spans.trace_root_spans(Inputs(spark, root).tables.or_empty("trace_span"))


def root_span_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Model-call tokens rolled up to each trace's root span."""
    return spans.root_span_tokens(Inputs(spark, root).tables.or_empty("trace_span"))


def model_call_latency(spark: SparkSession, root: str) -> DataFrame:
    """Calls, errors and latency quantiles of model calls per model."""
    return spans.model_call_latency(Inputs(spark, root).tables.or_empty("trace_span"))


def peak_model_load(spark: SparkSession, root: str) -> DataFrame:
    """Simultaneous calls and tokens per minute at their peak, per model and day."""
    return model_load.peak_model_load(Inputs(spark, root).tables.or_empty("trace_span"))


def cacheable_prompt_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens spent on prompts that had been asked within the last 24 hours, per day and model."""
    i = Inputs(spark, root)
    return model_load.cacheable_prompt_tokens(i.tables.or_empty("trace_span"), i.trace_prompts())


# Data quality.


def activity_log_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of bad payloads, missing times, repeats and late arrivals."""
    return quality.activity_log_quality(Inputs(spark, root).tables.or_empty("activity_log"))


def ingest_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lag per event day."""
    return quality.ingest_lag_by_day(Inputs(spark, root).tables.or_empty("activity_log"))


def hourly_archive_volume(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines, malformed and repeated lines per archive hour."""
    return quality.hourly_archive_volume(Inputs(spark, root).tables.or_empty("archive_line"))


def archive_vs_stream_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Entries per day and method found in only one of archive and log."""
    i = Inputs(spark, root)
    p = "payload"
    archived = i.archive_entries().select("insert_id", "timestamp", J.text(p, "logMetadata.methodName").alias("methodName"))
    return quality.reconcile_archive(archived.where(F.col("insert_id").isNotNull()),
                                     quality.logged_entries(i.tables.or_empty("activity_log"), i.rules.log_names()))


def archive_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The log rows that the archive job sets aside, as they came, with their hour of arrival."""
    i = Inputs(spark, root)
    return (routing.quarantined(i.tables.or_empty("activity_log"), i.rules)
            .select(F.date_trunc("hour", "receive_timestamp").alias("hour"), "insert_id", "timestamp", "receive_timestamp", "json_payload"))


def request_time_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Where assist requests spend their time, by span name."""
    return spans.request_time_breakdown(Inputs(spark, root).tables.or_empty("trace_span"))


def engine_access_history(spark: SparkSession, root: str) -> DataFrame:
    """Who had access to which engine, in which role and when."""
    return access.access_history(access.policy_changes(Inputs(spark, root).method_raw("SetIamPolicy")))


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each week's new users of either product come back in later weeks."""
    i = Inputs(spark, root)
    columns = ["userIamPrincipal", "timestamp"]
    return activity.weekly_retention(i.assistant_entries().select(*columns).unionByName(i.notebook_logs().select(*columns)))


def view_spelling_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Values per view column that are lost or changed when keys are read in one spelling only."""
    i = Inputs(spark, root)
    left_out = ("request", "response", "timestamp", "agent_display_name")
    views_read = [("assistant_logs", i.assistant_raw(), views.assistant_columns, views.ASSISTANT_COLUMNS),
                  ("notebook_logs", i.notebook_raw(), views.notebook_columns, views.NOTEBOOK_COLUMNS),
                  ("archive_logs", i.archive_entries(), views.archive_columns, views.ARCHIVE_COLUMNS)]
    first, *others = [views.spelling_gaps(name, raw, columns, [c for c in names if c not in left_out])
                      for name, raw, columns, names in views_read]
    return first.unionByName(others[0]).unionByName(others[1])
