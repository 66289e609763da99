"""The token view: model-call spans attributed to the user and prompt of their trace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import total_tokens
from logloom.functions import json as J

CONVERSATION = "gen_ai.conversation.id"
MODEL = "gen_ai.request.model"
INPUT_TOKENS = "gen_ai.usage.input_tokens"
OUTPUT_TOKENS = "gen_ai.usage.output_tokens"

# Spans whose name matches this LIKE pattern are model calls ('_' is a wildcard too).
GENERATION_PATTERN = "generate_content%"

SPAN_TOKEN_COLUMNS = ["trace_id", "start_time", "conversation_id", "model", "input_tokens", "output_tokens"]


def _attr(a, key: str):
    return F.variant_get(a, J.key_path(key), "variant")


def span_tokens(spans: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Model-call spans with conversation, model and parsed token counts.

    A span qualifies when its name matches the generation pattern and its
    attributes have the input-token key, even with a JSON null value.  Token
    counts are integers or digit strings; anything else is NULL.  ``keep``
    names further span columns to carry along.
    """
    df = (J.with_parsed(spans.where(F.col("name").like(GENERATION_PATTERN)), "attributes", "_a")
          .where(_attr(F.col("_a"), INPUT_TOKENS).isNotNull()))
    a = F.col("_a")
    return df.select(
        "trace_id", *(keep or []), "start_time",
        J.scalar_text(_attr(a, CONVERSATION)).alias("conversation_id"),
        J.scalar_text(_attr(a, MODEL)).alias("model"),
        J.integer_value(_attr(a, INPUT_TOKENS)).alias("input_tokens"),
        J.integer_value(_attr(a, OUTPUT_TOKENS)).alias("output_tokens"),
    )


def prompt_text(p):
    """The whole prompt: ``request.query.text``, else every part's text joined by newlines."""
    return F.coalesce(J.text(p, "request.query.text"), J.joined_part_texts(p))


def trace_prompts(raw: DataFrame) -> DataFrame:
    """One principal and one prompt per trace from entries that have a principal.

    Each column takes its earliest non-NULL value by (timestamp, value), NULL
    timestamps last, so repeated entries do not change the result.  ``min_by``
    over a struct key keeps this a partial aggregation.
    """
    p = "payload"
    df = raw.select(
        J.last_component(F.col("trace")).alias("trace_id"),
        F.col("timestamp"),
        J.text(p, "userIamPrincipal").alias("_user"),
        prompt_text(p).alias("_prompt"),
    ).where(F.col("_user").isNotNull() & F.col("trace_id").isNotNull())
    ts = F.col("timestamp")
    return df.groupBy("trace_id").agg(
        F.min_by("_user", F.struct(ts.isNull(), ts, F.col("_user"))).alias("user_principal"),
        F.min_by("_prompt", F.struct(F.col("_prompt").isNull(), ts.isNull(), ts, F.col("_prompt"))).alias("query_text"),
    )


def token_usage(tokens: DataFrame, prompts: DataFrame) -> DataFrame:
    """Every model call with the user and prompt of its trace, when there is one.

    A left join on ``trace_id``, many spans to one trace; unmatched spans keep
    their tokens.  Both sides grow with the data, so this is a shuffle join
    (adaptive execution may still broadcast a small runtime side).
    """
    pr = prompts.select(F.col("trace_id").alias("_tid"), "user_principal", "query_text")
    return (tokens.join(pr, tokens.trace_id == pr._tid, "left")
            .select("start_time", "user_principal", "query_text", "conversation_id", "model",
                    "input_tokens", "output_tokens"))



def tokens_by_user(usage: DataFrame) -> DataFrame:
    """Calls and token sums per (user_principal, model); NULL is a value of either."""
    i, o = F.col("input_tokens"), F.col("output_tokens")
    return (usage.groupBy("user_principal", "model")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum(i).alias("input_tokens"),
                 F.sum(o).alias("output_tokens"), F.sum(total_tokens(i, o)).alias("total_tokens")))


def tokens_by_model_day(usage: DataFrame) -> DataFrame:
    """Calls and token sums per UTC day and model; NULL model is its own group."""
    i, o = F.col("input_tokens"), F.col("output_tokens")
    return (usage.where(F.col("start_time").isNotNull())
            .groupBy(F.date_format("start_time", "yyyy-MM-dd").alias("date"), "model")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum(i).alias("input_tokens"),
                 F.sum(o).alias("output_tokens"), F.sum(total_tokens(i, o)).alias("total_tokens")))


def top_users_by_tokens(usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` attributed principals with the most total tokens."""
    i, o = F.col("input_tokens"), F.col("output_tokens")
    agg = (usage.where(F.col("user_principal").isNotNull())
           .groupBy("user_principal")
           .agg(F.count(F.lit(1)).alias("calls"),
                F.coalesce(F.sum(i), F.lit(0)).cast("bigint").alias("input_tokens"),
                F.coalesce(F.sum(total_tokens(i, o)), F.lit(0)).cast("bigint").alias("total_tokens")))
    return agg.orderBy(F.col("total_tokens").desc(), F.col("user_principal").asc()).limit(k)


def conversation_tokens(tokens: DataFrame) -> DataFrame:
    """Calls, traces, token sums, time span and models per conversation."""
    return (tokens.where(F.col("conversation_id").isNotNull())
            .groupBy("conversation_id")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_distinct("trace_id").alias("traces"),
                 F.sum("input_tokens").alias("input_tokens"),
                 F.sum("output_tokens").alias("output_tokens"),
                 F.min("start_time").alias("first_call"),
                 F.max("start_time").alias("last_call"),
                 F.array_sort(F.collect_set("model")).alias("models")))


def span_attribution_coverage(usage: DataFrame) -> DataFrame:
    """Per UTC day: model calls, how many are attributed, and how many lack counts or a model."""
    def n(cond):
        return F.count(F.when(cond, F.lit(1)))
    model = F.col("model")
    return (usage.where(F.col("start_time").isNotNull())
            .groupBy(F.date_format("start_time", "yyyy-MM-dd").alias("date"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 n(F.col("user_principal").isNotNull()).alias("attributed"),
                 n(F.col("query_text").isNotNull()).alias("with_prompt"),
                 n(F.col("input_tokens").isNull()).alias("no_input"),
                 n(F.col("output_tokens").isNull()).alias("no_output"),
                 n(model.isNull() | (model == "")).alias("no_model")))


def token_quantiles_by_model(tokens: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of input + output tokens per call, per model.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so a hot model never gathers its values in one
    task.  Its rank error is at most ``1 / accuracy`` of the group size, and
    groups smaller than ``accuracy`` are answered exactly.
    """
    v = (F.col("input_tokens") + F.col("output_tokens"))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (tokens.where(F.col("input_tokens").isNotNull() & F.col("output_tokens").isNotNull())
            .groupBy("model")
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("model", "calls", *[F.col("_q")[i].cast("bigint").alias(n)
                                        for i, n in enumerate(["p50", "p90", "p99"])]))
