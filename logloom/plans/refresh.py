"""One refresh of the dashboard from stored tables, on installations that may lack some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.operators import metrics, tokens, views
from logloom.operators.routing import ASSISTANT, RouteRules
from logloom.operators.sources import RAW_COLUMNS, legacy_raw
from logloom.plans.dashboard import METRIC_COLUMNS
from logloom.plans.inputs import Inputs
from logloom.plans.jobs import route
from logloom.session import ensure_checkpoint_dir, run_folder, use_utc
from logloom.sources.routed import read_routed, try_read_parquet
from logloom.sources.tables import LEGACY_SEARCH_LOG, TRACE_SPAN, table_path


def stored_assistant_logs(spark: SparkSession, routed: str, legacy: str, rules: RouteRules) -> DataFrame:
    """The assistant view over the routed table and the legacy history at these paths; either may be missing.

    Only the folders of assistant methods are read, and agent names only from
    those of agent creations.
    """
    def stored(methods: list[str]) -> DataFrame:
        return J.with_parsed(read_routed(spark, routed, ASSISTANT, methods).select(*RAW_COLUMNS[:-1]))

    entries, named = stored(rules.methods(ASSISTANT)), stored(["CreateAgent"])
    history = try_read_parquet(spark, legacy, LEGACY_SEARCH_LOG)
    if history is not None:
        entries = entries.unionByName(legacy_raw(history))
    return views.with_agent_names(views.flatten_assistant(entries), views.agent_mappings(named))


def stored_token_usage(spark: SparkSession, routed: str, spans: str) -> DataFrame | None:
    """The token view over stored spans and the stored streaming prompts; None if there is no span table."""
    found = try_read_parquet(spark, spans, TRACE_SPAN)
    if found is None:
        return None
    prompts = J.with_parsed(read_routed(spark, routed, ASSISTANT, ["StreamAssist"]))
    return tokens.token_usage(tokens.span_tokens(found), tokens.trace_prompts(prompts))


def refresh_stored(spark: SparkSession, routed: str, legacy: str, spans: str, rules: RouteRules) -> dict[str, DataFrame]:
    """The seven result sets of the dashboard, each in the order in which it is shown.

    The columns that five of them need are computed once and written as a
    checkpoint, so all see the same rows.  Missing tables count as empty.
    """
    ensure_checkpoint_dir(use_utc(spark))
    logs = stored_assistant_logs(spark, routed, legacy, rules).select(*METRIC_COLUMNS).checkpoint()
    results = metrics.metrics_bundle(logs, stored_token_usage(spark, routed, spans))
    results["tokens_by_model"] = results["tokens_by_model"].drop("total_tokens")
    return results


def as_fields(name: str, rows: DataFrame) -> DataFrame:
    """A small ordered result set as one row per row and column: result, position, field and value as text."""
    place = F.row_number().over(Window.orderBy("_order"))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in rows.columns])
    return (rows.withColumn("_order", F.monotonically_increasing_id())
            .select(F.lit(name).alias("result"), place.alias("position"), fields.alias("fields"))
            .select("result", "position", F.inline("fields")))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Route the activity log into stored tables, then refresh the dashboard from these."""
    i = Inputs(spark, root)
    routed = run_folder(spark, "routed")
    route(i.tables.or_empty("activity_log"), i.rules, routed)
    results = refresh_stored(spark, routed, table_path(root, "legacy_search_log"), table_path(root, "trace_span"), i.rules)
    first, *others = [as_fields(name, rows) for name, rows in results.items()]
    for other in others:
        first = first.unionByName(other)
    return first
