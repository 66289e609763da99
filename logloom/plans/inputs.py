"""The shared inputs of the named queries, built from one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import events, sources, tokens, views
from logloom.operators.routing import RouteRules
from logloom.session import use_utc
from logloom.sources.archive import archive_entries
from logloom.sources.tables import Tables

ASSIST_METHODS = ["StreamAssist", "Assist"]


class Inputs:
    """Tables of a data folder and the frames most queries start from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root
        self.tables = Tables(spark, root)

    @cached_property
    def rules(self) -> RouteRules:
        return RouteRules.from_table(self.tables.route_rule)

    def assistant_raw(self, legacy: bool = True) -> DataFrame:
        return sources.assistant_raw(self.tables.or_empty("activity_log"), self.rules,
                                     self.tables.or_empty("legacy_search_log") if legacy else None)

    def notebook_raw(self) -> DataFrame:
        return sources.notebook_raw(self.tables.or_empty("activity_log"), self.rules)

    def method_raw(self, *methods: str) -> DataFrame:
        return sources.method_raw(self.tables.or_empty("activity_log"), self.rules, list(methods))

    def assistant_logs(self, mapping: str = "all", strict: bool = False) -> DataFrame:
        return views.assistant_logs(self.assistant_raw(), mapping=mapping, strict=strict)

    def assistant_entries(self) -> DataFrame:
        """The assistant view without agent names: one row per entry."""
        return views.flatten_assistant(self.assistant_raw())

    def notebook_logs(self) -> DataFrame:
        return views.notebook_logs(self.notebook_raw())

    def span_tokens(self) -> DataFrame:
        return tokens.span_tokens(self.tables.or_empty("trace_span"))

    def trace_prompts(self) -> DataFrame:
        return tokens.trace_prompts(self.method_raw("StreamAssist"))

    def token_usage(self) -> DataFrame:
        return tokens.token_usage(self.span_tokens(), self.trace_prompts())

    def user_events(self) -> DataFrame:
        return events.user_events(self.method_raw("WriteUserEvent"))

    def archive_entries(self) -> DataFrame:
        return archive_entries(self.tables.or_empty("archive_line"))

    def archive_logs(self) -> DataFrame:
        return views.archive_logs(self.archive_entries())
