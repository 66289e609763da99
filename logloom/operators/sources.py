"""Assemble the raw inputs of the views from the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logloom.functions import json as J
from logloom.operators.routing import ASSISTANT, NOTEBOOK, RouteRules, routed

RAW_COLUMNS = ["insert_id", "timestamp", "log_name", "trace", "json_payload", "payload"]


def text_hint(methods: list[str]) -> F.Column:
    """Cheap text test that every payload naming one of ``methods`` passes.

    It lets most rows skip the JSON parse.  Payloads with ``\\u`` escapes
    are always let through, so an escaped method name is never missed.
    """
    hint = F.instr("json_payload", "\\u") > 0
    for m in methods:
        hint = hint | (F.instr("json_payload", m) > 0)
    return hint


def where_may_name(df: DataFrame, methods: list[str]) -> DataFrame:
    """Rows whose payload may name one of ``methods``, by ``text_hint`` when the payload is text."""
    if not isinstance(df.schema["json_payload"].dataType, StringType):
        return df
    return df.where(text_hint(methods))


def legacy_raw(legacy: DataFrame) -> DataFrame:
    """The legacy search history with its parsed payload; every row kept."""
    return J.with_parsed(legacy).select(*RAW_COLUMNS)


def assistant_raw(logs: DataFrame, rules: RouteRules, legacy: DataFrame | None = None) -> DataFrame:
    """Routed assistant entries plus the legacy search history; repeats kept."""
    df = routed(logs, rules, ASSISTANT).select(*RAW_COLUMNS)
    if legacy is not None:
        df = df.unionByName(legacy_raw(legacy))
    return df


def notebook_raw(logs: DataFrame, rules: RouteRules) -> DataFrame:
    """Routed notebook entries; repeats kept."""
    return routed(logs, rules, NOTEBOOK).select(*RAW_COLUMNS)


def method_raw(logs: DataFrame, rules: RouteRules, methods: list[str]) -> DataFrame:
    """Routed entries of some methods, with every log column and the parsed payload."""
    return routed(where_may_name(logs, methods), rules, methods=methods)
