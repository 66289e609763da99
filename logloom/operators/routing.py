"""Routing of raw log entries to per-product, per-method tables.

An entry is routed when its log name equals a rule's log name and the
``logMetadata.methodName`` of its payload (either key spelling, compared
exactly) equals that rule's method.  Entries whose payload is NULL or not a
JSON object are quarantined; everything else is dropped.  The same column
expressions serve batch and streaming inputs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logloom.functions import json as J

ROUTED = "routed"
DROPPED = "dropped"
QUARANTINED = "quarantined"

ASSISTANT = "assistant"
NOTEBOOK = "notebook"

_SEP = "\u0000"


@dataclass(frozen=True)
class RouteRules:
    """Routing rules as (log_name, method, product) triples.

    The rules are configuration, so they are read to the driver once and become
    a map literal: routing is one lookup per row, with no join.
    """

    rules: tuple[tuple[str, str, str], ...]

    @classmethod
    def from_table(cls, rules: DataFrame) -> "RouteRules":
        return cls.of([tuple(r) for r in rules.select("log_name", "method", "product").collect()])

    @classmethod
    def of(cls, rules: list[tuple[str, str, str]]) -> "RouteRules":
        return cls(tuple(sorted(set(rules))))

    def log_names(self, product: str | None = None) -> list[str]:
        return sorted({ln for ln, _, p in self.rules if product is None or p == product})

    def methods(self, product: str | None = None) -> list[str]:
        return sorted({m for _, m, p in self.rules if product is None or p == product})

    def product_of(self, log_name: Column, method: Column) -> Column:
        """Product of the matching rule, NULL when none matches."""
        products = {ln + _SEP + m: p for ln, m, p in self.rules}
        known = F.from_json(F.lit(json.dumps(products)), "map<string,string>")  # folded into a literal by Catalyst
        return F.try_element_at(known, F.concat(log_name, F.lit(_SEP), method))


def method_of(payload: J.Var) -> Column:
    """``logMetadata.methodName`` in either key spelling, scalars only."""
    return J.text(payload, "logMetadata.methodName")


def is_object(text: Column, payload: Column) -> Column:
    """The payload text is valid JSON whose top-level value is an object."""
    return payload.isNotNull() & text.rlike(r"^\s*\{")


def payload_is_object(df: DataFrame, text_col: str = "json_payload", payload_col: str = "payload") -> Column:
    """``is_object`` for a payload column that may be JSON text, a struct or map, or a variant."""
    kind = df.schema[text_col].dataType
    if isinstance(kind, StringType):
        return is_object(F.col(text_col), F.col(payload_col))
    return F.col(payload_col).isNotNull() & F.schema_of_variant(F.col(payload_col)).startswith("OBJECT")


def tag_routes(logs: DataFrame, rules: RouteRules) -> DataFrame:
    """Add ``payload``, ``method_name``, ``outcome``, ``product`` and routed ``method``.

    ``method_name`` is the payload's method as given (NULL when the payload is
    not an object); ``method`` is its lower-cased form for routed rows only.
    The payload is parsed once per row.
    """
    df = J.with_parsed(logs)
    obj = payload_is_object(df)
    df = df.withColumn("_object", obj).withColumn("method_name", F.when(F.col("_object"), method_of("payload")))
    df = df.withColumn("product", F.when(F.col("_object"), rules.product_of(F.col("log_name"), F.col("method_name"))))
    outcome = (F.when(~F.col("_object"), F.lit(QUARANTINED))
               .when(F.col("product").isNotNull(), F.lit(ROUTED))
               .otherwise(F.lit(DROPPED)))
    return (df.withColumn("outcome", outcome)
            .withColumn("method", F.when(F.col("outcome") == ROUTED, F.lower("method_name")))
            .drop("_object"))


def _prefilter(logs: DataFrame, rules: RouteRules, product: str | None) -> DataFrame:
    # The log-name test is pushed into the Parquet scan, before any parsing.
    return logs.where(F.col("log_name").isin(*rules.log_names(product)))


def routed(logs: DataFrame, rules: RouteRules, product: str | None = None,
           methods: list[str] | None = None) -> DataFrame:
    """Routed entries, optionally of one product and of some methods only.

    ``methods`` are compared exactly with the payload's method name.
    """
    df = tag_routes(_prefilter(logs, rules, product), rules).where(F.col("outcome") == ROUTED)
    if product is not None:
        df = df.where(F.col("product") == product)
    if methods is not None:
        df = df.where(F.col("method_name").isin(*methods))
    return df


def routing_summary(logs: DataFrame, rules: RouteRules) -> DataFrame:
    """Rows per (log_name, method, outcome) over every entry, with the rule's product."""
    return (tag_routes(logs, rules)
            .groupBy("log_name", F.col("method_name").alias("method"), "outcome", "product")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("log_name", "method", "outcome", "product", "rows"))


def archivable(entries: DataFrame, rules: RouteRules) -> DataFrame:
    """Rows of the routed logs (any method) whose payload is a JSON object, parsed once."""
    df = tag_routes(_prefilter(entries, rules, None), rules)
    return df.where(F.col("outcome") != QUARANTINED)


def quarantined(entries: DataFrame, rules: RouteRules) -> DataFrame:
    """Rows of the routed logs whose payload is NULL or not a JSON object, as they came."""
    df = tag_routes(_prefilter(entries, rules, None), rules)
    return df.where(F.col("outcome") == QUARANTINED).select(*entries.columns)
