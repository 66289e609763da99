"""Frequency estimates for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.labels import is_plain_query

TRACKED_TEXTS = 10_000


def approx_top_queries(logs: DataFrame, k: int = 8, tracked: int = TRACKED_TEXTS) -> DataFrame:
    """Estimated ``k`` most frequent plain prompts with their estimated counts.

    Each task sketches its prompts in one pass, holding at most ``tracked``
    texts, and the sketches are merged, so no prompt is shuffled.  A count is
    off by less than ``4 / tracked`` of all prompts, and exact where there are
    fewer different ones than are tracked.
    """
    top = logs.where(is_plain_query(F.col("userQuery"))).agg(F.expr(f"approx_top_k(userQuery, {k}, {tracked})").alias("top"))
    return (top.select(F.inline("top")).select(F.col("item").alias("query"), "count")
            .orderBy(F.col("count").desc(), F.col("query").asc()))
