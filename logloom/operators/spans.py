"""Trace structure: each span's root, found by following parent links.

Parent links are resolved by pointer doubling: every span starts pointing
at its parent, and each round replaces a span's pointer with its pointer's
pointer, so a chain of length d is resolved in about log2(d) rounds.  Each
round is one equi-join on (trace_id, span_id), which partitions by span and
is not skewed by a large trace.  Lineage is cut after every round with a
reliable checkpoint, so a lost executor never recomputes earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.operators.tokens import GENERATION_PATTERN, MODEL, span_tokens
from logloom.session import ensure_checkpoint_dir


def distinct_spans(spans: DataFrame) -> DataFrame:
    """One row per (trace_id, span_id); repeated span rows are copies."""
    return (spans.groupBy("trace_id", "span_id")
            .agg(F.first("parent_span_id", ignorenulls=True).alias("parent_span_id"),
                 F.first("name", ignorenulls=True).alias("name")))


def trace_root_spans(spans: DataFrame, max_rounds: int = 64) -> DataFrame:
    """For every span: its root span, the root's name and its depth.

    A span whose parent is NULL or not a span of the same trace is a root.
    If following parents revisits a span, root and depth are NULL.  Each
    round doubles the distance a pointer covers; a pointer still moving
    after it has covered more steps than its trace has spans must be in a
    cycle, which ends the loop after at most log2(largest trace) + 1 rounds.
    """
    nodes = distinct_spans(spans)
    ensure_checkpoint_dir(nodes.sparkSession)
    parents = nodes.select("trace_id", F.col("span_id").alias("parent_span_id"))
    sizes = nodes.groupBy("trace_id").agg(F.count(F.lit(1)).alias("trace_spans"))
    linked = (nodes.join(parents.withColumn("_has_parent", F.lit(True)), ["trace_id", "parent_span_id"], "left")
              .join(sizes, "trace_id"))
    # anc: current pointer; dist: steps it covers; done: the pointer is the root.
    state = linked.select(
        "trace_id", "span_id", "trace_spans",
        F.when(F.col("_has_parent"), F.col("parent_span_id")).otherwise(F.col("span_id")).alias("anc"),
        F.when(F.col("_has_parent"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.col("_has_parent").isNull().alias("done"),
    ).checkpoint()
    for _ in range(max_rounds):
        open_rows = state.where(~F.col("done") & (F.col("dist") <= F.col("trace_spans"))).limit(1).count()
        if open_rows == 0:
            break
        nxt = state.select(F.col("trace_id"), F.col("span_id").alias("anc"), F.col("anc").alias("_anc"),
                           F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        moving = ~F.col("done") & (F.col("dist") <= F.col("trace_spans"))
        state = (state.join(nxt, ["trace_id", "anc"], "left")
                 .select("trace_id", "span_id", "trace_spans",
                         F.when(moving, F.col("_anc")).otherwise(F.col("anc")).alias("anc"),
                         F.when(moving, F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
                         F.when(moving, F.col("_done")).otherwise(F.col("done")).alias("done"))
                 .checkpoint())
    names = nodes.select("trace_id", F.col("span_id").alias("root_span_id"), F.col("name").alias("root_name"))
    out = state.select("trace_id", "span_id",
                       F.when(F.col("done"), F.col("anc")).alias("root_span_id"),
                       F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))
    return (out.join(names, ["trace_id", "root_span_id"], "left")
            .select("trace_id", "span_id", "root_span_id", "root_name", "depth"))


def root_span_tokens(spans: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Model calls and their tokens rolled up to the root span of each trace.

    Model calls are the distinct spans that ``span_tokens`` accepts, with its
    token parsing; spans without a root (cycles) are left out.
    """
    roots = trace_root_spans(spans) if roots is None else roots
    calls = (span_tokens(spans.where(F.col("name").like(GENERATION_PATTERN))
                         .select("trace_id", "span_id", "name", "start_time", "attributes")
                         .dropDuplicates(["trace_id", "span_id"]), keep=["span_id"]))
    return (calls.join(roots, ["trace_id", "span_id"])
            .where(F.col("root_span_id").isNotNull())
            .groupBy("trace_id", "root_span_id")
            .agg(F.first("root_name").alias("root_name"),
                 F.count(F.lit(1)).alias("model_calls"),
                 F.sum("input_tokens").alias("input_tokens"),
                 F.sum("output_tokens").alias("output_tokens"),
                 F.max("depth").alias("max_depth")))


def model_call_latency(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Calls, errors and approximate latency quantiles of model calls, per model.

    Model calls are the distinct spans whose name matches the generation
    pattern; latency is ``end_time - start_time`` in whole milliseconds,
    rounded down.  Quantiles come from mergeable summaries (rank error at most
    ``1 / accuracy`` of the group), so a busy model never gathers its spans
    in one task; groups smaller than ``accuracy`` are answered exactly.
    """
    calls = J.with_parsed(spans.where(F.col("name").like(GENERATION_PATTERN))
                          .dropDuplicates(["trace_id", "span_id"]), "attributes", "_a")
    ms = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1000)).cast("bigint")
    q = F.percentile_approx(F.col("latency_ms"), [0.5, 0.9, 0.99], accuracy)
    return (calls.select(J.scalar_text(F.variant_get(F.col("_a"), J.key_path(MODEL), "variant")).alias("model"), ms.alias("latency_ms"), "status")
            .groupBy("model")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(F.col("status") == "ERROR", F.lit(1))).alias("errors"), q.alias("_q"))
            .select("model", "calls", "errors", *[F.col("_q")[i].cast("bigint").alias(n)
                                                  for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])]))


def self_times(spans: DataFrame) -> DataFrame:
    """Each span's duration and the part of it that no child covers, in microseconds.

    Repeated rows of a span are copies.  A child counts only where it lies
    within its parent, and time that several children cover counts once.  A
    span that ends before it starts has no duration and covers nothing.

    Children are visited by their start.  Each adds what lies beyond the latest
    end so far, so one sorted pass per parent finds the union of its children.
    """
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    spans = (spans.groupBy("trace_id", "span_id")
             .agg(F.min(F.struct("parent_span_id", "name", start.alias("start"), F.greatest(start, end).alias("end"))).alias("s"))
             .select("trace_id", "span_id", "s.*"))
    parents = spans.where("end > start").select("trace_id", F.col("span_id").alias("parent_span_id"),
                                                F.col("start").alias("from"), F.col("end").alias("to"))
    children = (spans.join(parents, ["trace_id", "parent_span_id"])
                .select("trace_id", "parent_span_id", F.greatest("start", "from").alias("start"), F.least("end", "to").alias("end"))
                .where("end > start"))
    earlier = (Window.partitionBy("trace_id", "parent_span_id").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    added = F.col("end") - F.greatest("start", F.least("end", F.coalesce(F.max("end").over(earlier), F.col("start"))))
    covered = (children.withColumn("added", added).groupBy("trace_id", F.col("parent_span_id").alias("span_id"))
               .agg(F.sum("added").alias("covered")))
    total = F.col("end") - F.col("start")
    return (spans.join(covered, ["trace_id", "span_id"], "left")
            .select("trace_id", "span_id", "name", total.alias("total_us"),
                    (total - F.coalesce("covered", F.lit(0))).alias("self_us")))


def request_time_breakdown(spans: DataFrame) -> DataFrame:
    """Where requests spend their time: durations and self times per root span's name and span name.

    Spans without a root, whose parents form a cycle, are left out.
    """
    roots = trace_root_spans(spans).where(F.col("root_span_id").isNotNull()).select("trace_id", "span_id", "root_name")
    return (self_times(spans).join(roots, ["trace_id", "span_id"])
            .groupBy("root_name", "name")
            .agg(F.count(F.lit(1)).alias("spans"), F.sum("total_us").alias("total_us"), F.sum("self_us").alias("self_us")))
