"""Batch jobs that write tables: routing, archiving, materialising and merging.

Each job writes below a new folder of the shared ``spark.checkpoint.dir``
and returns a small DataFrame that reads back what it wrote.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.operators import views
from logloom.operators.privacy import pseudonymised
from logloom.operators.repair import clean_log
from logloom.operators.routing import ASSISTANT, DROPPED, RouteRules, archivable, quarantined, routed, tag_routes
from logloom.plans.inputs import Inputs
from logloom.session import ensure_checkpoint_dir, run_folder
from logloom.sources.archive import archive_lines, archived_hours, write_archive
from logloom.sources.routed import LOG_COLUMNS, read_available, read_routed, routing_counts, try_read_parquet, write_routed
from logloom.sources.store import VersionedTable
from logloom.sources.tables import LEGACY_SEARCH_LOG, table_path

DAILY_VOLUME_SCHEMA = "date string, count bigint, batches bigint"
AGENT_NAMES_SCHEMA = "engine_id string, agent_display_name string, updated_at timestamp"


def route(logs: DataFrame, rules: RouteRules, path: str) -> dict[str, int]:
    """Route ``logs`` into the routed table at ``path``; return rows per outcome.

    Routed and quarantined rows are written in one pass; the dropped rows
    are counted in the same pass by an observation, so routed + dropped +
    quarantined can be checked against the input without reading it again.
    """
    obs = Observation("routing")
    tagged = tag_routes(logs, rules).observe(obs, *routing_counts())
    rows = (tagged.where(F.col("outcome") != DROPPED)
            .select(*LOG_COLUMNS, "outcome", "product", "method", F.to_date("timestamp").alias("log_date")))
    write_routed(rows, path)
    return {k: int(v) for k, v in obs.get.items()}


def routed_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per (product, method) of a routed table."""
    return read_routed(spark, path).groupBy("product", "method").agg(F.count(F.lit(1)).alias("rows"))


def route_activity_logs(spark: SparkSession, root: str) -> DataFrame:
    """Route the activity log into tables partitioned by product, method and day."""
    i = Inputs(spark, root)
    out = run_folder(spark, "routed")
    route(i.tables.or_empty("activity_log"), i.rules, out)
    return routed_counts(spark, out)


def archive(logs: DataFrame, rules: RouteRules, path: str, quarantine_path: str) -> None:
    """Archive every entry of the routed logs as JSON lines in arrival-hour folders.

    Rows whose payload is not a JSON object go to ``quarantine_path`` as
    Parquet instead.
    """
    write_archive(archive_lines(archivable(logs, rules)), path)
    quarantined(logs, rules).write.mode("append").parquet(quarantine_path)


def archive_activity_logs(spark: SparkSession, root: str) -> DataFrame:
    """Archive the user-activity log as hourly JSON-line files; lines per hour."""
    i = Inputs(spark, root)
    out = run_folder(spark, "archive")
    archive(i.tables.or_empty("activity_log"), i.rules, out, run_folder(spark, "archive-quarantine"))
    return archived_hours(spark, out)


UNION_COLUMNS = ["source", "method", "timestamp", "json_payload"]


def assistant_sources(spark: SparkSession, routed_path: str, legacy_path: str, methods: list[str]) -> DataFrame:
    """Union of the routed assistant method tables and the legacy search history.

    The method tables are read in one scan pruned to their folders, so a
    method without a folder yet is simply absent and each file is read
    once; a missing legacy table is skipped.
    """
    routed = (read_routed(spark, routed_path, "assistant", methods)
              .select(F.lit("routed").alias("source"), "method", "timestamp", "json_payload"))
    legacy = try_read_parquet(spark, legacy_path, LEGACY_SEARCH_LOG)
    if legacy is not None:
        legacy = legacy.select(F.lit("legacy").alias("source"), F.lit("search").alias("method"), "timestamp", "json_payload")
    return read_available(spark, [("routed", routed), ("legacy", legacy)], UNION_COLUMNS)


def assistant_source_union(spark: SparkSession, root: str) -> DataFrame:
    """Route the log, then union the assistant method tables with the legacy history."""
    i = Inputs(spark, root)
    out = run_folder(spark, "routed")
    route(i.tables.or_empty("activity_log"), i.rules, out)
    return assistant_sources(spark, out, table_path(root, "legacy_search_log"), i.rules.methods("assistant"))


def write_by_day(df: DataFrame, path: str, ts_col: str) -> int:
    """Replace the table at ``path`` with ``df`` partitioned by UTC day; return its row count."""
    (df.withColumn("log_date", F.to_date(ts_col)).hint("rebalance", "log_date")
     .write.mode("overwrite").partitionBy("log_date").parquet(path))
    return df.sparkSession.read.parquet(path).count()


def materialize(i: Inputs, out: str) -> DataFrame:
    """Write (or rewrite) the four views below ``out`` as day-partitioned tables; rows per view."""
    written = [
        ("assistant_logs", write_by_day(i.assistant_logs(), f"{out}/assistant_logs", "timestamp")),
        ("notebook_logs", write_by_day(i.notebook_logs(), f"{out}/notebook_logs", "timestamp")),
        ("archive_logs", write_by_day(i.archive_logs(), f"{out}/archive_logs", "timestamp")),
        ("token_usage", write_by_day(i.token_usage(), f"{out}/token_usage", "start_time")),
    ]
    return i.spark.createDataFrame(written, "view string, rows bigint")


def materialize_views(spark: SparkSession, root: str) -> DataFrame:
    """Write the four views as day-partitioned tables; rows written per view."""
    return materialize(Inputs(spark, root), run_folder(spark, "views"))


def merge_daily_volume(table: VersionedTable, batch_counts: DataFrame, batch_id: str) -> bool:
    """Add one batch's per-day counts to the stored daily table; False if already merged."""
    def combine(cur: DataFrame) -> DataFrame:
        b = batch_counts.select("date", F.col("count").alias("_n"))
        j = cur.join(b, "date", "full_outer")
        return j.select("date",
                        (F.coalesce("count", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("count"),
                        (F.coalesce("batches", F.lit(0)) + F.when(F.col("_n").isNotNull(), 1).otherwise(0))
                        .cast("bigint").alias("batches"))
    return table.merge(batch_id, combine)


def arrival_batches(df: DataFrame) -> DataFrame:
    """``df`` with ``batch``, the UTC day of arrival that a daily batch job would see it in."""
    return df.withColumn("batch", F.date_format("receive_timestamp", "yyyy-MM-dd"))


def upsert_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Replay daily arrival batches into a stored daily volume table, merging each in order.

    The per-(batch, day) counts of all batches are computed in one pass and
    checkpointed; each merge then reads its small slice.
    """
    i = Inputs(spark, root)
    ensure_checkpoint_dir(spark)
    rows = arrival_batches(routed(i.tables.or_empty("activity_log"), i.rules, ASSISTANT)).where(F.col("timestamp").isNotNull())
    deltas = (rows.groupBy("batch", F.date_format("timestamp", "yyyy-MM-dd").alias("date"))
              .agg(F.count(F.lit(1)).alias("count")).checkpoint())
    table = VersionedTable(spark, run_folder(spark, "daily-volume"), DAILY_VOLUME_SCHEMA)
    for b in [r.batch for r in deltas.select("batch").distinct().orderBy("batch").collect()]:
        merge_daily_volume(table, deltas.where(F.col("batch") == b), b)
    return table.current()


def merge_agent_names(table: VersionedTable, batch_names: DataFrame, batch_id: str) -> bool:
    """Merge one batch's newest name per engine; a stored name is replaced only by a later one.

    Later means a greater timestamp, or an equal one with a greater name.
    """
    def combine(cur: DataFrame) -> DataFrame:
        old = F.struct(F.col("updated_at"), F.col("agent_display_name"))
        new = F.struct(F.col("_ts").alias("updated_at"), F.col("_name").alias("agent_display_name"))
        j = cur.join(batch_names.select("engine_id", F.col("agent_display_name").alias("_name"),
                                        F.col("updated_at").alias("_ts")), "engine_id", "full_outer")
        win = (F.when(F.col("_ts").isNull(), old).when(F.col("updated_at").isNull(), new)
               .otherwise(F.greatest(old, new)))
        return j.select("engine_id", win.agent_display_name.alias("agent_display_name"), win.updated_at.alias("updated_at"))
    return table.merge(batch_id, combine)


def upsert_agent_names(spark: SparkSession, root: str) -> DataFrame:
    """Replay daily arrival batches of agent creations into a stored name-per-engine table."""
    i = Inputs(spark, root)
    ensure_checkpoint_dir(spark)
    raw = arrival_batches(i.method_raw("CreateAgent"))
    entries = views.agent_entries(raw.select("batch", "timestamp", "json_payload", "payload"), keep=["batch"])
    ts, name = F.col("timestamp"), F.col("agent_display_name")
    per_batch = (entries.where(F.col("engine_id").isNotNull() & name.isNotNull() & ts.isNotNull())
                 .groupBy("batch", "engine_id")
                 .agg(F.max_by(F.struct(ts.alias("updated_at"), name.alias("agent_display_name")),
                               F.struct(ts, name)).alias("w"))
                 .select("batch", "engine_id", "w.agent_display_name", "w.updated_at")
                 .checkpoint())
    table = VersionedTable(spark, run_folder(spark, "agent-names"), AGENT_NAMES_SCHEMA)
    for b in [r.batch for r in per_batch.select("batch").distinct().orderBy("batch").collect()]:
        merge_agent_names(table, per_batch.where(F.col("batch") == b).drop("batch"), b)
    return table.current()


CLEAN_LOG = "clean_activity_log"


def publish_clean_log(rows: DataFrame, view: str = CLEAN_LOG) -> str:
    """Write a clean log to a new folder, then let the SQL view ``view`` show it in place of the previous one.

    Readers see either the old log or the new one, and a run that fails
    leaves the old one as it is.  Returns the folder.
    """
    path = run_folder(rows.sparkSession, "clean-log")
    (rows.withColumn("log_date", F.to_date("timestamp")).hint("rebalance", "log_date")
     .write.partitionBy("log_date").parquet(path))
    rows.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
    return path


def repair_activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Write and publish the user-activity log with every entry once, restored from the archive where damaged."""
    i = Inputs(spark, root)
    publish_clean_log(clean_log(i.tables.or_empty("activity_log"), i.tables.or_empty("archive_line"), i.rules))
    return spark.table(CLEAN_LOG).select("insert_id", "source", "timestamp", "methodName", "deliveries")


def pseudonymised_usage_export(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Write usage of both products under pseudonyms that only the holder of the secret can link to people.

    Without a secret a new one is drawn, so that the keys fit no other export.
    """
    i = Inputs(spark, root)
    columns = ["timestamp", "methodName", "engine_id", "userIamPrincipal", "session_id", "userQuery"]
    nothing = F.lit(None).cast("string")
    notebook = i.notebook_logs().withColumns({"engine_id": nothing, "session_id": nothing})
    usage = (i.assistant_entries().select(F.lit("assistant").alias("product"), *columns)
             .unionByName(notebook.select(F.lit("notebook").alias("product"), *columns)))
    path = run_folder(spark, "usage-export")
    shared = pseudonymised(usage, secret or secrets.token_bytes(32))
    shared.write.parquet(path)
    return spark.read.schema(shared.schema).parquet(path)
