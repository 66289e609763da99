"""Moving log history out of date-sharded tables into one partitioned table.

Log sinks of older set-ups write one table per method and day, such as
``search/activity_20261018``.  A query over months then has to name hundreds
of tables.  ``consolidate`` finds such tables by name pattern and loads each
once.

The target is a plain Parquet table partitioned by product, method and event
day, and below these by the shard that the rows came from.  A load replaces
exactly the partitions it writes, and a shard is recorded once all of its rows
are there.  So a load that failed half-way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from logloom.operators.routing import RouteRules
from logloom.sources.routed import try_read_parquet
from logloom.sources.store import matching_folders
from logloom.sources.tables import ACTIVITY_LOG

LOG_PARTITIONS = ["product", "method", "log_date", "shard"]
LEGACY_SHARD = "activity_legacy"


def shard_patterns(rules: RouteRules) -> list[str]:
    """The names under which each routed method's history may lie: daily tables, and older ones."""
    methods = [method.lower() for method in rules.methods()]
    return [f"{method}/{name}" for method in methods for name in ("activity_*", f"{LEGACY_SHARD}*")]


def find_shards(spark: SparkSession, root: str, patterns: list[str]) -> list[str]:
    """Names (``method/table``) of the tables below ``root`` that match any pattern, each once."""
    found = {path for pattern in patterns for path in matching_folders(spark, f"{root}/{pattern}")}
    return sorted("/".join(path.rsplit("/", 2)[1:]) for path in found)


def history_schema() -> StructType:
    return StructType(ACTIVITY_LOG.fields + [StructField(name, DateType() if name == "log_date" else StringType())
                                             for name in LOG_PARTITIONS])


def read_shards(spark: SparkSession, root: str, shards: list[str], rules: RouteRules) -> DataFrame:
    """Rows of the given tables with the partition columns.  Columns that a table lacks are NULL."""
    product = F.create_map(*[F.lit(x) for _, method, product in rules.rules for x in (method.lower(), product)])
    folder = F.split(F.col("_metadata.file_path"), "/")
    rows = spark.read.schema(ACTIVITY_LOG).parquet(*[f"{root}/{shard}" for shard in shards])
    return (rows.select("*", F.element_at(folder, -3).alias("method"), F.element_at(folder, -2).alias("shard"))
            .select(*ACTIVITY_LOG.names, F.element_at(product, F.col("method")).alias("product"), "method",
                    F.to_date("timestamp").alias("log_date"), "shard"))


def consolidate(spark: SparkSession, root: str, rules: RouteRules, target: str, patterns: list[str] | None = None) -> list[str]:
    """Load the tables below ``root`` that ``target`` doesn't have yet; return their names.

    Rows, repeats included, are written unchanged.  A table is loaded once,
    however many patterns match it, and a pattern without a match is no error.
    ``target`` holds the rows below ``log`` and the names of loaded tables
    below ``loaded``.
    """
    record = try_read_parquet(spark, f"{target}/loaded", StructType([StructField("shard", StringType())]))
    loaded = set() if record is None else {row.shard for row in record.collect()}
    shards = [shard for shard in find_shards(spark, root, patterns or shard_patterns(rules)) if shard not in loaded]
    if shards:
        (read_shards(spark, root, shards, rules).hint("rebalance", *LOG_PARTITIONS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LOG_PARTITIONS).parquet(f"{target}/log"))
        spark.createDataFrame([(shard,) for shard in shards], "shard string").coalesce(1).write.mode("append").parquet(f"{target}/loaded")
    return shards


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The consolidated log with its partition columns; no rows before the first load."""
    df = try_read_parquet(spark, f"{target}/log", history_schema())
    return spark.createDataFrame([], history_schema()) if df is None else df


def history_volume(spark: SparkSession, target: str) -> DataFrame:
    """Rows per product, method and event day of the consolidated log, and how many are from the legacy table."""
    return (read_history(spark, target)
            .groupBy("product", "method", F.date_format("log_date", "yyyy-MM-dd").alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("shard").startswith(LEGACY_SHARD)).alias("legacy_rows")))
