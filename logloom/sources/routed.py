"""The routed log table: one Parquet table partitioned by outcome, product, method and day.

Routed rows land under ``outcome=routed/product=<p>/method=<m>/log_date=<d>``
and quarantined rows (payload not a JSON object) under
``outcome=quarantined``; dropped rows are not written.  Writing both in one
partitioned write reads the log once.  Rows are written unchanged, so the
payload text and microsecond timestamps survive the round trip, and readers
filter on the partition columns, which prunes every folder they do not need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from logloom.operators.routing import DROPPED, QUARANTINED, ROUTED, RouteRules, tag_routes
from logloom.sources.tables import ACTIVITY_LOG

LOG_COLUMNS = [f.name for f in ACTIVITY_LOG.fields]
PARTITIONS = ["outcome", "product", "method", "log_date"]


def routed_rows(logs: DataFrame, rules: RouteRules) -> DataFrame:
    """Log rows to write: routed and quarantined ones, with the partition columns."""
    return (tag_routes(logs, rules).where(F.col("outcome") != DROPPED)
            .select(*LOG_COLUMNS, "outcome", "product", "method", F.to_date("timestamp").alias("log_date")))


def routing_counts() -> list:
    """Aggregate expressions counting each outcome, for ``DataFrame.observe``."""
    o = F.col("outcome")
    return [F.count(F.when(o == x, F.lit(1))).alias(x) for x in (ROUTED, DROPPED, QUARANTINED)]


def write_routed(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write routed and quarantined rows partitioned by outcome, product, method and day.

    A rebalance on the partition columns makes each folder come from few
    tasks, and adaptive execution splits a folder that is much larger than
    the rest (a hot method on a busy day) over several tasks and files.
    """
    rows.hint("rebalance", *PARTITIONS).write.mode(mode).partitionBy(*PARTITIONS).parquet(path)


def read_routed(spark: SparkSession, path: str, product: str | None = None,
                methods: list[str] | None = None, outcome: str = ROUTED) -> DataFrame:
    """Rows of the routed table, pruned to a product and lower-cased methods.

    A missing table, or one without the asked-for folders, gives an empty
    frame with the log columns and partition columns.
    """
    try:
        df = spark.read.schema(routed_schema()).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        return spark.createDataFrame([], routed_schema())
    df = df.where(F.col("outcome") == outcome)
    if product is not None:
        df = df.where(F.col("product") == product)
    if methods is not None:
        df = df.where(F.col("method").isin(*[m.lower() for m in methods]))
    return df


def routed_schema() -> StructType:
    """Schema of the routed table: the log columns and the partition columns."""
    return StructType(ACTIVITY_LOG.fields + [
        StructField("outcome", StringType()), StructField("product", StringType()),
        StructField("method", StringType()), StructField("log_date", DateType())])


def read_available(spark: SparkSession, sources: list[tuple[str, DataFrame | None]], columns: list[str]) -> DataFrame:
    """Union of the sources that exist, each given as (name, frame or None).

    Sources that are missing are skipped; with none at all the result is an
    empty frame with ``columns`` as strings, ``timestamp`` as a timestamp.
    """
    present = [df for _, df in sources if df is not None]
    if not present:
        ddl = ", ".join(f"{c} {'timestamp' if c == 'timestamp' else 'string'}" for c in columns)
        return spark.createDataFrame([], ddl)
    return reduce(DataFrame.unionByName, [df.select(*columns) for df in present])


def try_read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A Parquet table, or None when nothing is at ``path`` yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
