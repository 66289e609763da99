"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema keeps a job's plan independent of whatever a
file happens to contain, and lets Parquet prune every column a query does not
select.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

ACTIVITY_LOG = StructType([
    StructField("insert_id", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("receive_timestamp", TimestampType()),
    StructField("log_name", StringType()),
    StructField("severity", StringType()),
    StructField("trace", StringType()),
    StructField("span_id", StringType()),
    StructField("json_payload", StringType()),
])

TRACE_SPAN = StructType([
    StructField("span_id", StringType()),
    StructField("trace_id", StringType()),
    StructField("parent_span_id", StringType()),
    StructField("name", StringType()),
    StructField("kind", StringType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("status", StringType()),
    StructField("attributes", StringType()),
])

ARCHIVE_LINE = StructType([
    StructField("object_name", StringType()),
    StructField("line_number", IntegerType()),
    StructField("line", StringType()),
])

LEGACY_SEARCH_LOG = StructType([
    StructField("insert_id", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("log_name", StringType()),
    StructField("trace", StringType()),
    StructField("json_payload", StringType()),
])

ROUTE_RULE = StructType([
    StructField("method", StringType()),
    StructField("product", StringType()),
    StructField("log_name", StringType()),
])

SCHEMAS = {
    "activity_log": ACTIVITY_LOG,
    "trace_span": TRACE_SPAN,
    "archive_line": ARCHIVE_LINE,
    "legacy_search_log": LEGACY_SEARCH_LOG,
    "route_rule": ROUTE_RULE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The input tables of one data folder, each read once with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    def or_empty(self, name: str) -> DataFrame:
        """Table ``name``, or no rows if the data folder has none: new installations lack some tables."""
        try:
            return getattr(self, name)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMAS[name])
