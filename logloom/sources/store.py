"""A small table kept current by merges, with a record of what was merged.

Each merge writes a complete new version of the table to its own folder,
named by a sequence number and the id of the batch it merged.  A version
counts once Spark's writer has committed it (its ``_SUCCESS`` marker exists);
readers take the newest committed version.  Merging a batch whose id is in
a committed version's name does nothing, so a job that is rerun after a
failure, or asked to merge the same batch again, never counts twice.

This suits tables that are small next to the data they summarise (one row
per day, one per engine).  Older versions are kept; removing them is left to
the folder's retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{9})_(.+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the folders that match a glob pattern; empty if there are none."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in (fs.globStatus(p) or []) if s.isDirectory())


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` that hold a ``_SUCCESS`` marker, in one listing call."""
    fs, p = _fs(spark, f"{path}/*/_SUCCESS")
    found = fs.globStatus(p)
    return sorted(s.getPath().getParent().getName() for s in (found or []))


class VersionedTable:
    """A table at ``path`` updated by idempotent, id-tagged merges."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[tuple[int, str]]:
        """Committed versions as (sequence, batch id), oldest first."""
        out = []
        for name in committed_folders(self.spark, self.path):
            m = _VERSION.match(name)
            if m:
                out.append((int(m.group(1)), m.group(2)))
        return sorted(out)

    def merged_batches(self) -> set[str]:
        return {b for _, b in self.versions()}

    def current(self) -> DataFrame:
        """The newest committed version, or an empty table."""
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        seq, batch = vs[-1]
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={seq:09d}_{batch}")

    def merge(self, batch_id: str, combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Write ``combine(current)`` as a new version for ``batch_id``; False if already merged."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(f"batch ids are letters, digits, '_', '.' or '-': {batch_id!r}")
        vs = self.versions()
        if batch_id in {b for _, b in vs}:
            return False
        seq = vs[-1][0] + 1 if vs else 1
        combine(self.current()).repartition(1).write.mode("overwrite").parquet(f"{self.path}/v={seq:09d}_{batch_id}")
        return True
