"""Session settings and shared folders that the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and accept JSON objects that repeat a key (the last value counts).

    Calendar days, clock labels and ISO texts in this library are UTC by
    definition, and Spark derives them from the session time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach; jobs
    write their tables, stream checkpoints and lineage checkpoints below it.
    Only when it is unset and Spark runs in local mode (tests, one machine)
    is a fresh temporary folder created and registered.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        # The context keeps its checkpoints in a unique subfolder of the root.
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="logloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: register the shared root if needed."""
    checkpoint_root(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a writing job, under the shared root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
