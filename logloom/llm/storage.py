"""Intermediate tables that every executor can read, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logloom.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once as Parquet in a new folder below ``spark.checkpoint.dir`` and read it from there.

    Later steps neither repeat the work behind it nor depend on the executors
    that did it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
