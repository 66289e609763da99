"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` is what its predecessor
kept and ``folder`` holds the other tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import decontamination, minhash, packing, quality, toxicity
from logloom.llm.queries import CERTAIN, SEQUENCE_TOKENS, table, tokenizer_file
from logloom.llm.storage import saved

LOW_QUALITY = 0.3  # documents below this score are rejected


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_scorer(model)(F.col("text")) < CERTAIN)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.learn_quality(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_scorer(model)(F.col("text")) >= LOW_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id.

    Rows are told apart by a key of their own, so a doc_id may repeat, with the
    same text or with another.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = saved(minhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
                   .select(F.col("doc_id").alias("_row"), "group_id"), "groups")
    several = groups.where("_row <> group_id").select("group_id").distinct()
    members = groups.join(several, "group_id").join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    dropped = members.join(first, "group_id").where("_row <> first._row").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.  Texts are judged, as a doc_id may repeat with another text."""
    texts = docs.select(F.md5("text").alias("doc_id"), "text")
    leaks = decontamination.find_test_items(texts, table(spark, folder, "benchmark")).select(F.col("doc_id").alias("_text")).distinct()
    return docs.withColumn("_text", F.md5("text")).join(leaks, "_text", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each remaining document in the training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
