"""Each corpus operator applied to the tables of a data folder.

All are functions of (spark, folder) that read whole tables and return a
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import (decontamination, embeddings, host_rules, html_text, licenses, lm_scoring, minhash, packing,
                         quality, ranked_search, texts, token_alignment, toxicity, url_filter)

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]
SEQUENCE_TOKENS = 2048
CERTAIN = 0.7  # a classifier's score from which its label is predicted


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; the word-level BPE unless another is asked for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a quarter of the labels is held out."""
    docs, held_out = table(spark, folder, "documents"), texts.fold(F.col("doc_id"), 4) == 2
    model = quality.learn_quality(docs, table(spark, folder, "labels").where(~held_out))
    return _scored(docs, held_out, quality.quality_scorer(model))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out."""
    docs, held_out = table(spark, folder, "documents"), texts.fold(F.col("doc_id"), 3) == 1
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return _scored(docs, held_out, toxicity.toxicity_scorer(model))


def _scored(docs: DataFrame, held_out, scorer) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), scorer(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= CERTAIN).cast("int")))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def test_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, word for word or edited."""
    return decontamination.find_test_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in documents."""
    return licenses.find_licences(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors with a cosine of 0.95 or more."""
    vectors = table(spark, folder, "embeddings")
    return embeddings.near_duplicate_vectors(vectors.select("vec_id", F.col("embedding").alias("vec")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document resembles the good ones than the corpus at large."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.octet_length("text").alias("size"))
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    return lm_scoring.score_documents(docs.join(good, "doc_id", "left"), F.col("good"), size=F.col("size"))


def host_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules and come from a source that mostly does."""
    return host_rules.judge_texts(table(spark, folder, "documents"), "source")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentence-piece model meet in each document."""
    return token_alignment.align_tokenizers(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"))


def best_documents_for_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their weighted words."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
