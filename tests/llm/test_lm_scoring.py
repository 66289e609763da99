"""Cross-entropy differences against plain models.  All texts are made up for these tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import lm_scoring, queries

MARK, OTHER = "<mark>", "<other>"


def padded(text):
    words = (text or "").lower().split()
    return [MARK, *words, MARK] if words else [MARK]


class PlainModel:
    """A bigram model backed by single words; all words beyond the vocabulary are one."""

    def __init__(self, texts, vocabulary, known_pairs):
        said = [padded(t) for t in texts]
        self.words = Counter(w if w in vocabulary else OTHER for t in said for w in t[1:])
        self.pairs = Counter(p for t in said for p in zip(t, t[1:]) if p in known_pairs)
        self.vocabulary, self.total = vocabulary, sum(self.words.values())

    def loss(self, a, b):
        a_class, b_class = (w if w in self.vocabulary else OTHER for w in (a, b))
        single = (self.words[b_class] + 1) / (self.total + len(self.vocabulary) + 1)
        return -math.log((self.pairs[a, b] + 10 * single) / (self.words[a_class] + 10))


def expected_scores(texts, target, background):
    said = Counter(w for i in target for w in padded(texts[i])[1:])
    vocabulary = {w for w, n in said.items() if n >= 2}
    counts = [Counter(p for i in ids for t in [padded(texts[i])] for p in zip(t, t[1:])) for ids in (target, background)]
    pairs = {p for c in counts for p, n in c.items() if n >= 2 and vocabulary.issuperset(p)}
    models = [PlainModel([texts[i] for i in ids], vocabulary, pairs) for ids in (target, background)]
    scores = {}
    for i, text in texts.items():
        steps = list(zip(padded(text), padded(text)[1:]))
        scores[i] = sum(models[0].loss(*s) - models[1].loss(*s) for s in steps) / len(steps) if steps else 0.0
    return scores


@pytest.mark.parametrize("frequent", [lm_scoring.FREQUENT, 60, 0])
def test_scores_equal_those_of_plain_models(spark, frequent):
    """Whether few, some or all terms are joined makes no difference."""
    rng = np.random.default_rng(8)
    texts = {i: " ".join(rng.choice([f"W{k}" for k in range(1, 40)], rng.integers(0, 30), p=np.arange(39, 0, -1) / 780)) for i in range(120)}
    texts |= {200: None, 201: "", 202: " \n", 203: "never said elsewhere", 204: "w1"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS loss")
    target = F.col("doc_id") % 3 == 0
    chosen = [i for i in texts if i % 3 == 0]
    size = {i: len((t or "").encode()) for i, t in texts.items()}
    share = int(sum(size[i] for i in chosen) / sum(size.values()) * (1 << 30))
    drawn = [r.doc_id for r in docs.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) < share).collect()]
    assert 20 < len(drawn) < 70
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, target, frequent=frequent).collect()}
    expected = expected_scores(texts, chosen, drawn)
    assert found.keys() == texts.keys()
    for i, score in expected.items():
        assert found[i].score == pytest.approx(score, abs=1e-9), texts[i]
        assert found[i].n_words == len((texts[i] or "").split())


def test_texts_like_the_target_score_lower(spark):
    rows = [(i, ("red green blue " if i % 2 else "one two three ") * (5 + i % 7)) for i in range(200)]
    found = lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") % 4 == 1).collect()
    assert max(r.score for r in found if r.doc_id % 2) < 0 < min(r.score for r in found if r.doc_id % 2 == 0)


def test_without_target_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (1, None)], "doc_id int, text string")
    assert {(r.doc_id, r.n_words, r.score) for r in lm_scoring.score_documents(docs, F.lit(False)).collect()} == {(1, 2, 0.0), (None, 2, 0.0)}
    assert lm_scoring.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_numbering_words_keeps_pair_counts(spark):
    docs = spark.createDataFrame([("a b a b c", True, False), ("a b d", True, True), ("b c b c", False, True), (None, True, True)],
                                 "text string, target boolean, background boolean")
    vocabulary = lm_scoring._counts(docs, ["word"], lambda said: (said.words, [said.words], said.text)).where("target >= 2")
    found = [{tuple(r) for r in lm_scoring._repeated_pairs(docs, vocabulary, numbered).collect()} for numbered in (1, 2, 100)]
    assert found[0] == found[1] == found[2] and any(r[2] == 3 for r in found[0])


def test_scoring_moves_no_text_to_the_labels(spark, scratch):
    spark.createDataFrame([(i, "one two three " * (i + 1)) for i in range(8)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    scores = queries.language_model_scores(spark, scratch)
    assert scores.count() == 8
    assert not [f for f in scores.inputFiles() if "labels.parquet" in f]
