"""Ranked search against a plain score of every document.  All texts are made up for these tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from logloom.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k=10):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    found = set()
    for item, query in wanted.items():
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in query)
            if score > 0:
                scored.append((-score, i is not None, i or 0, i))
        found |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)}
    return found


def made_up(rng, words, count, longest):
    marks = [" ", "-", "\n", "_", "\x00", ". "]
    return ["".join(w + marks[rng.integers(len(marks))] for w in rng.choice(words, rng.integers(0, longest))) for _ in range(count)]


@pytest.mark.parametrize("sizes", [{}, {"tile": ranked_search.TileSize(3, 5, 7), "block_bytes": 1500}])
def test_ranking_equals_a_plain_one(spark, sizes):
    """Tiles of any size, and queries read in several blocks, give the same result."""
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)] + ["Über", "ÜBER", "日本", "A1", "a1", "É", "x"]
    docs = [(int(i), text) for i, text in enumerate(made_up(rng, words, 300, 60))]
    docs += [(400 + i, docs[5][1]) for i in range(30)] + [(1000, None), (1001, ""), (1002, "--"), (None, docs[5][1]), (7, docs[7][1])]
    items = list(enumerate(made_up(rng, [*words, "unknown"], 20, 12))) + [(50, docs[5][1]), (51, None), (52, ""), (3, "w1"), (3, "w1")]
    corpus = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS terms", "3 AS item_id")
    found = [tuple(r) for r in ranked_search.search(corpus, spark.createDataFrame(items, "item_id int, text string"), **sizes).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ranking(docs, items)


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.limit(0), items.limit(0))):
        assert ranked_search.search(d, i).count() == 0
