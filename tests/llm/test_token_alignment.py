"""Aligned tokens against a plain comparison of whole texts' tokens.  All texts are made up for these tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = ["the", "House", "ñandú", "日本語", "naïve", "don't", "'s", "1234", "\x00", " ", "　", " ", "”", "«", "\n", "\t",
         " ", " ", " ", " ", "  ", "...", "<s>", "<|endoftext|>", "é", "é", "😀", "zzzxq", "\x1c", "\x7f", "ﬁ", "\r\n", "À", "İ", "हिन्दी"]


def random_texts(count: int) -> list[str]:
    rng = np.random.default_rng(3)
    return ["".join(rng.choice(PARTS, rng.integers(1, 40))) for _ in range(count)]


def plain_alignment(texts):
    """Spans of whole texts' tokens, compared pair by pair."""
    level, model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    level.encode_special_tokens = True
    values, rows = token_alignment._byte_values(), []
    for text in texts:
        row = {"a": [], "b": [], "groups": [], "links": []}
        rows.append(row)
        if not text:
            continue
        ids_a, ids_b = level.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        bytes_a = [bytes(values[c] for c in level.id_to_token(i)) for i in ids_a]
        bytes_b = [token_alignment.piece_bytes(model, i) for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))), np.cumsum(list(map(len, bytes_b)))
        common = sorted(set(ends_a) & set(ends_b))
        row |= {"a": ids_a, "b": ids_b}
        row["groups"] = [",".join(str(i) for i, e in zip(ids_a, ends_a) if low < e <= high) + "|" +
                         ",".join(str(i) for i, e in zip(ids_b, ends_b) if low < e <= high)
                         for low, high in zip([0, *common], common)]
        row["links"] = [(i, j) for i, e, s in zip(ids_a, ends_a, ends_a - list(map(len, bytes_a)))
                        for j, f, t in zip(ids_b, ends_b, ends_b - list(map(len, bytes_b))) if s < f and t < e]
    counts = Counter(pair for row in rows for pair in set(row["links"]))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(len(r["a"]), len(r["b"]), len(r["groups"]), len(r["links"]),
             sum(counts[p] == highest[p[0]] for p in r["links"]), sum(counts[p] for p in r["links"]),
             hashlib.sha256(";".join(r["groups"]).encode()).hexdigest() if r["a"] else "") for r in rows]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 50, 0])
def test_alignment_of_odd_texts_equals_a_plain_one(spark, monkeypatch, frequent):
    """Whether the counts of few, some or all pairs are looked up by a join makes no difference."""
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    texts = [*random_texts(400), None, "", " ", "   ", "a", "▁", "a ▁ b", "word " * 3000, "x" * 500, "same text", "same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_a", "text AS pairs")
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokenizers(docs, *FILES).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts)


def test_rows_without_an_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one text"), (7, "one text"), (7, "one text"), (None, None)], "doc_id long, text string")
    found = token_alignment.align_tokenizers(docs, *FILES).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"] > 0, r["count_sum"] // max(r["n_links"], 1)) for r in found) == [
        (0, False, 0), (0, True, 3), (7, True, 3), (7, True, 3)]
    assert token_alignment.align_tokenizers(docs.limit(0), *FILES).count() == 0


@pytest.mark.parametrize("steps", [1, 2, 7, 256])
def test_pieces_of_any_size_find_all_overlaps(steps):
    rng = np.random.default_rng(steps)
    for size in (1, 2, 5, 300):
        ends = [np.unique(np.append(rng.integers(1, 3 * size + 1, size), 3 * size)) for _ in range(2)]
        found = token_alignment.merge_overlaps(*ends, steps=steps)
        starts = [np.append(0, e[:-1]) for e in ends]
        assert list(zip(found.a, found.b)) == [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1]))
                                               if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
        assert list(ends[0][found.last_a]) == list(ends[1][found.last_b]) == sorted(set(ends[0]) & set(ends[1]))
