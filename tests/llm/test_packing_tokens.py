"""Token ids of pieces against the tokenizer's own for whole texts.  All texts are made up for these tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logloom.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["BELGESİ.", "हिन्दी,", "क़", "Word", "don't", "'s", "12", "\x00", "\x1f", " ", " ", " ", " ", "\n", "\t", " ", "　", "”", "...",
         "<|endoftext|>", "<|", "é", "́", "😀", "ǅ", "ß", "Σ", "ΟΔΟΣ", "日本", "\x85"]


def odd_texts():
    rng = np.random.default_rng(11)
    return ["".join(rng.choice(PARTS, rng.integers(1, 50))) for _ in range(500)] + [None, "", " ", "a", "\n\n", "long Words, " * 900, ""]


def expected(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for text in texts]


def test_ids_equal_those_of_whole_texts():
    texts = odd_texts()
    ids, bounds = packing.token_ids(packing._word_tokens(FILE), pa.array(texts))
    for text, a, b, right in zip(texts, bounds, bounds[1:], expected(texts)):
        assert ids[a:b].tolist() == right.tolist(), repr(text)


def test_pieces_cover_each_document(spark):
    texts = odd_texts()
    found = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), FILE, 100).collect()
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found} == {
        (i, a // 100, a, len(ids[a:a + 100]), zlib.crc32(ids[a:a + 100].tobytes()))
        for i, ids in enumerate(expected(texts)) for a in range(0, len(ids), 100)}
    assert packing.token_pieces(spark.createDataFrame([], "doc_id int, text string"), FILE, 100).count() == 0
