"""Which tokens of two tokenizers cover the same text, and how usual each match is in the corpus.

Both tokenizers split the same bytes, so their tokens' ends are two sorted
lists.  Merging the lists visits every pair of tokens that overlap.  The merge
is divided into pieces of equal work: a binary search along a diagonal of the
merge finds where a piece begins in either list, so pieces need nothing from
each other and all advance at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm.storage import saved
from logloom.llm.texts import slices, utf8
from logloom.llm.word_tokens import Encoder, WordTokens, cut

PIECE_STEPS = 256       # merge steps in each piece
SLICE_BYTES = 1 << 20   # text that a task aligns at once
FREQUENT = 500_000      # token pairs that each hold more than this part of all are looked up in memory
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


class Overlaps(NamedTuple):
    """Places of all overlapping token pairs, and of the last token of either side in each group."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def merge_overlaps(ends_a: np.ndarray, ends_b: np.ndarray, steps: int = PIECE_STEPS) -> Overlaps:
    """All pairs of tokens that overlap, given where the tokens of both sides end.

    Both lists ascend strictly and end alike.  At equal ends A goes first.
    """
    total = len(ends_a) + len(ends_b)
    if not total:
        none = np.zeros(0, np.int64)
        return Overlaps(none, none, none, none)
    beyond = ends_a[-1] + 1
    a, b = np.append(ends_a, beyond), np.append(ends_b, beyond)
    diagonal = np.arange(0, total, steps)
    low, high = np.maximum(0, diagonal - len(ends_b)), np.minimum(diagonal, len(ends_a))
    while (low < high).any():
        middle = (low + high) // 2
        before = (low < high) & (a[middle] <= b[np.maximum(diagonal - middle - 1, 0)])
        low, high = np.where(before, middle + 1, low), np.where(before, high, np.minimum(high, middle))
    # Each row of the path holds one step of every piece.
    path = np.empty((steps, len(diagonal)), np.int64)
    at_a, at_b = low, diagonal - low
    for step in range(steps):
        path[step] = at_a
        from_a = a[at_a] <= b[at_b]
        at_a = np.minimum(at_a + from_a, len(ends_a))
        at_b = np.minimum(at_b + ~from_a, len(ends_b))
    # Pieces laid end to end are the whole path, which joins groups that lie across their bounds.
    at_a = path.T.ravel()[:total]
    at_b = np.arange(total) - at_a
    between = (at_a > 0) & (a[at_a - 1] == b[at_b])  # A's token has ended, and B's ends in the same place
    at_a, at_b = at_a[~between], at_b[~between]
    common = a[at_a] == b[at_b]
    return Overlaps(at_a, at_b, at_a[common], at_b[common])


class Vocabularies(NamedTuple):
    """Two tokenizers, the bytes that each of their tokens covers, and the tokens' ids in decimal digits."""

    words: WordTokens
    bytes_a: np.ndarray
    bytes_b: np.ndarray
    digits: np.ndarray
    widths: np.ndarray


def _byte_values() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def piece_bytes(model: SentencePieceProcessor, piece: int) -> bytes:
    """What a sentence piece covers of a text."""
    text = model.id_to_piece(piece)
    return bytes([int(text[3:5], 16)]) if model.is_byte(piece) else text.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def vocabularies(file_a: str, file_b: str) -> Vocabularies:
    """Load both tokenizers.  A Python worker keeps them from task to task."""
    level, model = Tokenizer.from_file(file_a), SentencePieceProcessor(model_file=file_b)
    level.encode_special_tokens = True  # their strings in a text are plain text
    values = _byte_values()
    tokens_a = [level.id_to_token(i) or "" for i in range(level.get_vocab_size())]
    covered_a = [bytes(map(values.get, token)) if values.keys() >= set(token) else token.encode() for token in tokens_a]
    covered_b = [piece_bytes(model, i) for i in range(model.get_piece_size())]
    space = model.piece_to_id("▁")

    def encode_a(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in level.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_b(texts: list[str]) -> list[list[int]]:
        # The model puts a space before every text but an empty one.
        return [ids or [space] for ids in model.encode([text[1:] for text in texts], num_threads=1)]

    ids = np.arange(max(len(covered_a), len(covered_b)))
    widths = np.char.str_len(ids.astype("U")).astype(np.int8)
    digits = np.frombuffer(np.char.ljust(ids.astype("S"), widths.max() + 1).tobytes(), np.uint8).reshape(len(ids), -1)
    return Vocabularies(WordTokens(Encoder(encode_a, "\0", covered_a), Encoder(encode_b, "\0", covered_b)),
                        np.array(list(map(len, covered_a))), np.array(list(map(len, covered_b))), digits, widths)


def _word_bounds(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that neither tokenizer would join what is cut apart.

    That is before a space which follows another character than white space.
    After a character that might be white space beyond ASCII, no cut is made.
    """
    before, earlier = np.append(0, data[:-1]), np.append([0, 0], data[:-2])[:len(data)]
    solid = (before > 0x20) & (before < 0x7F) | (before >= 0x80) & ~np.isin(earlier, [0xC2, 0x9A, 0x80, 0x81])
    bounds = (data == 0x20) & solid
    bounds[starts] = True
    return np.append(np.flatnonzero(bounds), len(data))


def _group_hashes(v: Vocabularies, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                  tokens: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``.  ``tokens`` counts both sides' tokens per text."""
    group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
    group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
    place_a = np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]
    place_b = np.arange(len(ids_b)) + last_a[group_b] + 1
    ids, marks = np.empty(len(ids_a) + len(ids_b), np.int32), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    marks[place_a[last_a]], marks[place_b[last_b]] = ord("|"), ord(";")
    written, widths = v.digits[ids], v.widths[ids]
    written[np.arange(len(ids)), widths] = marks
    text = written[np.arange(written.shape[1]) <= widths[:, None]].tobytes()
    ends = np.append(0, np.cumsum(widths + 1, dtype=np.int64))[np.append(0, np.cumsum(tokens))].tolist()
    return [hashlib.sha256(text[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]


def align_texts(v: Vocabularies, texts: pa.Array) -> dict[str, pa.Array]:
    """Align the tokens of each text, preceded by a space, and count the id pairs that overlap in it.

    A text that is NULL or empty, or that its tokens don't spell exactly, has no tokens.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    batch = utf8(pc.binary_join_element_wise(nothing, texts, space))
    bounds = _word_bounds(batch.data[:batch.lengths.sum()], batch.starts)
    words = cut(batch.data, bounds)
    text_of_word = np.searchsorted(batch.starts, bounds[:-1], side="right") - 1
    (ids_a, counts_a), (ids_b, counts_b) = v.words.of(words)
    valid = batch.lengths > 1
    valid[text_of_word[(counts_a == 0) | (counts_b == 0)]] = False
    text_a, text_b = np.repeat(text_of_word, counts_a), np.repeat(text_of_word, counts_b)
    ids_a, ids_b, text_a, text_b = ids_a[valid[text_a]], ids_b[valid[text_b]], text_a[valid[text_a]], text_b[valid[text_b]]
    found = merge_overlaps(np.cumsum(v.bytes_a[ids_a]), np.cumsum(v.bytes_b[ids_b]))

    n = len(texts)
    n_a, n_b = np.bincount(text_a, minlength=n), np.bincount(text_b, minlength=n)
    text_of_link = text_a[found.a]
    pair_ids = len(v.bytes_a) * len(v.bytes_b)
    pairs, times = np.unique(text_of_link * pair_ids + ids_a[found.a].astype(np.int64) * len(v.bytes_b) + ids_b[found.b],
                             return_counts=True)
    lists = np.append(0, np.cumsum(np.bincount(pairs // pair_ids, minlength=n))).astype(np.int32)
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.bincount(text_a[found.last_a], minlength=n)),
            "n_links": pa.array(np.bincount(text_of_link, minlength=n)),
            "groups_sha256": pa.array(_group_hashes(v, ids_a, ids_b, found.last_a, found.last_b, n_a + n_b), pa.string()),
            "pairs": pa.ListArray.from_arrays(lists, pa.array(pairs % pair_ids)),
            "times": pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32)))}


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Align a byte-level BPE (A) with a sentence-piece model (B) over every whole text.

    Returns per row doc_id, the numbers of tokens, groups and links, a hash of
    the groups' ids, and how usual the links are: the count of a pair of ids is
    the number of rows that link them; ``count_sum`` adds it up over the row's
    links, and ``n_best`` counts those that are the most usual ones of their A
    id.  A group ends where both sides' tokens end; a link is an overlap.

    Pairs that make up more than a 500,000th of all are fewer than that, so
    every task can hold their counts.  Only the rare rest is joined by a
    shuffle, and no key of it is hot.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    head = f"_row long, doc_id {kind}, {', '.join(f'{name} long' for name in NUMBERS)}, groups_sha256 string"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabularies(file_a, file_b)
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_pydict({"_row": rows.column("_row"), "doc_id": rows.column("doc_id"),
                                                  **align_texts(v, texts)})

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text")
    aligned = saved(rows.mapInArrow(align, f"{head}, pairs array<long>, times array<int>"), "aligned")
    size_b = SentencePieceProcessor(model_file=file_b).get_piece_size()
    counts = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    highest = counts.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("n").alias("highest"))  # one row per A id
    usual = (counts.withColumn("a", F.expr(f"pair div {size_b}")).join(F.broadcast(highest), "a")
             .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * FREQUENT > total
    frequent = usual.where(is_frequent).orderBy("pair").toArrow()
    known, n, best = (frequent[name].to_numpy() for name in ("pair", "n", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            row = pc.list_parent_indices(pairs).to_numpy()
            pairs = pairs.flatten().to_numpy()
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [_sum_by(row[hit], times[hit] * of_pair[place[hit]], len(batch)) for of_pair in (best, n)]
            rest = np.append(0, np.cumsum(np.bincount(row[~hit], minlength=len(batch)))).astype(np.int32)
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("pairs", "times")}
            yield pa.RecordBatch.from_pydict({
                **columns, "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]),
                "pairs": pa.ListArray.from_arrays(rest, pa.array(pairs[~hit])),
                "times": pa.ListArray.from_arrays(rest, pa.array(times[~hit]))})

    looked_up = saved(aligned.mapInArrow(look_up, f"{head}, n_best long, count_sum long, pairs array<long>, times array<int>"),
                      "looked_up")
    rare = (looked_up.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
            .select("_row", F.col("p.pairs").alias("pair"), "p.times").join(usual.where(~is_frequent), "pair")
            .groupBy("_row").agg(F.sum(F.expr("if(best, times, 0)")).alias("rare_best"), F.sum(F.expr("times * n")).alias("rare_sum")))
    return (looked_up.drop("pairs", "times").join(rare, "_row", "left")
            .select("doc_id", *NUMBERS, (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256"))


def _sum_by(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Integer sums of values by their ascending row."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(total[np.searchsorted(row, np.arange(rows + 1))])
