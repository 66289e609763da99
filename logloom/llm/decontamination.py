"""Test items of benchmarks that turn up in training documents, also reworded or edited.

Seeds are pairs of neighbouring words.  A first pass counts how often the corpus
says each pair of the test items; the rarest pairs of an item are its seeds and
are looked up in every document.  Each place that a seed points to is aligned
with the item by Smith-Waterman, unless too few of the item's words occur there
for the score that is asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.hashing import hash_words, shingles
from logloom.llm.texts import slices

SEED = 2           # words
MATCH, MISMATCH, GAP = 2, -1, -1


class Items:
    """The words and seeds of a block of test items."""

    def __init__(self, texts: pa.Array):
        words = hash_words(texts)
        self.words = [words.hashes[a:b] for a, b in zip(words.first, words.end)]
        self.length = words.end - words.first
        found = shingles(words, SEED)
        self._index(found.hashes, found.text, found.word - words.first[found.text])

    def _index(self, seeds: np.ndarray, item: np.ndarray, place: np.ndarray) -> None:
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.present = np.zeros(1 << 20, bool)  # most words of a document are ruled out by one look-up
        self.present[self.seeds & np.uint64(0xFFFFF)] = True

    def occurrences(self, texts: pa.Array) -> np.ndarray:
        """How often the texts hold each seed; a seed that the items repeat is counted at its first place only."""
        hashes = shingles(hash_words(texts), SEED).hashes
        hashes = hashes[self.present[hashes & np.uint64(0xFFFFF)]]
        at = np.searchsorted(self.seeds, hashes)
        known = np.append(self.seeds, np.uint64(0))[at] == hashes
        return np.bincount(at[known & (at < len(self.seeds))], minlength=len(self.seeds))

    def keep_rarest(self, counts: np.ndarray, min_score: float) -> None:
        """Keep so many of each item's seeds that edits which leave ``min_score`` cannot break them all.

        A replaced or removed word costs three points of the two that each word
        can earn, and breaks two seeds at most.
        """
        counts = counts[np.searchsorted(self.seeds, self.seeds)]
        order = np.lexsort((self.place, counts, self.item))
        item = self.item[order]
        rank = np.arange(len(order)) - np.searchsorted(item, item)
        breakable = 2 / (MATCH - MISMATCH) * MATCH * (1 - min_score) * self.length[item]
        kept = order[rank <= breakable + 1e-9]
        self._index(self.seeds[kept], self.item[kept], self.place[kept])

    def places(self, texts: pa.Array, min_score: float) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Where items may be with ``min_score`` or more: text, item, first word and the words there."""
        words = hash_words(texts)
        found = shingles(words, SEED)
        maybe = np.flatnonzero(self.present[found.hashes & np.uint64(0xFFFFF)])
        low = np.searchsorted(self.seeds, found.hashes[maybe])
        count = np.searchsorted(self.seeds, found.hashes[maybe], side="right") - low
        hit = np.repeat(maybe, count)
        seed = np.repeat(low, count) + np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
        text, item, start = found.text[hit], self.item[seed], found.word[hit] - self.place[seed]
        order = np.lexsort((start, item, text))
        text, item, start = text[order], item[order], start[order]
        slack = self.length[item] // 2 + SEED  # words that edits may have put in or taken out
        new = (np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(start, prepend=0) > slack)
        bounds = np.append(np.flatnonzero(new), len(start))
        for a, b in zip(bounds[:-1], bounds[1:]):
            t, i = text[a], item[a]
            begin = max(words.first[t], start[a] - slack[a])
            end = min(words.end[t], start[b - 1] + self.length[i] + slack[a])
            # An alignment with a positive score spans less than three times the item's length,
            # so it lies whole in one of these overlapping parts of a long place.
            step = 3 * self.length[i]
            for at in range(begin, max(begin + 1, end - step), step):
                window = words.hashes[at:min(end, at + 2 * step)]
                if np.isin(self.words[i], window).mean() >= min_score:  # no alignment can score more than this share
                    yield t, i, at - words.first[t], window


def align(item: np.ndarray, windows: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of an item with each window, as a share of a perfect one."""
    width = max(map(len, windows))
    text = np.zeros((len(windows), width), np.uint64)
    for row, window in zip(text, windows):
        row[:len(window)] = window
    ramp = -GAP * np.arange(width + 1, dtype=np.int32)
    above = np.zeros((len(windows), width + 1), np.int32)
    best = np.zeros(len(windows), np.int32)
    for word in item:
        here = np.maximum(above + GAP, 0)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + np.where(text == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(here + ramp, axis=1) - ramp  # gaps along the window
        best = np.maximum(best, above.max(axis=1))
    return best / (MATCH * max(1, len(item)))


def find_test_items(docs: DataFrame, items: DataFrame, *, min_score: float = 0.5, block: int = 5000) -> DataFrame:
    """Documents that hold a test item: doc_id, item_id, score (1: word for word) and first_word of the place.

    ``items`` has item_id and text, and is matched in blocks of about ``block``
    items, each against all documents.  A document with several places of an
    item has one row for the best.  NULL and empty texts match nothing; an item
    of one word matches only documents that say just that.

    No item is missed whose words were replaced, removed or cut off.  One with
    new words put in between nearly all of its own can be.
    """
    items = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, math.ceil(items.count() / block))
    found = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        scored = _match(docs, part, min_score)
        found = scored if found is None else found.unionByName(scored)
    return (found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", (-F.col("first_word")).alias("place"))).alias("best"))
            .select("doc_id", "item_id", F.col("best.score").alias("score"), (-F.col("best.place")).alias("first_word")))


def _count_seeds(docs: DataFrame, index: Items) -> np.ndarray:
    """How often all documents together hold each seed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.seeds), np.int64)
        for batch in batches:
            for part in slices(batch.column("text"), 1 << 20):
                total += index.occurrences(part)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["seed", "n"])

    sums = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(index.seeds), np.int64)
    counts[sums["seed"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _match(docs: DataFrame, items: DataFrame, min_score: float) -> DataFrame:
    table = items.toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    names = table["item_id"].combine_chunks() if table.num_rows else pa.array([], pa.int64())
    index = Items(texts)
    index.keep_rarest(_count_seeds(docs, index), min_score)
    doc_kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows: dict[int, dict[bytes, list[tuple[int, int]]]] = {}  # copies of a window are aligned once
            at = 0
            for part in slices(batch.column("text"), 1 << 20):
                for text, item, first, words in index.places(part, min_score):
                    windows.setdefault(item, {}).setdefault(words.tobytes(), []).append((text + at, first))
                at += len(part)
            rows = []
            for item, places in windows.items():
                distinct = sorted(places, key=len)
                for k in range(0, len(distinct), 64):
                    some = distinct[k:k + 64]
                    shares = align(index.words[item], [np.frombuffer(w, np.uint64) for w in some])
                    rows.extend((row, item, share, first) for w, share in zip(some, shares) if share >= min_score
                                for row, first in places[w])
            row, item, share, first = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), names.take(pa.array(item, pa.int64())),
                 pa.array(share, pa.float64()), pa.array(first, pa.int64())], ["doc_id", "item_id", "score", "first_word"])

    return docs.select("doc_id", "text").mapInArrow(
        look_up, f"doc_id {doc_kind}, item_id {item_kind}, score double, first_word long")
