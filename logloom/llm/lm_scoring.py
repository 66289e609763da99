"""Documents scored by the difference of two language models' cross-entropy.

A target model counts the words and word pairs of chosen documents, a
background model those of as much text drawn from the whole corpus.  Both share
one vocabulary, the words that the target says at least twice, with one class
for all others.  The difference of their losses per word tells how much more a
text resembles the target than the corpus at large (Moore and Lewis, 2010).

The loss of a word after another is that of the word by itself, changed by what
is known of the pair.  So a text's loss is a sum over its words and pairs, and
both models together are one table of terms.  Tasks hold the most frequent terms
and a bitmap of all, both of fixed size.  Only a text's rarer words and pairs
that the bitmap lets through are joined with the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.hashing import hash_words
from logloom.llm.storage import saved
from logloom.llm.texts import slices

LEAST = 2           # times that the target says a word of the vocabulary, or a model a pair of words
FREQUENT = 500_000  # terms that each hold more than this part of all counts are looked up in memory
NUMBERED = 1 << 16  # most frequent words that stand as small numbers while pairs are counted
SLICE_BYTES = 2 << 20
MARK = np.uint64(0x5851F42D4C957F2D)  # stands before the first word of a text and after the last


class Said(NamedTuple):
    """Each word of a batch (the mark first in each text), the pair it forms with the next one, and its text."""

    words: np.ndarray
    following: np.ndarray
    text: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        return (self.words << np.uint64(1) | self.words >> np.uint64(63)) ^ self.following


def _said(texts: pa.Array) -> Said:
    """Texts without words say nothing."""
    found = hash_words(texts)
    counts = found.end - found.first
    sizes = np.where(counts > 0, counts + 1, 0)
    text = np.repeat(np.arange(len(counts)), sizes)
    begins = (np.cumsum(sizes) - sizes)[sizes > 0]
    words = np.full(len(text), MARK)
    is_word = np.ones(len(text), bool)
    is_word[begins] = False
    words[is_word] = found.hashes
    following = np.append(words[1:], MARK)[:len(words)]  # the next text begins with the mark that ends this one
    return Said(words, following, text)


def _counts(docs: DataFrame, names: list[str], terms: Callable[[Said], tuple[np.ndarray, list[np.ndarray], np.ndarray]]) -> DataFrame:
    """How often each term occurs in target and background texts.

    ``docs`` has text and the flags target and background.  ``terms`` gives the
    id of every term that is said, its values for the columns ``names``, and its text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags, at = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("target", "background")], 0
            for part in slices(batch.column("text"), SLICE_BYTES):
                ids, keys, text = terms(_said(part))
                _, first, place = np.unique(ids, return_index=True, return_inverse=True)
                sums = [np.bincount(place, flag[at + text], len(first)).astype(np.int64) for flag in flags]
                at += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(k[first].view(np.int64)) for k in keys] + [pa.array(n) for n in sums],
                                                 [*names, "target", "background"])

    counted = docs.select("text", "target", "background").mapInArrow(
        count, f"{', '.join(f'{name} long' for name in names)}, target long, background long")
    return counted.groupBy(*names).agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def _repeated_pairs(docs: DataFrame, vocabulary: DataFrame, numbered: int = NUMBERED) -> DataFrame:
    """Pairs of words that a model saw twice, with their counts; few have a word beyond the vocabulary.

    Most pairs of a corpus occur once, so it is their shuffle that takes space.
    Tasks leave out what a bitmap of the vocabulary rules out, and the most
    frequent words are shuffled as small numbers, which compress well.
    """
    bits = _bitmap(vocabulary.select(F.col("word").alias("id")))
    frequent = vocabulary.orderBy(F.desc(F.col("target") + F.col("background")), "word").limit(numbered).select("word").toArrow()
    common = np.sort(frequent["word"].to_numpy().view(np.uint64))

    def within(said: Said) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        words = np.append(said.words, MARK)
        known = _may_hold(bits, words)
        both = known[:-1] & known[1:]
        place = np.minimum(np.searchsorted(common, words), len(common) - 1)
        short = np.where(common[place] == words, place.astype(np.uint64), words)
        return said.pairs[both], [short[:-1][both], short[1:][both]], said.text[both]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [batch.column(name).to_numpy().view(np.uint64) for name in ("before", "word")]
            words = [np.where(s < len(common), common[np.minimum(s, len(common) - 1).astype(np.int64)], s) for s in short]
            yield pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)) for w in words] + batch.columns[2:], batch.schema.names)

    counted = _counts(docs, ["before", "word"], within).where(F.greatest("target", "background") >= LEAST)
    return counted.mapInArrow(restore, counted.schema)


class Model(NamedTuple):
    """What each known word or pair adds to a text's loss difference (id, n, loss), and what any word does."""

    terms: DataFrame
    each_word: float


def learn(docs: DataFrame, weight: float = 10.0) -> Model | None:
    """Count both models over whole texts; None if the target says nothing.

    A model expects a word after another as often as it saw the pair, backed by
    ``weight`` imagined words drawn from its single words.  Pairs that neither
    model saw twice count as unseen, and so do pairs with a word beyond the
    vocabulary.
    """
    words = saved(_counts(docs, ["word"], lambda said: (said.words, [said.words], said.text)), "words")
    known = F.col("target") >= LEAST
    sums = words.agg(F.count_if(known).alias("words"), *[F.sum(name).alias(name) for name in ("target", "background")],
                     *[F.sum(F.when(~known, F.col(name))).alias(f"other_{name}") for name in ("target", "background")]).first()
    if not sums.target:
        return None
    size = sums.words + 1

    def single(name: str, n: Column) -> Column:
        return (n + 1) / F.lit(float(sums[name] + size))

    def by_itself(target: Column, background: Column) -> Column:
        """The loss of a word less what it saves the next word as its context."""
        return (F.log(single("background", background) / single("target", target))
                - F.log((background + weight) / (target + weight)))

    def other(name: str) -> float:
        return float(sums[f"other_{name}"] or 0)

    each_word = (math.log((other("background") + 1) / (sums.background + size) * (sums.target + size) / (other("target") + 1))
                 - math.log((other("background") + weight) / (other("target") + weight)))
    t, b = F.col("target").cast("double"), F.col("background").cast("double")
    vocabulary = words.where(known)
    of_words = vocabulary.select(F.col("word").alias("id"), (F.col("target") + F.col("background")).alias("n"),
                                 (by_itself(t, b) - each_word).alias("loss"))
    chance = vocabulary.select("word", (weight * single("target", t)).alias("target_chance"),
                               (weight * single("background", b)).alias("background_chance"))
    pairs = (_repeated_pairs(docs, vocabulary).join(chance, "word")
             .join(vocabulary.select(F.col("word").alias("before")), "before"))
    rotated = F.expr("(shiftleft(before, 1) | shiftrightunsigned(before, 63)) ^ word")
    of_pairs = pairs.select(rotated.alias("id"), (F.col("target") + F.col("background")).alias("n"),
                            (F.log1p(b / F.col("background_chance")) - F.log1p(t / F.col("target_chance"))).alias("loss"))
    return Model(saved(of_words.unionByName(of_pairs), "terms"), each_word)


def _bitmap(terms: DataFrame) -> np.ndarray:
    """A bit for each value of the first 26 bits of an id, set if a term has it: 8 MB however many terms there are."""
    rows = (terms.groupBy(F.expr("shiftrightunsigned(id, 44)").alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(id, 38) & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << 20, np.uint64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _may_hold(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each id's bit."""
    bit = ids >> np.uint64(38)
    return bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0


def score_documents(docs: DataFrame, target: Column, *, size: Column | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Cross-entropy difference of every document: doc_id, n_words and score (lower: more like the target).

    ``docs`` has doc_id and text, and ``target`` is a condition on its rows.  The
    background is drawn by a hash of the texts, so that both models learn from
    about as many bytes.  Texts without words score 0, and so does everything if
    the target has none.  Rows that repeat a doc_id are scored as one text.

    ``size`` is a text's length in bytes.  Where ``target`` comes from a join, a
    column computed before it spares moving all texts just to measure them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = F.octet_length("text") if size is None else size
    docs = docs.select("doc_id", "text", F.coalesce(target, F.lit(False)).alias("target"), size.alias("size"))
    bytes_of = docs.agg(F.sum("size").alias("all"), F.sum(F.when(F.col("target"), F.col("size"))).alias("target")).first()
    share = (bytes_of.target or 0) / (bytes_of["all"] or 1)
    drawn = F.coalesce(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)), F.lit(False))
    training = docs.withColumn("background", drawn).where("target OR background").select("text", "target", "background")
    model = learn(saved(training, "training"))
    if model is None:
        terms, each_word, total = docs.sparkSession.createDataFrame([], "id long, n long, loss double"), 0.0, 0
    else:
        terms, each_word, total = *model, model.terms.agg(F.sum("n")).first()[0]
    is_frequent = F.col("n") * frequent > total
    held = terms.where(is_frequent).orderBy("id").toArrow()
    ids, losses = held["id"].to_numpy(), np.append(held["loss"].to_numpy(), 0.0)
    bits = _bitmap(terms.where(~is_frequent))

    def found(part: pa.Array) -> tuple[Said, np.ndarray, np.ndarray, np.ndarray]:
        """What a slice says; its terms' ids and texts; and each one's place among the held terms, or the last."""
        said = _said(part)
        terms = np.append(said.words, said.pairs).view(np.int64)
        place = np.searchsorted(ids, terms)
        hit = place < len(ids)
        hit[hit] = ids[place[hit]] == terms[hit]
        return said, terms, np.append(said.text, said.text), np.where(hit, place, len(ids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), SLICE_BYTES):
                said, _, text, place = found(part)
                tokens = np.bincount(said.text, minlength=len(part))
                loss = np.bincount(text, losses[place], len(part)) + each_word * tokens
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), pa.array(np.maximum(tokens - 1, 0)),
                                                  pa.array(tokens), pa.array(loss)], ["doc_id", "n_words", "tokens", "loss"])
                at += len(part)

    def rarer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), SLICE_BYTES):
                _, terms, text, place = found(part)
                open_ = (place == len(ids)) & _may_hold(bits, terms.view(np.uint64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text[open_] + at)), pa.array(terms[open_])],
                                                 ["doc_id", "id"])
                at += len(part)

    texts, none = docs.select("doc_id", "text"), F.lit(0).cast("long")
    summed = texts.mapInArrow(add_up, f"doc_id {kind}, n_words long, tokens long, loss double")
    rest = (texts.mapInArrow(rarer, f"doc_id {kind}, id long").join(terms.where(~is_frequent), "id")
            .select("doc_id", none.alias("n_words"), none.alias("tokens"), "loss"))
    return (summed.unionByName(rest).groupBy("doc_id")
            .agg(F.sum("n_words").alias("n_words"), F.sum("tokens").alias("tokens"), F.sum("loss").alias("loss"))
            .select("doc_id", "n_words", F.when(F.col("tokens") > 0, F.col("loss") / F.col("tokens")).otherwise(0.0).alias("score")))
