"""Near-duplicate documents by BagMinHash signatures and exact multiset overlap.

A document is the multiset of its five-word shingles.  BagMinHash (Ertl, 2018)
lets each shingle start Poisson processes over its weight; the first point to
reach a register decides it, so two documents agree in a register with the
probability of their weighted Jaccard similarity.  Documents that agree in a
whole band of registers are candidates, and their true overlap decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import components
from logloom.llm.hashing import BASE, hash_words, mix, shingles
from logloom.llm.storage import saved
from logloom.llm.texts import slices

SHINGLE = 5
BANDS, ROWS = 24, 5  # a pair of similarity 0.8 shares a band with probability 0.99993
REGISTERS = BANDS * ROWS


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BagMinHash registers of each text, how many shingles it has, and a hash of them all."""
    found = shingles(hash_words(texts), SHINGLE)
    size = np.bincount(found.text, minlength=len(texts))
    total = np.append(np.uint64(0), np.cumsum(mix(found.hashes + np.uint64(1))))
    content = total[np.cumsum(size)] - total[np.cumsum(size) - size]
    # Weights: how often each text repeats each shingle.
    order = np.lexsort((found.hashes, found.text))
    shingle, text = found.hashes[order], found.text[order]
    new = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])))[:len(order)]
    weight = np.diff(np.append(new, len(order)))
    # Weights are discretised in intervals (0, 1], (1, 2], (2, 4], (4, 8] ...: one process in each.
    levels = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 2))).astype(np.int64) + 1, 1)
    item = np.repeat(np.arange(len(new)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    seed = mix(shingle[new][item] + level.astype(np.uint64) * np.uint64(BASE))
    text, rate = text[new][item], np.where(level > 0, 2.0 ** (level - 1), 1.0)
    reached = (weight[item] - np.where(level > 0, rate, 0)) / rate  # share of the interval below the weight

    registers = np.full((len(texts), REGISTERS), np.inf)
    until = REGISTERS * (np.log(REGISTERS) + 1) / np.maximum(size, 1)
    time, turn = np.zeros(len(item)), np.zeros(len(item), np.uint64)

    def advance(live: np.ndarray) -> np.ndarray:
        """Move processes on to their next point; returns the random bits that place it."""
        turn[live] += np.uint64(1)
        bits = mix(seed[live] + turn[live] * np.uint64(BASE))
        time[live] -= np.log(((bits >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52) / rate[live]
        return bits

    place = advance(np.arange(len(item)))
    pending = np.arange(len(item))
    while len(pending):
        live = pending[time[pending] <= until[text[pending]]]
        while len(live):
            at = (place[live] & np.uint64(0xFFF)).astype(np.int64) * REGISTERS >> 12
            partial = reached[live] < 1
            hit = np.ones(len(live), bool)
            hit[partial] = (mix(place[live[partial]]) >> np.uint64(12)) * 2.0 ** -52 < reached[live[partial]]
            np.minimum.at(registers.reshape(-1), text[live[hit]] * REGISTERS + at[hit], time[live[hit]])
            place[live] = advance(live)
            live = live[time[live] <= until[text[live]]]
        # A register that no point has reached yet needs a longer look at its text.
        unfilled = np.isinf(registers).any(axis=1) & (size > 0)
        until[unfilled] *= 1.6
        pending = np.flatnonzero(unfilled[text])
    return registers, size, content


def _sketch(docs: DataFrame) -> DataFrame:
    """Per document with at least one word: its id, a hash of its shingles, their number, and its band hashes."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), 1 << 20):
                registers, size, content = signatures(part)
                bands = np.zeros((len(part), BANDS), np.uint64)
                bits = registers.view(np.uint64).reshape(len(part), BANDS, ROWS)
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(BASE) + bits[:, :, k])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                keep = np.flatnonzero(size)
                offsets = pa.array(np.arange(len(keep) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(keep + at)), pa.array(content[keep].view(np.int64)),
                     pa.array(size[keep]), pa.ListArray.from_arrays(offsets, pa.array(bands[keep].ravel()))], ["doc_id", "content", "size", "bands"])
                at += len(part)

    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, content long, size long, bands array<long>")


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets, given as sorted arrays."""
    if not len(a) or not len(b):
        return 0.0
    values, counts = np.unique(a, return_counts=True)
    low, high = np.searchsorted(b, values), np.searchsorted(b, values, side="right")
    shared = np.minimum(counts, high - low).sum()
    return shared / (len(a) + len(b) - shared)


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts overlap by the threshold at least."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    kind = pairs.schema["a"].dataType.simpleString()

    def shingle_sets(column: pa.Array) -> list[np.ndarray]:
        distinct = column.dictionary_encode()  # a text is in many pairs of its group
        found = shingles(hash_words(distinct.dictionary), SHINGLE)
        ends = np.cumsum(np.bincount(found.text, minlength=len(distinct.dictionary)))
        sets = [np.sort(part) for part in np.split(found.hashes, ends[:-1])]
        return [sets[i] for i in distinct.indices.to_pylist()]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                close = [overlap(a, b) >= threshold for a, b in
                         zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")))]
                yield part.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(verify, f"a {kind}, b {kind}"))


def _shingle_items(texts: DataFrame) -> DataFrame:
    """Each document's shingles as a plain set: the second time a shingle occurs is an item of its own."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), 1 << 20):
                found = shingles(hash_words(part), SHINGLE)
                order = np.lexsort((found.hashes, found.text))
                shingle, text = found.hashes[order], found.text[order]
                new = np.append(True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1]))[:len(order)]
                place = np.arange(len(order))
                turn = place - np.maximum.accumulate(np.where(new, place, 0))
                items = mix(shingle + turn.astype(np.uint64) * np.uint64(BASE)).view(np.int64)
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(part)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.ListArray.from_arrays(pa.array(ends), pa.array(items))],
                    ["doc_id", "items"])
                at += len(part)

    return texts.select("doc_id", "text").mapInArrow(split, f"doc_id {kind}, items array<long>")


def _links_within(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links from each asking row to rows of its band that belong to other components, one for each component."""
    sizes = rows["items"].map(len).to_numpy()
    row = np.repeat(np.arange(len(rows)), sizes)
    bands = rows["band"].to_numpy().view(np.uint64)
    keys = mix(np.concatenate(rows["items"].to_numpy()).view(np.uint64) + bands[row] * np.uint64(BASE))
    asking, docs, component = (rows[c].to_numpy() for c in ("asking", "doc_id", "component"))
    target = np.flatnonzero(~asking[row])
    target = target[np.argsort(keys[target], kind="stable")]
    known, owner = keys[target], row[target]
    ends = np.cumsum(sizes)
    links = []
    for i in np.flatnonzero(asking):
        own = np.sort(keys[ends[i] - sizes[i]:ends[i]])
        low, high = np.searchsorted(known, own), np.searchsorted(known, own, side="right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[at], minlength=len(rows))
        close = np.flatnonzero(shared >= threshold * (sizes[i] + sizes - shared))
        close = close[(shared[close] > 0) & (component[close] != component[i])]
        links.extend((docs[i], docs[k]) for k in close[np.unique(component[close], return_index=True)[1]])
    return pd.DataFrame(links, columns=["a", "b"])


def _unconnected(buckets: DataFrame, texts: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links between documents that share a bucket but no component yet.

    ``buckets`` has band, doc_id, size and component.  Within a bucket, the
    documents outside its largest component ask all others.  Both sides are cut
    into blocks of about ``block`` shingles, so a large bucket is spread over
    many tasks, and only links leave a task, never its pairs.
    """
    parts = buckets.groupBy("band", "component").agg(F.sum("size").alias("s"))
    load = saved(parts.groupBy("band").agg(
        F.max(F.struct("s", "component")).alias("main"), F.sum("s").alias("all"))
        .select("band", F.col("main.component").alias("main"), F.ceil(F.col("all") / block).alias("targets"),
                F.ceil((F.col("all") - F.col("main.s")) / block).alias("askers"), "all"), "load")
    total = load.agg(F.sum(F.col("all") * (F.col("askers") + 1))).first()[0] or 0
    dealt = buckets.join(load, "band")

    def side(rows: DataFrame, asking: bool, own: str, other: str) -> DataFrame:
        return rows.select("band", "doc_id", "component", F.lit(asking).alias("asking"),
                           F.pmod(F.xxhash64("doc_id"), own).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    sides = side(dealt, False, "targets", "askers").unionByName(
        side(dealt.where("component <> main"), True, "askers", "targets"))
    task = F.pmod(F.xxhash64("band", "targets", "askers"), F.lit(total // block + 1))
    kind = buckets.schema["doc_id"].dataType.simpleString()
    return (sides.select("band", "doc_id", "component", "asking", task.alias("task")).join(_shingle_items(texts), "doc_id")
            .groupBy("task").applyInPandas(lambda rows: _links_within(rows, threshold), f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, *, threshold: float = 0.8, max_broadcast_ids: int = 500_000,
                    block_shingles: int = 250_000) -> DataFrame:
    """Group documents connected by a multiset overlap of ``threshold`` or more.

    Returns one row per document: doc_id, group_id (the smallest doc_id of its
    group) and kept (whether it is that document).  Documents without words are
    alone in their groups, and so are rows whose doc_id is NULL.  Rows repeating
    a doc_id yield one row each.

    Texts that are equal word by word are grouped first and compared once.  In
    each bucket of a band, all documents are compared with one of them, the
    pivot, which connects most groups.  What it leaves unconnected is compared
    in full, in blocks of ``block_shingles``; no pair is skipped.
    """
    ids = docs.select("doc_id")
    sketches = saved(_sketch(docs.where("doc_id IS NOT NULL")), "sketches")
    # Texts with the same shingles are copies; the first of them stands for all.
    copies = sketches.select("doc_id", "content", F.xxhash64("bands").alias("bands"))
    first = copies.groupBy("content", "bands").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copy_links = saved(copies.join(first.where("n > 1"), ["content", "bands"]).where("doc_id <> first")
                       .select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "copies")
    single = sketches.join(copy_links.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_anti")
    rows = single.select("doc_id", "size", F.explode("bands").alias("band"))
    rank = F.struct(F.xxhash64("doc_id"), "doc_id")
    pivots = rows.groupBy("band").agg(F.count("*").alias("n"), F.min(rank).alias("pivot")).where("n > 1")
    rows = saved(rows.join(pivots.select("band", F.col("pivot.doc_id").alias("pivot")), "band"), "bands")

    candidates = rows.select("doc_id").distinct()
    texts = docs.select("doc_id", "text")
    # Small sets of ids travel to the texts; larger ones are joined by a shuffle.
    if candidates.count() <= max_broadcast_ids:
        candidates = F.broadcast(candidates)
    texts = saved(texts.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    pairs = saved(rows.where("doc_id <> pivot").select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b"))
                  .distinct(), "pairs")
    groups = components(copy_links.unionByName(_verified(pairs, texts, threshold)))
    labelled = (rows.drop("pivot").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("band"))
    buckets = saved(labelled.join(mixed, "band"), "buckets")
    links = saved(_unconnected(buckets, texts, threshold, block_shingles), "links")
    if not links.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))
    group = F.coalesce("component", "doc_id")
    return (ids.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", group.alias("group_id"), F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept")))
