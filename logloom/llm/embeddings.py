"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection; vectors close to a split go to both sides.  Vectors are compared
within the leaves of every tree.  A large leaf, such as one that holds many
near copies, is cut into blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import components
from logloom.llm.storage import saved

SPILL = 0.16  # half-width of the zone that goes to both sides, times the root of the dimension
MAX_SPILL = math.sqrt(2) - 1  # a split that sends a larger share to both sides saves no comparisons


class Tree(NamedTuple):
    """One random direction per level and one threshold per node; node n has children 2n+1 and 2n+2."""

    directions: np.ndarray
    thresholds: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow(sample: np.ndarray, depth: int, seed: int) -> Tree:
    """Split a sample at medians.  Nodes that it does not reach split at the threshold of their parent's level.

    A node whose vectors lie too close together to be split passes all of them
    on to its first child.
    """
    rng = np.random.default_rng(seed)
    directions = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
    directions = np.vstack([directions] * (depth // len(directions) + 1))[:depth]
    thresholds = np.zeros((1 << depth) - 1)
    node = np.zeros(len(sample), np.int64)
    for level in range(depth):
        projected = sample @ directions[level]
        first = (1 << level) - 1
        thresholds[first:2 * first + 1] = np.median(projected)
        medians = pd.Series(projected).groupby(node).median()
        thresholds[medians.index] = medians.to_numpy()
        spilled = pd.Series(np.abs(projected - thresholds[node]) <= SPILL / math.sqrt(sample.shape[1])).groupby(node).mean()
        thresholds[spilled.index[spilled > MAX_SPILL]] = np.inf
        node = 2 * node + 1 + (projected > thresholds[node])
    return Tree(directions, thresholds)


def leaves(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``vectors`` and the leaves they are in; rows near a split are in several."""
    margin = SPILL / math.sqrt(vectors.shape[1])
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for direction in tree.directions:
        beyond = (vectors @ direction)[row] - tree.thresholds[node]
        left, right = beyond <= margin, beyond > -margin
        row, node = np.append(row[left], row[right]), np.append(2 * node[left] + 1, 2 * node[right] + 2)
    return row, node


def near_duplicate_vectors(table: DataFrame, *, threshold: float = 0.95, trees: int = 6, leaf_rows: int = 256,
                           sample_rows: int = 20_000, max_depth: int = 16, block_rows: int = 16_384) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more.

    ``table`` has vec_id and vec.  Returns per row vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id reachable) and
    kept (vec_id = component_id).  A vector that is NULL, zero or of an unusual
    dimension, or holds NULL or non-finite components, links with nothing;
    neither does one with a NULL vec_id, which is kept.

    Trees grow on at most ``sample_rows`` vectors; all vectors are indexed.
    Equal vectors are one class, which is compared once.  Leaves are compared in
    blocks of at most ``block_rows``, and only counts and one link per linked
    vector leave a comparison, never its pairs.
    """
    content = F.struct(F.xxhash64("vec").alias("x"), F.xxhash64(F.lit(1), "vec").alias("y"))
    fine = F.col("vec_id").isNotNull() & F.exists("vec", lambda x: x != 0) & F.forall(
        "vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    precision = np.float32 if table.schema["vec"].dataType.simpleString() == "array<float>" else np.float64
    vectors = table.select("vec_id", F.col("vec").cast("array<double>").alias("vec"))
    usual = vectors.where(fine).groupBy(F.size("vec").alias("d")).count().orderBy(F.desc("count"), "d").first()
    size = usual["d"] if usual else 0
    vectors = vectors.withColumn("content", F.when(fine & (F.size("vec") == size), content))
    classes = saved(vectors.where("content IS NOT NULL").groupBy("content")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("vec").alias("vec")), "classes")
    count = classes.count()
    found = _links(classes, count, size, precision, threshold, trees, leaf_rows, sample_rows, max_depth, block_rows)
    links = found.groupBy("id").agg(F.sum("others").alias("others"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    known = (classes.select("content", "id", "n").join(links, "id", "left").join(groups, "id", "left")
             .select("content", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id", "content").join(known, "content", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _links(classes: DataFrame, count: int, size: int, precision: type, threshold: float, trees: int, leaf_rows: int,
           sample_rows: int, max_depth: int, block_rows: int) -> DataFrame:
    """Links of each class: id, others (vectors linked directly) and root (a class that it is connected with).

    A class may have several rows, whose ``others`` add up.
    """
    kind = classes.schema["id"].dataType.simpleString()
    depth = min(max_depth, max(0, math.ceil(math.log2(max(1, count) / leaf_rows))))
    forest: list[Tree] = []
    if depth:
        chosen = classes.orderBy(F.xxhash64("id")).limit(sample_rows).select("vec").toArrow()
        sample = unit(_matrix(chosen["vec"].combine_chunks(), size))
        forest = [grow(sample, depth, seed) for seed in range(trees)]

    def places(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves of all trees that they are in, in order."""
        if not forest:
            return np.arange(len(vectors)), np.zeros(len(vectors), np.int32)
        vectors = unit(vectors)
        found = [leaves(tree, vectors) for tree in forest]
        row = np.concatenate([row for row, _ in found])
        leaf = np.concatenate([leaf + (number << depth + 1) for number, (_, leaf) in enumerate(found)])
        order = np.lexsort((leaf, row))
        return row[order], leaf[order].astype(np.int32)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf, rows = np.unique(places(_matrix(batch.column("vec"), size))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(rows)], ["leaf", "n"])

    # Larger blocks for more vectors, so that the copies of a leaf's rows stay few.
    block = min(block_rows, max(4 * leaf_rows, count // 64))
    large = (classes.select("vec").mapInArrow(measure, "leaf int, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
             .where(F.col("n") > block).toArrow())
    blocks = np.ones(max(1, trees << depth + 1), np.int32)
    blocks[large["leaf"].to_numpy()] = -(-large["n"].to_numpy() // block)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vec"), size)
            row, leaf = places(vectors)
            first = np.searchsorted(row, row)
            before = pa.array([leaf[a:b].tobytes() for b, a in enumerate(first)], pa.binary())
            codes = pa.array([v.tobytes() for v in vectors.astype(precision)], pa.binary())
            own, copies = batch.column("hash").to_numpy()[row] % blocks[leaf], blocks[leaf]
            ends = np.cumsum(copies)
            for at in range(0, ends[-1], 20_000):
                copy = np.arange(at, min(at + 20_000, ends[-1]))
                place = np.searchsorted(ends, copy, side="right")
                other, mine = copy - ends[place] + copies[place], own[place]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf[place]), pa.array(np.minimum(mine, other)), pa.array(np.maximum(mine, other)), pa.array(mine),
                     batch.column("id").take(pa.array(row[place])), batch.column("n").take(pa.array(row[place])),
                     codes.take(pa.array(row[place])), before.take(pa.array(place))],
                    ["leaf", "low", "high", "block", "id", "n", "vec", "before"])

    dealt = classes.select("id", "n", "vec", F.xxhash64("id").alias("hash")).mapInArrow(
        deal, f"leaf int, low long, high long, block long, id {kind}, n long, vec binary, before binary")
    return saved(dealt.groupBy("leaf", "low", "high").applyInPandas(
        lambda rows: _compare(rows, size, precision, threshold), f"id {kind}, root {kind}, others long"), "links")


def _compare(rows: pd.DataFrame, size: int, precision: type, threshold: float) -> pd.DataFrame:
    """Links between two blocks of a leaf, or within one, of vectors that met in no earlier leaf."""
    vectors = unit(np.frombuffer(b"".join(rows["vec"]), precision).reshape(-1, size).astype(np.float64))
    single, slack = vectors.astype(np.float32), 1.2e-7 * (size + 4)  # how far single precision may be off
    before = [np.frombuffer(b, np.int32) for b in rows["before"]]
    n, low, high = rows["n"].to_numpy(), rows["low"].iloc[0], rows["high"].iloc[0]
    left, right = (np.flatnonzero(rows["block"] == k) for k in (low, high))
    others, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for at in range(0, len(left), 1024):
        for to in range(at if low == high else 0, len(right), 1024):
            a, b = left[at:at + 1024], right[to:to + 1024]
            cosine = single[a] @ single[b].T
            close = cosine >= threshold
            i, j = np.nonzero(np.abs(cosine - threshold) <= slack)
            step = max(1, (1 << 22) // size)
            for k in range(0, len(i), step):
                x, y = i[k:k + step], j[k:k + step]
                close[x, y] = (vectors[a[x]] * vectors[b[y]]).sum(axis=1) >= threshold
            if low == high and at == to:
                close = np.triu(close, 1)
            i, j = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
            if not len(i):
                continue
            a, b = a[i], b[j]
            close = close[np.ix_(i, j)] & ~_share_a_leaf([before[k] for k in a], [before[k] for k in b])
            others[a] += close @ n[b]
            others[b] += n[a] @ close
            while (apart := close & (root[a][:, None] != root[b])).any():
                i = np.flatnonzero(apart.any(axis=1))
                for x, y in zip(a[i], b[apart[i].argmax(axis=1)]):
                    if root[x] != root[y]:
                        root[root == root[y]] = root[x]
    linked = np.flatnonzero(others)
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"id": ids[linked], "root": ids[root[linked]], "others": others[linked]})


def _share_a_leaf(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Which of the leaf lists ``a`` have a leaf in common with which of ``b``."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))

    def marks(lists: list[np.ndarray]) -> np.ndarray:
        row, leaf = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists)
        known = np.isin(leaf, shared)
        marked = np.zeros((len(lists), len(shared)), np.float32)
        marked[row[known], np.searchsorted(shared, leaf[known])] = 1
        return marked

    return marks(a) @ marks(b).T > 0
