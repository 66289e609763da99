"""The documents that best match each of a set of queries, by weighted words.

A score is a sum over a query's terms of the term's weight times its impact in
the document, so the scores of many queries and documents are a product of two
matrices.  Tasks multiply dense tiles of them: queries by terms, restricted to
the terms that the queries have, and terms by documents.  Weights and impacts
are whole numbers, and sums of products stay below 2**53 within a tile, so
multiplying in floating point is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import saved

BLOCK_BYTES = 4 << 20  # query texts whose terms a task holds at once
MAX_IMPACT = 1_000_000
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order, repeats included."""
    return text.translate(TERM_BYTES).split() if text else []


class TileSize(NamedTuple):
    """The most queries, terms and documents that are multiplied at once."""

    queries: int = 256
    terms: int = 4096
    documents: int = 1024


class Queries(NamedTuple):
    """Queries by number: their ids, and the numbers of each one's terms (from 1), end to end."""

    ids: pa.Array
    vocabulary: dict[bytes, int]
    terms: np.ndarray
    bounds: np.ndarray


def read_queries(items: pa.Table) -> Queries:
    """Number the terms of all queries.  Rows with the same id are one query."""
    terms_of: dict[object, set[bytes]] = {}
    for item, text in zip(items["item_id"].to_pylist(), items["text"].cast(pa.binary()).to_pylist()):
        terms_of.setdefault(item, set()).update(terms(text))
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*terms_of.values())), 1)}
    numbers = [sorted(vocabulary[term] for term in found) for found in terms_of.values()]
    return Queries(pa.array(list(terms_of), items["item_id"].type), vocabulary,
                   np.array([k for found in numbers for k in found], np.int64),
                   np.append(0, np.cumsum([len(found) for found in numbers])).astype(np.int64))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """How many terms each whole text has (n), which known ones, and how often.  A text without terms is left out."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = terms(text.as_py())
                sizes.append(len(words))
                found.append(Counter(filter(None, map(vocabulary.get, words))))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                "terms": pa.array([list(c) for c in found], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))})

    return (docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<int>")
            .where("n > 0"))


def impacts(counts: np.ndarray, saturation: np.ndarray) -> np.ndarray:
    """What a term adds to a score per weight: more with each occurrence, less in long documents, below MAX_IMPACT."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * saturation)


class Tile(NamedTuple):
    """Weights of some queries (rows) for some terms (columns), and the column of each term of the vocabulary, or -1."""

    weights: np.ndarray
    column: np.ndarray


def query_tiles(queries: Queries, weight: np.ndarray, first: int, size: TileSize) -> list[Tile]:
    """Tiles of the queries from number ``first`` on, over only the terms that these have.

    Each has so few terms that no sum of weights times impacts reaches 2**53.
    """
    bounds = queries.bounds[first:first + size.queries + 1]
    held = queries.terms[bounds[0]:bounds[-1]]
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    used = np.unique(held)
    width = min(size.terms, (2**53 - 1) // (MAX_IMPACT * max(int(weight.max()), 1)))
    tiles = []
    for a in range(0, len(used), width):
        column = np.full(len(weight), -1)
        column[used[a:a + width]] = np.arange(len(used[a:a + width]))
        here = column[held] >= 0
        weights = np.zeros((len(bounds) - 1, len(used[a:a + width])))
        weights[row[here], column[held[here]]] = weight[held[here]]
        tiles.append(Tile(weights, column))
    return tiles


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest positive scores of each row.  Of equal ones the first columns count."""
    least = np.ones((len(scores), 1), np.int64)
    if scores.shape[1] > k:
        least = np.maximum(np.partition(scores, -k, axis=1)[:, -k, None], 1)
    row, column = np.nonzero(scores >= least)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def search(docs: DataFrame, items: DataFrame, k: int = 10, *, tile: TileSize = TileSize(),
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rank all documents for each query, and return the ``k`` best that share a term with it.

    ``items`` has item_id and text; rows with the same id are one query with the
    terms of all.  Returns item_id, rank (from 1), doc_id and score.  Equal
    scores are ranked by doc_id, NULL first.  A NULL text has no terms.

    Documents are read once for each ``block_bytes`` of query texts.  Scoring
    them for so many queries takes far longer than reading them.
    """
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes) or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        best = _search_block(docs, read_queries(part.toArrow()), items.schema["item_id"].dataType.simpleString(), k, tile)
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: Queries, item_type: str, k: int, tile: TileSize) -> DataFrame:
    counted = saved(term_counts(docs, queries.vocabulary), "terms")
    corpus = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(queries.vocabulary) + 1, np.int64)  # documents that hold each term
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[found["term"].to_numpy()] = found["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In the order of their ids, so that of equal scores the first one counts.
            batch = batch.take(pc.sort_indices(batch.column("doc_id"), null_placement="at_start"))
            for first in range(0, len(queries.ids), tile.queries):
                tiles = query_tiles(queries, weight, first, tile)
                for at in range(0, len(batch), tile.documents):
                    scores = _scores(tiles, batch.slice(at, tile.documents), corpus)
                    row, column = best_columns(scores, k)
                    yield pa.RecordBatch.from_arrays(
                        [queries.ids.take(pa.array(row + first)), batch.column("doc_id").take(pa.array(column + at)),
                         pa.array(scores[row, column])], ["item_id", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(rank, f"item_id {item_type}, doc_id {doc_type}, score long")


def _scores(tiles: list[Tile], batch: pa.RecordBatch, corpus) -> np.ndarray:
    """Scores of each query (row) for each document of the batch (column)."""
    terms, counts = (batch.column(name).flatten().to_numpy() for name in ("terms", "counts"))
    document = pc.list_parent_indices(batch.column("terms")).to_numpy()
    lengths = [10 + 90 * n * corpus.documents // corpus.terms for n in batch.column("n").to_pylist()]
    values = impacts(counts.astype(np.int64), np.array(lengths, np.int64)[document])
    total = 0
    for tile in tiles:
        column = tile.column[terms]
        here = column >= 0
        dense = np.zeros((tile.weights.shape[1], len(batch)))
        dense[column[here], document[here]] = values[here]
        total = total + (tile.weights @ dense).astype(np.int64)
    return total if tiles else np.zeros((0, len(batch)), np.int64)
