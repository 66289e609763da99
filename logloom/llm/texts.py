"""Text columns as Arrow buffers, and bounded samples of labelled texts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Utf8(NamedTuple):
    """The UTF-8 bytes of a batch of texts, end to end, with each text's place."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def utf8(column: pa.Array) -> Utf8:
    """View a string column without copying its text.  NULL becomes an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Utf8(raw, ends[:-1], np.diff(ends))


def slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Split a column so that each slice holds about ``max_bytes`` of text, one text at least."""
    sizes = utf8(column).lengths
    part = (np.cumsum(sizes) - sizes) // max_bytes
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=np.iinfo(np.int64).max))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield column.slice(a, b - a)


def fold(id_column: Column, folds: int) -> Column:
    """The cross-validation fold of a row: crc32 of its id as text, modulo ``folds`` (NULL: 0)."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *, per_class: int,
                    max_chars: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels to fit a classifier on, brought to Spark's driver.

    The sample is bounded: the ``per_class`` labelled rows of each class whose
    ids hash lowest, without texts longer than ``max_chars``.  ``labels`` should
    hold only rows that may be learned from.  Rows whose label or text is NULL
    are left out.
    """
    hashed = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_y"))
    rows = None
    for value in (0, 1):
        chosen = (hashed.where(F.col("_y") == value)
                  .orderBy(F.xxhash64("_id"), "_id").limit(per_class))
        rows = chosen if rows is None else rows.unionByName(chosen)
    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    found = (texts.where(F.length("_text") <= max_chars)
             .join(F.broadcast(rows), "_id").select("_id", "_text", "_y").toArrow())
    order = sorted(zip(found["_id"].to_pylist(), found["_text"].to_pylist(), found["_y"].to_pylist()))
    return [text for _, text, _ in order], np.array([y for *_, y in order], np.int64)


def without_copies(texts: list[str], words: int = 4) -> list[int]:
    """Places of the texts in a sample that are not near copies of earlier ones.

    Repeated texts would make whatever they say look frequent.  Near copies
    most likely share the lowest or the highest hash of their word runs.
    """
    seen: set[int] = set()
    kept = []
    for i, text in enumerate(texts):
        split = text.split()
        hashes = [zlib.crc32(" ".join(split[k:k + words]).encode()) for k in range(max(1, len(split) - words + 1))]
        marks = {min(hashes), max(hashes)}
        if seen.isdisjoint(marks):
            kept.append(i)
        seen |= marks
    return kept
