"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt into partitions of bounded size, and each packs its own by
best-fit decreasing.  Full sequences are final.  The documents of sequences
with room left are pooled: dual-feasible functions give a lower bound on how
many sequences they need.  While there are more than that, the partitions
exchange these documents and pack them again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.storage import saved
from logloom.llm.texts import slices, utf8
from logloom.llm.word_tokens import Encoder, WordTokens, cut

SLICE_BYTES = 1 << 20  # text that a task tokenises at once
OTHER, SPACE, LETTER, MARK = range(4)
#: ASCII bytes by kind.  A mark after a letter begins a token of its own; an apostrophe may not.
BYTE_KINDS = np.array([SPACE if chr(b) in " \t\n\v\f\r" else LETTER if chr(b).isalpha() else MARK if chr(b) in ".,;:!?*%&$#)"
                       else OTHER for b in range(128)] + [OTHER] * 128, np.uint8)
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@lru_cache(maxsize=1)
def _word_tokens(file: str) -> WordTokens:
    """A tokenizer that drops white space.  A Python worker keeps it from task to task."""
    tokenizer = Tokenizer.from_file(file)
    return WordTokens(Encoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], " \0 "))


def token_ids(words: WordTokens, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of whole texts as 32-bit integers, end to end with id 0 after each text, and their bounds."""
    batch = utf8(texts)
    low = batch.starts[0] if len(texts) else 0
    data, starts = batch.data[low:low + batch.lengths.sum()], batch.starts - low
    kind = BYTE_KINDS[data]
    begins = np.append((kind != SPACE) & (np.append(SPACE, kind[:-1])[:len(data)] == SPACE), True)
    if b"<|" not in data.tobytes():  # else there may be special tokens, which count whole and in their exact spelling
        begins[1:-1] |= (kind[:-1] == LETTER) & (kind[1:] == MARK)
        data = LOWER_CASE[data]
    begins[starts] = True
    begins = np.flatnonzero(begins)
    (ids, counts), = words.of(cut(data, begins))
    ends = np.append(0, np.cumsum(counts))[np.searchsorted(begins, starts + batch.lengths)]
    out = np.zeros(len(ids) + len(texts), "<u4")
    out[np.arange(len(ids)) + np.searchsorted(ends, np.arange(len(ids)), side="right")] = ids
    return out, np.append(0, ends + np.arange(1, len(texts) + 1))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids_crc32 per piece.  A NULL text
    is empty and has the one id that ends every document.
    """
    kind = docs.schema["doc_id"].dataType

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer_file)
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                ids, bounds = token_ids(words, texts)
                lengths = np.diff(bounds)
                number = -(-lengths // capacity)
                row = np.repeat(np.arange(len(texts)), number)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                length = np.minimum(capacity, lengths[row] - piece * capacity)
                first = bounds[row] + piece * capacity
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + at)), pa.array(piece.astype(np.int32)),
                     pa.array(piece * capacity), pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind.simpleString()}, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """No packing of ``counts`` items of each length needs fewer bins than this.

    A dual-feasible function maps sizes so that whatever fits into one bin
    still sums to 1 at most.  The sum over all items is thus a lower bound for
    each such function, and the best of several families is returned.
    """
    if not len(lengths):
        return 0
    order = np.argsort(lengths)
    x, n = lengths[order].astype(np.int64), counts[order].astype(np.float64)
    sums = [x @ n / capacity]
    # Round up what fills more than capacity - least, drop what is below least.
    upto, volume = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(n * x))
    least = x[x <= capacity // 2]
    low, high = np.searchsorted(x, least), np.searchsorted(x, capacity - least, side="right")
    sums.extend(upto[-1] - upto[high] + (volume[high] - volume[low]) / capacity)
    # Round sizes down to multiples of 1/k, but for exact multiples of 1/(k + 1).
    for k in range(1, 40):
        scaled = (k + 1) * x
        sums.append(np.where(scaled % capacity, scaled // capacity / k, x / capacity) @ n)
    return math.ceil(max(sums) - 1e-6)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, given in descending order, and the room left in each bin."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    nonempty = 0  # bit r is set while a bin has room for exactly r more
    room: list[int] = []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = nonempty >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[free].pop()
            if not by_room[free]:
                nonempty ^= 1 << free
        else:
            free, chosen = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = chosen, capacity - free
        room[chosen] = free - length
        if room[chosen]:
            by_room[room[chosen]].append(chosen)
            nonempty |= 1 << room[chosen]
    return bins, offsets, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int, *, partition_rows: int = 4096, max_exchanges: int = 5,
         tight: float = 1 / 256) -> DataFrame:
    """Assign every piece a place in a sequence of ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and columns that tell
    rows apart; all are returned with sequence_id and offset.  A sequence is
    final when at most the share ``tight`` of it is free.  The rest is
    exchanged until it meets its lower bound, an exchange no longer saves a
    sequence, or ``max_exchanges`` are done.  Equal rows may swap places.
    """
    columns = [c for c in pieces.columns]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def deal(df: DataFrame, groups: int, attempt: int) -> DataFrame:
        def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop(columns="_group").sort_values(["length", *columns], ascending=False, ignore_index=True)
            bins, offsets, room = best_fit_decreasing(rows["length"].to_numpy(), capacity)
            return rows.assign(sequence_id=(attempt << 59) + (key[0] << 16) + bins, offset=offsets,
                               _open=room[bins] > tight * capacity)

        group = F.pmod(F.xxhash64(F.lit(attempt), *columns), F.lit(groups))
        return (df.withColumn("_group", group).groupBy("_group")
                .applyInPandas(pack_group, f"{schema}, sequence_id long, offset long, _open boolean"))

    def needed(df: DataFrame) -> tuple[int, int, int]:
        """Rows, sequences and the lower bound on sequences, from one row per length."""
        by_length = df.groupBy("length").agg(F.count("*").alias("n"), F.count_if(F.col("offset") == 0).alias("bins"))
        found = by_length.toPandas()
        return (int(found["n"].sum()), int(found["bins"].sum()),
                lower_bound(found["length"].to_numpy(), found["n"].to_numpy(), capacity))

    pieces = saved(pieces, "pieces")
    packed = saved(deal(pieces, max(1, math.ceil(pieces.count() / partition_rows)), 0), "packed")
    final = [packed.where(~F.col("_open"))]
    loose = packed.where("_open")
    for attempt in range(1, max_exchanges + 1):
        rows, sequences, bound = needed(loose)
        if sequences <= bound:
            break
        again = saved(deal(loose.select(columns), math.ceil(rows / partition_rows), attempt), "packed")
        if again.where("offset = 0").count() >= sequences:
            break
        final.append(again.where(~F.col("_open")))
        loose = again.where("_open")
    result = loose
    for part in final:
        result = result.unionByName(part)
    return result.drop("_open")
