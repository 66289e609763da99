"""Hashes of words and word shingles, computed on whole batches of texts with numpy."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.texts import Utf8, utf8

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


class Words(NamedTuple):
    """The words of a batch: their hashes, each text's first word and end, and each word's bytes in the batch."""

    hashes: np.ndarray
    first: np.ndarray
    end: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class Shingles(NamedTuple):
    """Runs of words: their hashes, the text each is in and the word it starts with."""

    hashes: np.ndarray
    text: np.ndarray
    word: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that any bits of the result look random (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hash_words(texts: pa.Array) -> Words:
    """Split lower-cased texts at ASCII white space and hash each word by its bytes."""
    return hash_runs(utf8(pc.utf8_lower(texts.fill_null(""))), np.arange(256) > 32)


def hash_runs(batch: Utf8, inside: np.ndarray, shift: int = 0) -> Words:
    """Hash each longest run of bytes b for which ``inside[b]`` holds; no run goes beyond a text's end.

    ``shift`` is added to every byte.  It must be positive if runs can hold
    zero bytes, which would otherwise not count.
    """
    low = batch.starts[0] if len(batch.starts) else 0
    data = batch.data[low:low + batch.lengths.sum()]
    starts = batch.starts - low
    if not len(data):
        none = np.zeros(len(starts), np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none[:0], none[:0])
    inside = inside[data]
    breaks = np.zeros(len(data) + 1, bool)  # a text's end also ends a word
    breaks[starts] = breaks[-1] = True
    begins = np.flatnonzero(inside & (breaks[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (breaks[1:] | ~np.append(inside[1:], False))) + 1
    up, down = _powers(1 << int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(shift)) * up[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[begins]) * down[begins])
    first = np.searchsorted(begins, starts)
    return Words(hashes, first, np.searchsorted(begins, starts + batch.lengths), begins, ends)


def shingles(words: Words, size: int) -> Shingles:
    """Every run of ``size`` words.  A text of fewer words has one shingle, all it says; an empty one none."""
    counts = words.end - words.first
    runs = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    word = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    short = np.flatnonzero(counts[text] < size)
    hashes = np.zeros(len(text), np.uint64)
    for k in range(size):
        part = padded[word + k]
        part[short[word[short] + k >= words.end[text[short]]]] = 0
        hashes = hashes * np.uint64(BASE) + part
    return Shingles(mix(hashes), text, word)
