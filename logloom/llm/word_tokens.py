"""Tokenising many texts by encoding each distinct word once.

Words repeat, and a tokenizer that never merges text across white space gives
a word the same tokens wherever it stands.  So texts are cut into words, Arrow
finds the distinct ones, the tokenizer sees only those that are new, and numpy
lays out the tokens of all words.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

KNOWN_WORDS = 600_000  # a Python worker forgets its words beyond this number
JOINED_WORDS = 256     # new words that are encoded as one text


class Words(NamedTuple):
    """The distinct words of a batch, and which of them stands at each place."""

    distinct: list[bytes]
    place: np.ndarray


def cut(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Cut ``data`` at successive bounds into words."""
    if len(bounds) < 2:
        return Words([], np.zeros(0, np.int64))
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]).dictionary_encode()
    return Words(words.dictionary.to_pylist(), words.indices.to_numpy())


class Encoder(NamedTuple):
    """A tokenizer: a function that encodes a list of texts, and what to put between words encoded as one text.

    The joiner holds a zero byte, which no tokenizer here merges with anything,
    so its token marks where a word ends.  It begins with a space if the
    tokenizer drops white space.  If ``covered`` gives the bytes of
    each token, a word that its tokens don't spell exactly gets none.
    """

    encode: Callable[[list[str]], list[list[int]]]
    joiner: str
    covered: list[bytes] | None = None


class WordTokens:
    """Token ids of words by one or more tokenizers.  Only words not seen before are encoded."""

    def __init__(self, *encoders: Encoder):
        self.encoders = encoders
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = [np.zeros(0, np.int32) for _ in self.encoders]
        self.starts = [np.zeros(1, np.int64) for _ in self.encoders]

    def of(self, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, the ids of all words in their order, end to end, and how many each word has."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = [word for word in words.distinct if word not in self.known]
        if new:
            self._learn(new)
        known = np.fromiter(map(self.known.__getitem__, words.distinct), np.int64, len(words.distinct))
        return [_gathered(ids, starts[known][words.place], np.diff(starts)[known][words.place])
                for ids, starts in zip(self.ids, self.starts)]

    def _learn(self, new: list[bytes]) -> None:
        texts = [word.decode() for word in new]
        # Other tokens might result if a word held the joiner's byte, or if white space were followed by something else.
        keeps_space = not all(encoder.joiner.startswith(" ") for encoder in self.encoders)
        single = [text for text in texts if "\0" in text or keeps_space and text[-1:].isspace()]
        apart = set(single)
        joined = [text for text in texts if text not in apart] if apart else texts
        self.known.update(zip([text.encode() for text in joined + single], range(len(self.known), len(self.known) + len(new))))
        for k, encoder in enumerate(self.encoders):
            ids, counts = _encoded(encoder, joined, single)
            self.ids[k] = np.concatenate([self.ids[k], *ids])
            self.starts[k] = np.append(self.starts[k], self.starts[k][-1] + np.cumsum(np.concatenate(counts)))


def _gathered(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    skipped = starts - (np.cumsum(counts) - counts)
    return ids[np.repeat(skipped, counts) + np.arange(counts.sum())], counts


def _encoded(encoder: Encoder, joined: list[str], single: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids and numbers of tokens: of many words at a time, then of each single one."""
    parts = [joined[i:i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
    end = encoder.encode([" " + encoder.joiner])[0][-1]
    found = encoder.encode([encoder.joiner.join([*part, ""]) for part in parts] + single)
    ids, counts = [], []
    for k, part in enumerate(parts + [[text] for text in single]):
        tokens = np.array(found[k], np.int32)
        sizes = np.array([len(tokens)])
        if k < len(parts):
            sizes = np.diff(np.flatnonzero(tokens == end), prepend=-1) - 1
            tokens = tokens[tokens != end]
        if encoder.covered:
            tokens, sizes = _exact(encoder.covered, part, tokens, sizes)
        ids.append(tokens)
        counts.append(sizes)
    return ids, counts


def _exact(covered: list[bytes], words: list[str], tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Take the tokens from words that they don't spell."""
    spelt = [covered[i] for i in tokens.tolist()]
    if b"".join(spelt) == "".join(words).encode():
        return tokens, sizes
    ends = np.cumsum(sizes)
    right = np.array([b"".join(spelt[end - size:end]) == word.encode() for word, end, size in zip(words, ends, sizes)])
    return tokens[np.repeat(right, sizes)], np.where(right, sizes, 0)
