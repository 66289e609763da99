"""Toxic documents by compression distance.

Two zstandard compressors see every short window of a text.  One knows a
dictionary trained on ordinary text; the other knows the same dictionary and
one trained on toxic text.  A window that holds toxic language is shorter for
the second, while anything else costs both the same.  How many windows pass
which difference in length is calibrated into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.logistic import fit_logistic, predict
from logloom.llm.texts import labelled_sample, slices, utf8, without_copies

WINDOW = 48  # bytes; a toxic word fills a good part of it
STRIDE = 32  # neighbours overlap by 16 bytes, so a word cut by one is whole in the next
GRAM = 5     # characters of the fragments whose frequency is compared, a word's start counting as one
SURPRISE = 6  # standard deviations by which a fragment must be more frequent in toxic texts
THRESHOLDS = np.arange(2, 9)  # bytes saved by the toxic dictionary


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: two dictionaries of a few KB and the calibration weights."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=6, search_log=1, min_match=6,
            strategy=zstandard.STRATEGY_FAST, write_content_size=True, write_dict_id=False)
        return [zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=settings) for content in (self.ordinary, self.ordinary + self.toxic)]


def fit_toxicity(texts: list[str], toxic: np.ndarray, *, seed: int = 7) -> ToxicityModel | None:
    """Train the dictionaries on two thirds of the texts and calibrate on the rest.

    Returns None if either class has fewer than four texts.
    """
    if min((toxic == 0).sum(), (toxic == 1).sum()) < 4:
        return None
    texts = _folded(pa.array(texts)).to_pylist()
    single = without_copies(texts)
    texts, toxic = [texts[i] for i in single], toxic[single]
    calibrating = np.random.default_rng(seed).permutation(len(texts)) % 3 == 0
    bad = [t for t, y, c in zip(texts, toxic, calibrating) if y and not c]
    fine = [t for t, y, c in zip(texts, toxic, calibrating) if not y and not c]
    model = ToxicityModel(_dictionary(fine, 16384), _dictionary(_distinctive(bad, fine), 1600), np.zeros(0))
    rest = np.flatnonzero(calibrating)
    features = _features(model.compressors(), pa.array([texts[i] for i in rest]))
    return ToxicityModel(model.ordinary, model.toxic, fit_logistic(features, toxic[rest], ridge=0.3))


def _distinctive(bad: list[str], fine: list[str]) -> list[str]:
    """What toxic texts say far more often than ordinary ones: the telling stretches of their words.

    Toxic texts are mostly ordinary language; a dictionary trained on them whole
    would learn that.
    """
    def fragments(word: str) -> list[str]:
        return [word[i:i + GRAM] for i in range(max(1, len(word) - GRAM + 1))]

    def frequency(texts: list[str]) -> Counter[str]:
        return Counter(g for t in texts for g in {g for w in set(t.split()) for g in fragments(f" {w}")})

    in_bad, in_fine = frequency(bad), frequency(fine)
    telling = set()
    for gram, n in in_bad.items():
        expected = (in_fine[gram] + 0.5) * len(bad) / len(fine)
        if n >= 5 * expected and n - expected >= SURPRISE * (expected + 0.25) ** 0.5:
            telling.add(gram)

    def stretches(word: str) -> Iterator[str]:
        end = start = 0
        for i, gram in enumerate(fragments(word)):
            if gram in telling:
                if i > end:
                    yield word[start:end]
                    start = i
                end = i + len(gram)
        yield word[start:end]

    found = ((s for w in t.split() for s in stretches(f" {w}") if s) for t in bad)
    return [text for words in found if (text := "".join(words))]


def _dictionary(texts: list[str], size: int) -> bytes:
    samples = [t.encode() for t in texts if t]
    try:
        return zstandard.train_dictionary(size, samples, d=8, k=32).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself is the dictionary
        return b" ".join(samples)[-size:]


def _folded(texts: pa.Array) -> pa.Array:
    """Lower-cased texts in one line, so that the start of a word always looks the same."""
    return pc.replace_substring(pc.utf8_lower(texts), "\n", " ")


def _features(compressors: list[zstandard.ZstdCompressor], texts: pa.Array) -> np.ndarray:
    """Per text: on a log scale, how many windows save at least so many bytes, and how many there are."""
    batch = utf8(texts)
    per_text = np.maximum(1, -(-(batch.lengths - (WINDOW - STRIDE)) // STRIDE)) * (batch.lengths > 0)
    text = np.repeat(np.arange(len(texts)), per_text)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
    segments = np.empty((len(text), 2), "<u8")
    segments[:, 0] = batch.starts[text] + place
    segments[:, 1] = np.minimum(WINDOW, batch.lengths[text] - place)
    counts = np.zeros((len(texts), len(THRESHOLDS) + 1))
    counts[:, -1] = per_text
    if len(text):
        windows = zstandard.BufferWithSegments(batch.data, segments.tobytes())
        plain, known = (np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(text))
                        for c in compressors)
        saved = plain - known
        for k, threshold in enumerate(THRESHOLDS):
            counts[:, k] = np.bincount(text[saved >= threshold], minlength=len(texts))
    return np.log1p(counts)


def toxicity_scorer(model: ToxicityModel | None) -> Callable[[Column], Column]:
    """A column function: the probability that a text is toxic.  NULL counts as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors() if model else []
        for batch in batches:
            if model is None:
                yield pa.array(np.zeros(len(batch)))
                continue
            parts = [predict(model.weights, _features(compressors, _folded(part.fill_null(""))))
                     for part in slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, per_class: int = 3000,
                   max_chars: int = 20_000) -> ToxicityModel | None:
    """Fit on a bounded sample: ``per_class`` labelled texts of each class, of at most ``max_chars`` characters.

    ``labels`` has ``doc_id`` and ``toxic`` and holds only rows to learn from.
    Without enough labelled texts of both classes there is no model, and every
    text scores 0.
    """
    return fit_toxicity(*labelled_sample(docs, labels, "toxic", per_class=per_class, max_chars=max_chars))
