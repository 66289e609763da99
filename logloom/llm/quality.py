"""Text quality by a small convolutional network over bytes, written in numpy.

Learned filters of a few bytes slide over the whole UTF-8 text.  Their
responses are max-pooled over overlapping chunks, averaged over the chunks of
the document and combined into one probability.  A filter is stored as one
weight per place and byte value, so a response is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.logistic import sigmoid
from logloom.llm.texts import Utf8, labelled_sample, slices, utf8

WIDTH = 5     # bytes seen by a filter
FILTERS = 16
STEP = 128    # chunks start every STEP bytes and are twice as long, so each overlaps the next by half


@dataclass(frozen=True)
class QualityModel:
    """The network's weights, about 80 KB."""

    table: np.ndarray    # (WIDTH, 256, FILTERS): what each byte value adds to each filter's response
    output: np.ndarray   # (FILTERS + 1): weights of the pooled responses, and the bias


def fit_quality(texts: list[str], quality: np.ndarray, *, steps: int = 700, batch: int = 32,
                rate: float = 0.01, seed: int = 11) -> QualityModel | None:
    """Train with Adam on whole texts, both classes weighing the same.

    Returns None if either class has no text.
    """
    counts = np.bincount(quality, minlength=2)
    if not counts.all():
        return None
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    output = np.append(rng.normal(0, 0.3, FILTERS), 0).astype(np.float32)
    moments = [np.zeros_like(p) for p in (table, table, output, output)]
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(1, steps + 1):
        chosen = order[(step - 1) * batch:step * batch]
        padded, document = _padded(utf8(pa.array([texts[i] for i in chosen])))
        pooled, places = _pool(table, padded, document, with_places=True)
        chunks = np.bincount(document, minlength=len(chosen)).astype(np.float32)
        means = _means(pooled, document, chunks)
        weight = 0.5 * len(texts) / counts[quality[chosen]] / len(chosen)
        error = (sigmoid(means @ output[:-1] + output[-1]) - quality[chosen]) * weight
        d_output = np.append(error @ means, error.sum()) + 1e-3 * output
        d_pooled = (error / chunks)[document][:, None] * output[:-1] * (pooled > 0)
        d_table = np.zeros(table.size)
        for j in range(WIDTH):
            cell = (j * 256 + padded[places + j].astype(np.int64)) * FILTERS + np.arange(FILTERS)
            d_table += np.bincount(cell.ravel(), d_pooled.ravel(), table.size)
        for k, (p, grad) in enumerate(((table, d_table.reshape(table.shape)), (output, d_output))):
            first, second = moments[2 * k:2 * k + 2]
            first = moments[2 * k] = 0.9 * first + 0.1 * grad
            second = moments[2 * k + 1] = 0.99 * second + 0.01 * grad * grad
            p -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(table, output)


def _padded(batch: Utf8) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid out so that each fills whole steps, zeros after it, and the document of each step."""
    steps = (batch.lengths + WIDTH) // STEP + 1
    ends = np.cumsum(steps)
    padded = np.zeros(ends[-1] * STEP + WIDTH, np.uint8)
    for start, length, to in zip(batch.starts, batch.lengths, (ends - steps) * STEP):
        padded[to:to + length] = batch.data[start:start + length]
    return padded, np.repeat(np.arange(len(steps)), steps)


def _pool(table: np.ndarray, padded: np.ndarray, document: np.ndarray, *,
          with_places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Rectified responses, max-pooled over each chunk; with the places of the maxima when training."""
    n = (len(padded) - WIDTH) // STEP
    best = np.empty((n, FILTERS), np.float32)
    places = np.empty((n, FILTERS), np.int64) if with_places else None
    block = 64  # steps at a time, so that the responses stay in the processor's cache
    for at in range(0, n, block):
        m = min(block, n - at)
        seen = padded[at * STEP:(at + m) * STEP + WIDTH]
        response = np.take(table[0], seen[:m * STEP], axis=0)
        for j in range(1, WIDTH):
            response += np.take(table[j], seen[j:j + m * STEP], axis=0)
        response = response.reshape(m, STEP, FILTERS)
        if places is None:
            best[at:at + m] = response.max(axis=1)
        else:
            arg = response.argmax(axis=1)
            best[at:at + m] = np.take_along_axis(response, arg[:, None], axis=1)[:, 0]
            places[at:at + m] = arg + (at + np.arange(m))[:, None] * STEP
    # A chunk is a step and the next one of the same document.
    after = np.append(best[1:], best[-1:], axis=0)
    longer = (np.append(document[1:], -1) == document)[:, None] & (after > best)
    if places is not None:
        places = np.where(longer, np.append(places[1:], places[-1:], axis=0), places)
    return np.maximum(np.where(longer, after, best), 0), places


def _means(pooled: np.ndarray, document: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.diff(document, prepend=-1))
    return np.add.reduceat(pooled, starts, axis=0) / chunks[:, None]


def score_batch(model: QualityModel, texts: pa.Array) -> np.ndarray:
    padded, document = _padded(utf8(texts))
    pooled, _ = _pool(model.table, padded, document)
    means = _means(pooled, document, np.bincount(document).astype(np.float32))
    return sigmoid((means @ model.output[:-1] + model.output[-1]).astype(np.float64))


def quality_scorer(model: QualityModel | None) -> Callable[[Column], Column]:
    """A column function: the probability that a text is of good quality.  NULL counts as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if model is None:
                yield pa.array(np.ones(len(batch)))
            else:
                yield pa.array(np.concatenate([np.zeros(0), *(score_batch(model, part) for part in slices(batch))]))

    return score


def learn_quality(docs: DataFrame, labels: DataFrame, *, per_class: int = 1500,
                  max_chars: int = 20_000) -> QualityModel | None:
    """Fit on a bounded sample: ``per_class`` labelled texts of each class, of at most ``max_chars`` characters.

    ``labels`` has ``doc_id`` and ``quality`` and holds only rows to learn from.
    Without labelled texts of both classes there is no model, and every text
    scores 1.
    """
    return fit_quality(*labelled_sample(docs, labels, "quality", per_class=per_class, max_chars=max_chars))
