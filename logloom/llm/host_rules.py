"""Quality rules for texts and for the hosts they come from.

Each text is measured and held against fixed rules.  A host whose texts mostly
fail them is not worth keeping, including those of its texts that pass.  A few
texts say little about a host, so its failure rate is drawn towards that of
all hosts, by a beta prior estimated from how much hosts differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logloom.llm.hashing import hash_runs, mix, shingles
from logloom.llm.storage import saved
from logloom.llm.texts import slices, utf8

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5                 # words in a row that count as repeated when found again
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20  # of a text's words
MAX_FAILURE_RATE = 0.5     # of a host's texts, after shrinkage
HOT_SHARE = 1000           # a host with more than one in so many texts is joined by broadcast

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _marked(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def _sums(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of values[first[i]:end[i]]."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[end] - total[first]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them equal one at an earlier place."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = np.append(False, same)[:len(keys)] | np.append(same, False)[:len(keys)]
    later[order] = np.append(False, same)[:len(keys)]
    return again, later


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's words and what speaks against it.  NULL counts as empty.

    Words are split at white space.  Returned are their number and code
    points, the symbols, the lines with a word that repeat an earlier line, and
    the words inside five-word windows that the text holds more than once.
    """
    batch = utf8(texts)
    low = batch.starts[0] if len(texts) else 0
    data, starts = batch.data[low:low + batch.lengths.sum()], batch.starts - low
    ends = starts + batch.lengths
    in_word = ~_marked(WHITE_SPACE)
    words = hash_runs(batch, in_word, shift=1)
    windows = shingles(words, WINDOW)
    again, _ = _repeated(windows.hashes + mix(windows.text.astype(np.uint64)))
    covered = np.zeros(len(words.hashes) + WINDOW + 1, np.int64)
    covered[windows.word[again]] += 1  # no two windows begin at one word
    covered[windows.word[again] + WINDOW] -= 1
    covered = np.cumsum(covered)[:len(words.hashes)] > 0

    lines = hash_runs(batch, np.arange(256) != ord("\n"), shift=1)
    text_of_line = np.repeat(np.arange(len(texts)), lines.end - lines.first)
    says = _sums(in_word[data], lines.begins, lines.ends) > 0
    _, later = _repeated(lines.hashes[says] + mix(text_of_line[says].astype(np.uint64)))
    characters = in_word[data] & (data & 0xC0 != 0x80)  # bytes that begin a code point
    return {"n_words": words.end - words.first,
            "word_chars": _sums(characters, starts, ends),
            "n_symbols": _sums(_marked(SYMBOLS)[data], starts, ends),
            "n_dup_lines": np.bincount(text_of_line[says][later], minlength=len(texts)),
            "n_repeat_words": _sums(covered, words.first, words.end)}


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The measures of whole texts, as a struct column."""
    for batch in batches:
        parts = [measure(part) for part in slices(batch)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *(part[name] for part in parts)])) for name in MEASURES],
            MEASURES)


def host_rates(texts: DataFrame) -> DataFrame:
    """How often each host's texts fail, shrunk towards the rate of all hosts.

    ``texts`` has columns host and base_failed.  Returns host, n_texts,
    n_failed and failure_rate; a NULL host has no row.  The prior is the beta
    distribution with the mean of all texts and the correlation of texts within
    a host that an analysis of variance finds.  Where hosts differ no more than
    by chance, all have the common rate.
    """
    hosts = (texts.where("host IS NOT NULL").groupBy("host")
             .agg(F.count("*").alias("n_texts"), F.count_if("base_failed").alias("n_failed")))
    n, k = F.col("n_texts").cast("double"), F.col("n_failed").cast("double")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(k).alias("k"),
                     F.sum(n * n).alias("n2"), F.sum(k * k / n).alias("k2")).first()
    precision = _prior_precision(sums)
    mean = sums.k / sums.n if sums.n else 0.0
    rate = F.lit(mean) if precision == np.inf else (k + mean * precision) / (n + precision)
    return hosts.withColumn("failure_rate", rate)


def _prior_precision(sums) -> float:
    """The sum of the beta prior's two parameters: how many texts the common rate weighs as much as, one at least."""
    if not sums.n or not 0 < sums.k < sums.n:
        return np.inf
    mean = sums.k / sums.n
    by_chance = sums.hosts - 1
    found = (sums.k2 - sums.k * mean) / (mean * (1 - mean))
    spread = sums.n - sums.n2 / sums.n - by_chance
    correlation = (found - by_chance) / spread if spread > 0 else 0.0
    return np.inf if correlation <= 0 else max(1 / correlation - 1, 1.0)


def judge_texts(docs: DataFrame, host: str, *, text: str = "text", max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Measure every text, and keep those that pass the rules and come from a host that mostly passes.

    Returns doc_id, host, the measures, base_failed, failure_rate of the host
    (NULL without a host) and kept, one row per input row.  A text without a
    host is judged by itself.

    The few hosts that hold over a thousandth of all texts each are broadcast,
    a thousand rows at most, so the other hosts are joined without a hot key.
    """
    texts = (docs.select("doc_id", F.col(host).alias("host"), measured(F.col(text)).alias("m"))
             .select("doc_id", "host", "m.*"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    texts = saved(texts.withColumn("base_failed", failed), "measured")
    hosts = saved(host_rates(texts), "hosts")
    total = hosts.agg(F.sum("n_texts")).first()[0] or 0
    is_hot = F.col("n_texts") * HOT_SHARE > total
    hot = F.broadcast(hosts.where(is_hot).select("host", "failure_rate"))
    others = hosts.where(~is_hot).select("host", "failure_rate")
    known = texts.where("host IS NOT NULL")
    joined = (known.join(hot, "host")
              .unionByName(known.join(hot, "host", "left_anti").join(others, "host"))
              .unionByName(texts.where("host IS NULL").withColumn("failure_rate", F.lit(None).cast("double"))))
    good_host = F.coalesce(F.col("failure_rate") <= max_failure_rate, F.lit(True))
    return joined.select("doc_id", "host", *MEASURES, "base_failed", "failure_rate",
                         (~F.col("base_failed") & good_host).alias("kept"))
