"""Text measures against a plain count, and verdicts on hosts.  All texts are made up for these tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import host_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": again, "n_repeat_words": len(repeated)}


def test_measures_equal_a_plain_count():
    rng = np.random.default_rng(5)
    parts = ["a", "bb", "ñandú", "日本", "\x00", "a\x00", "\x1f", "#", "<b>", " ", "\n", "\n", " ", "\t", "\r", "\v", "  "]
    texts = ["".join(rng.choice(parts, rng.integers(0, 120))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "a b c d e a b c d e", "a b c d e\n" * 3, "x " * 50_000, "a\n a\na \na", "ab\na\x00\na"]
    for array in (pa.array(texts), pa.array(["skipped", *texts]).slice(1)):
        found = host_rules.measure(array)
        for i, text in enumerate(texts):
            assert {name: found[name][i] for name in found} == plain_measures(text), repr(text)
    assert all(len(v) == 0 for v in host_rules.measure(pa.array([], pa.string())).values())


GOOD = " ".join(f"word{i}" for i in range(30))


def test_texts_of_a_failing_host_go_and_a_few_failures_condemn_no_host(spark):
    rows = [(i, GOOD, "good.org") for i in range(200)]
    rows += [(1000 + i, "too short" if i % 10 else GOOD, "bad.org") for i in range(200)]
    rows += [(2000, "too short", "small.org"), (2001, GOOD, "small.org"), (2002, GOOD, None), (2003, None, None), (None, GOOD, "good.org")]
    rows += [(3000 + i, GOOD, f"host{i}.org") for i in range(50)] + [(3000, GOOD, "host0.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS n_words", "true AS kept")
    found = host_rules.judge_texts(docs, "source").collect()
    assert len(found) == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[i] for i in [*range(200), *range(3000, 3050), 2001, 2002, None])
    assert not any(kept[i] for i in [*range(1000, 1200), 2000, 2003])
    rate = {r["host"]: r["failure_rate"] for r in found}
    assert rate["bad.org"] == pytest.approx(0.9, abs=0.05) and 0.3 < rate["small.org"] < 0.5 and rate[None] is None


def test_hosts_that_differ_by_chance_share_one_rate(spark):
    rows = [(10 * h + i, GOOD if i else "short", f"h{h}") for h in range(20) for i in range(10)]
    found = host_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source").collect()
    assert {round(r["failure_rate"], 9) for r in found} == {0.1}
    assert {r["kept"] for r in found if not r["base_failed"]} == {True}


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert host_rules.judge_texts(empty, "source").count() == 0
