"""Peak load and repeated prompts against plain counting.  All spans and prompts are made up."""

import datetime as dt
import json
import random
from collections import defaultdict

from logloom.operators.model_load import cacheable_prompt_tokens, peak_model_load
from logloom.sources.tables import TRACE_SPAN
from rows import ts


def at(minutes):
    return ts(1, 0) + dt.timedelta(minutes=minutes)


def day(minutes):
    return at(minutes).strftime("%Y-%m-%d")


def span_table(spark, calls):
    """calls: (trace, span, model, start, end, tokens), times in minutes."""
    return spark.createDataFrame(
        [(s, t, None, "generate_content chat", "CLIENT", at(a), at(b), "OK",
          json.dumps({"gen_ai.request.model": m, "gen_ai.usage.input_tokens": n, "gen_ai.usage.output_tokens": None}))
         for t, s, m, a, b, n in calls], TRACE_SPAN)


def random_calls(rng, n, traces):
    out = []
    for k in range(n):
        start = rng.randrange(3 * 1440)
        out.append((f"t{rng.randrange(traces)}", f"s{k}", rng.choice(["a", "b", "", None]), start,
                    start + rng.choice([-5, 0, 1, 30, 60, 200, 1500]), rng.choice([None, 5, 70])))
    return out


def test_peaks_equal_counting_at_every_minute(spark):
    calls = random_calls(random.Random(1), 150, 9) + [("x", "x", "only open", 1430, 1450, 3), ("y", "y", "never open", 60, 60, 3)]
    expected = {}
    for model in {m for _, _, m, *_ in calls}:
        own = [c for c in calls if c[2] == model]
        for first in range(0, 6 * 1440, 1440):
            minutes = range(first, first + 1440)
            starting = [c for c in own if c[3] in minutes]
            n_open = [sum(a <= m < b for _, _, _, a, b, _ in own) for m in minutes]
            if starting or max(n_open):
                tokens = defaultdict(int)
                for c in starting:
                    tokens[c[3]] += c[5] or 0
                peak = max(n_open)
                expected[model, day(first)] = (len(starting), peak, at(first + n_open.index(peak)).replace(tzinfo=None) if peak else None,
                                               max(tokens.values(), default=0))
    found = peak_model_load(span_table(spark, calls + calls[:30])).select(
        "model", "date", "calls", "peak_calls", "peak_at", "peak_minute_tokens").collect()
    zone = {(r.model, r.date): (r.calls, r.peak_calls, r.peak_at and r.peak_at.astimezone(dt.timezone.utc).replace(tzinfo=None),
                                r.peak_minute_tokens) for r in found}
    assert zone == expected and len(found) == len(expected)


def test_repeated_prompts_equal_comparing_all_traces(spark):
    rng = random.Random(2)
    calls = random_calls(rng, 200, 80) + [("p", "1", "a", 100, 101, 9), ("q", "1", "a", 100 + 1440, 101, 9),
                                          ("r", "1", "a", 101 + 2880, 101, 9), ("u", "1", "a", 100, 101, 9)]
    prompts = {f"t{k}": rng.choice(["hello", "Hello", "", None, "what?", "why?"]) for k in range(70)}
    prompts |= {t: "exactly a day later" for t in "pqru"}
    asked = {}
    for t, _, _, a, _, _ in calls:
        asked[t] = min(a, asked.get(t, a))
    repeating = {t for t, a in asked.items() if prompts.get(t) and any(
        prompts.get(u) == prompts[t] and 0 < a - b <= 1440 for u, b in asked.items())}
    assert repeating & set("pqru") == {"q"}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for t, _, m, a, _, n in calls:
        values = (1, n or 0, t in repeating, (n or 0) * (t in repeating))
        expected[day(a), m] = [x + y for x, y in zip(expected[day(a), m], values)]
    table = spark.createDataFrame([*prompts.items(), ("unused", "hello")], "trace_id string, query_text string")
    found = cacheable_prompt_tokens(span_table(spark, calls + calls[:30]), table).collect()
    assert {(r.date, r.model): list(r)[2:] for r in found} == dict(expected) and len(found) == len(expected)
