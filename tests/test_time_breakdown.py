"""Self times against marking every microsecond that a child covers.  All spans are made up."""

import datetime as dt
import random
from collections import defaultdict

from logloom.operators.spans import request_time_breakdown
from logloom.sources.tables import TRACE_SPAN
from rows import ts


def rows(spans):
    def at(us):
        return ts(1) + dt.timedelta(microseconds=us)
    return [(s, t, p, name, "CLIENT", at(a), at(b), "OK", None) for t, s, p, name, a, b in spans]


def brute(spans):
    """Totals per (root name, span name), following parents and covering time one microsecond at a time."""
    nodes = {(t, s): (p, name, a, b) for t, s, p, name, a, b in spans}
    totals = defaultdict(lambda: [0, 0, 0])
    for (t, s), (_, name, a, b) in nodes.items():
        root, seen = s, set()
        while root not in seen and (t, nodes[t, root][0]) in nodes:
            seen.add(root)
            root = nodes[t, root][0]
        if root in seen:
            continue
        free = set(range(a, b))
        for (u, _), (p, _, c, d) in nodes.items():
            if (u, p) == (t, s):
                free -= set(range(c, d))
        totals[nodes[t, root][1], name] = [x + y for x, y in zip(totals[nodes[t, root][1], name], (1, max(b - a, 0), len(free)))]
    return {(*names, *values) for names, values in totals.items()}


def test_breakdown_equals_brute_force(spark):
    rng = random.Random(4)
    spans = [("a", "r", None, "request", 0, 100), ("a", "x", "r", "model", 10, 40), ("a", "y", "r", "model", 20, 50),
             ("a", "z", "r", "tool", 25, 30), ("a", "late", "r", "tool", 90, 150), ("a", "back", "r", "tool", 80, 60),
             ("a", "in", "back", "embed", 60, 80), ("b", "p", "q", "loop", 0, 5), ("b", "q", "p", "loop", 0, 5),
             ("c", "r", "gone", "request", 5, 9), ("c", "same", "r", "model", 5, 9), ("c", "same2", "r", "model", 5, 9)]
    for t in range(8):
        for s in range(30):
            a = rng.randrange(200)
            parent = f"s{rng.randrange(s)}" if s else None
            spans.append((f"t{t}", f"s{s}", parent, rng.choice(["request", "model", "tool"]), a, a + rng.randrange(-5, 120)))
    found = request_time_breakdown(spark.createDataFrame(rows(spans + spans[:20]), TRACE_SPAN)).collect()
    assert {tuple(r) for r in found} == brute(spans) and len(found) == len(brute(spans))
    assert all(r.self_us <= r.total_us for r in found)
