"""Trace roots by pointer doubling agree with following parents one step at a time."""

from logloom.operators.spans import trace_root_spans
from rows import span_rows


def brute(spans):
    by_trace = {}
    for s in spans:
        by_trace.setdefault(s["trace_id"], {})[s["span_id"]] = s
    out = {}
    for t, nodes in by_trace.items():
        for sid in nodes:
            seen, cur, depth = {sid}, sid, 0
            while True:
                parent = nodes[cur].get("parent_span_id")
                if parent is None or parent not in nodes:
                    out[(t, sid)] = (cur, nodes[cur]["name"], depth)
                    break
                if parent in seen:
                    out[(t, sid)] = (None, None, None)
                    break
                seen.add(parent)
                cur, depth = parent, depth + 1
    return out


def test_roots_depths_and_cycles(spark):
    # Made-up traces: a chain of seven, a missing parent, a cycle, a self-loop and a tail into a cycle.
    spans = [{"trace_id": "a", "span_id": f"s{i}", "parent_span_id": f"s{i - 1}" if i else None, "name": f"n{i}"} for i in range(7)]
    spans += [{"trace_id": "b", "span_id": "x", "parent_span_id": "gone", "name": "orphan"},
              {"trace_id": "b", "span_id": "y", "parent_span_id": "x", "name": "child"},
              {"trace_id": "c", "span_id": "p", "parent_span_id": "q", "name": "p"},
              {"trace_id": "c", "span_id": "q", "parent_span_id": "p", "name": "q"},
              {"trace_id": "c", "span_id": "r", "parent_span_id": "p", "name": "r"},
              {"trace_id": "d", "span_id": "self", "parent_span_id": "self", "name": "loop"},
              {"trace_id": "e", "span_id": "s0", "parent_span_id": None, "name": "root-e"}]
    df = span_rows(spark, spans + spans[:3])
    got = {(r.trace_id, r.span_id): (r.root_span_id, r.root_name, r.depth) for r in trace_root_spans(df).collect()}
    assert got == brute(spans)


def test_model_call_latency_exact_for_small_groups(spark):
    import datetime as dt
    import math
    from logloom.operators.spans import model_call_latency
    from logloom.sources.tables import TRACE_SPAN
    base = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    rows, lat = [], {"m1": [], None: []}
    for i in range(25):
        ms = 7 * i + 3
        model = "m1" if i % 5 else None
        attrs = '{"gen_ai.request.model": "m1"}' if model else "{}"
        rows.append((f"s{i}", "t", None, "generate_content chat", "CLIENT", base,
                     base + dt.timedelta(microseconds=ms * 1000 + 999), "ERROR" if i == 3 else "OK", attrs))
        lat[model].append(ms)
    rows.append(rows[0])  # an exact copy of a span row counts once
    rows.append(("x", "t", None, "retrieve", "CLIENT", base, base, "OK", "{}"))
    got = {r.model: (r.calls, r.errors, r.p50_ms, r.p90_ms, r.p99_ms)
           for r in model_call_latency(spark.createDataFrame(rows, TRACE_SPAN)).collect()}

    def at(v, q):
        v = sorted(v)
        return v[math.ceil(q * len(v)) - 1]
    want = {m: (len(v), int(m == "m1"), at(v, 0.5), at(v, 0.9), at(v, 0.99)) for m, v in lat.items()}
    assert got == want
