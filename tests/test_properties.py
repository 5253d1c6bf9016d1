"""Property tests: operators against small row-by-row models of their
semantics, on random inputs with repeated keys, ties, copies and nulls.
Scan buckets are tiny so results must combine across many buckets."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import aggregates, alerts, lateness, scan, windows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

keys = st.sampled_from(["a", "b", None])
values = st.one_of(st.none(), st.integers(-5, 5))


def _with_copies(rows, copies):
    out = []
    for i, r in enumerate(rows):
        out.append(r)
        if i in copies:
            out.append(r)
    return out


@SETTINGS
@given(st.lists(st.tuples(keys, values), min_size=1, max_size=40),
       st.sampled_from([1, 2, 4, 64]), st.booleans())
def test_running_aggregates_match_model(spark, rows, span, adaptive):
    data = [(i + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    bucketing = {"hot_rows": span} if adaptive else {"bucket": scan.bucket_by("seq", span)}
    out = scan.running(df, ["k"], ["seq"], {
        "s": scan.Running("sum", "v"), "c": scan.Running("count"),
        "m": scan.Running("max", "v", "before"), "l": scan.Running("last", "v", "before"),
    }, **bucketing).collect()
    got = {r.seq: (r.s, r.c, r.m, r.l) for r in out}
    state = defaultdict(lambda: [None, 0, None, None])
    for seq, k, v in data:
        s, c, m, last = state[k]
        expect_before = (m, last)
        s = s if v is None else (v if s is None else s + v)
        c += 1
        assert got[seq] == (s, c, *expect_before)
        m = m if v is None else (v if m is None else max(m, v))
        last = last if v is None else v
        state[k] = [s, c, m, last]


def _rising_model(readings, interval):
    """readings: list of (time, value) in order; returns alert times."""
    out, prev, due = [], None, None
    for t, v in readings:
        if due is not None and due <= t:
            out.append(due)
            due = None
        if prev is not None:
            if v > prev:
                if due is None:
                    due = t + interval
            else:
                due = None
        prev = v
    if due is not None:
        out.append(due)
    return out


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 6)), min_size=1, max_size=40),
       st.sets(st.integers(0, 39), max_size=4))
def test_rising_alerts_match_model(spark, steps, copies):
    t, rows = 0, []
    for i, (gap, v) in enumerate(steps):
        t += gap
        rows.append((i + 1, "s", float(v), t))
    rows = _with_copies(rows, copies)
    df = spark.createDataFrame(rows, "seq long, id string, v double, t long") \
        .withColumn("at", F.timestamp_seconds("t"))
    got = sorted(int(r.alert_time.timestamp())
                 for r in alerts.rising_alerts(df, "id", "seq", "v", "at", 5, span=4).collect())
    assert got == sorted(_rising_model([(r[3], r[2]) for r in rows], 5))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9)),
                          st.sampled_from(["u", "v"])), min_size=1, max_size=40),
       st.sets(st.integers(0, 39), max_size=4))
def test_lateness_matches_model(spark, events, copies):
    rows = _with_copies([(i + 1, u, t * 1000, m) for i, (t, m, u) in enumerate(events)], copies)
    df = spark.createDataFrame(rows, "seq long, user string, event_time long, money int")
    c = lateness.classify(df, "seq", "event_time", 5_000, 3_000, 3_000, span=4)
    got = sorted((r.user, int(r.window_start.timestamp()), r.firing, r.money)
                 for r in lateness.corrected_firings(c, "user", "seq", "money", "money").collect())
    # Row-by-row model.
    max_seen, seq_max = None, {}
    for seq, _, et, _ in rows:
        if seq not in seq_max:
            seq_max[seq] = max_seen
        max_seen = et if max_seen is None else max(max_seen, et)
    on, late_rows = defaultdict(list), defaultdict(list)
    for seq, u, et, m in rows:
        start = et // 5000 * 5000
        wm = None if seq_max[seq] is None else seq_max[seq] - 3000
        if wm is None or wm < start + 5000:
            on[(u, start)].append(m)
        elif wm < start + 8000:
            late_rows[(u, start)].append(m)
    model = []

    def total(ms):
        vals = [m for m in ms if m is not None]
        return sum(vals) if vals else None

    for (u, start), ms in on.items():
        model.append((u, start // 1000, 0, total(ms)))
    for (u, start), ms in late_rows.items():
        for k in range(1, len(ms) + 1):
            model.append((u, start // 1000, k, total(on.get((u, start), []) + ms[:k])))
    assert got == sorted(model)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-3, 9)), min_size=1,
                max_size=40),
       st.integers(1, 5), st.integers(1, 4))
def test_count_windows_match_model(spark, rows, size, slide):
    data = [(i + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    got = sorted((r.k, r.last_n, r.total) for r in windows.count_windows(
        df, "k", "seq", size, slide, {"total": F.sum("v")}, span=4).collect())
    per_key = defaultdict(list)
    for _, k, v in data:
        per_key[k].append(v)
    model = []
    for k, vs in per_key.items():
        for n in range(slide, len(vs) + 1, slide):
            model.append((k, n, sum(vs[max(0, n - size):n])))
    assert got == sorted(model)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60),
                          st.integers(0, 5)), min_size=1, max_size=40))
def test_sessions_match_model(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = sorted((r.k, int(r.session_start.timestamp() * 1000), r.n, r.total)
                 for r in windows.sessions(df, ["k"], F.col("t") * 1000, 10_000,
                                           {"n": F.count(F.lit(1)), "total": F.sum("v")},
                                           hot_rows=3).collect())
    model = []
    for k in {r[0] for r in rows}:
        ev = sorted((t * 1000, v) for kk, t, v in rows if kk == k)
        start, last, n, tot = ev[0][0], ev[0][0], 0, 0
        for t, v in ev:
            if t - last > 10_000:
                model.append((k, start, n, tot))
                start, n, tot = t, 0, 0
            n, tot, last = n + 1, tot + v, t
        model.append((k, start, n, tot))
    assert got == sorted(model)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["w", "x", None]), values), min_size=1, max_size=30))
def test_changelog_law(spark, rows):
    data = [(i + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    log = aggregates.sum_changelog(df, "k", "seq", "v", span=2).collect()
    net = defaultdict(lambda: defaultdict(int))
    for r in log:
        net[r.k][r.v] += 1 if r.is_add else -1
    final = {}
    for _, k, v in data:
        if v is not None:
            final[k] = (final.get(k) or 0) + v
        else:
            final.setdefault(k, None)
    for k, counts in net.items():
        left = {v: c for v, c in counts.items() if c}
        assert left == {final[k]: 1}
