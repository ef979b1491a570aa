"""Operators checked against brute-force Python on small random inputs."""

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from embertide.operators.intervals import peak_overlap_per_day
from embertide.operators.kmeans import kmeans_fixed_point
from embertide.operators.percentiles import exact_median, nearest_rank_percentiles
from embertide.operators.pick import asc_nulls_last, pick_one_per_key, pick_one_per_rarely_repeated_key
from embertide.operators.sessions import sessionize

groups = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 40)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(groups)
def test_percentiles_match_nearest_rank(spark, rows):
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: (r.n, r.p50, r.p90) for r in nearest_rank_percentiles(df, ["k"], "v", [50, 90]).collect()}
    for key in {k for k, _ in rows}:
        vals = sorted(v for k, v in rows if k == key)
        n = len(vals)
        want = tuple(next(d for d in vals if sum(x <= d for x in vals) * 100 >= p * n) for p in (50, 90))
        assert got[key] == (n, *want)


@settings(max_examples=15, deadline=None)
@given(groups)
def test_median_matches_statistics(spark, rows):
    import statistics

    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.m for r in exact_median(df, ["k"], "v", "m").collect()}
    for key in {k for k, _ in rows}:
        assert got[key] == statistics.median([v for k, v in rows if k == key])


def test_rarely_repeated_keys_give_the_same_rows(spark, monkeypatch):
    wide = spark.range(3000).select((F.col("id") % 2950).alias("k"), F.col("id").alias("n"), F.lit("x").alias("text"))
    wide = wide.unionByName(spark.createDataFrame([(None, 1, None), (None, 0, None)], "k long, n long, text string"))
    want = sorted(pick_one_per_key(wide, ["k"], [F.col("n")]).collect(), key=str)
    for bits in (1 << 27, 64, 1):  # few bits mark keys that do not repeat as well
        monkeypatch.setattr("embertide.operators.pick.KEY_BITS", bits)
        got = pick_one_per_rarely_repeated_key(wide, ["k"], [F.col("n")])
        assert sorted(got.collect(), key=str) == want and len(want) == 2951


def test_pick_one_per_key_orders_nulls_last(spark):
    rows = [("x", None, "b"), ("x", 3, None), ("x", 3, "a"), ("y", None, None), ("y", None, "c")]
    df = spark.createDataFrame(rows, "k string, n long, s string")
    got = pick_one_per_key(df, ["k"], asc_nulls_last(F.col("n")))
    assert sorted(got.collect()) == [("x", 3, "a"), ("y", None, "c")]


def brute_sessions(rows, gap):
    out = {}
    for unit in {u for u, _, _ in rows}:
        items = sorted((s, e) for u, s, e in rows if u == unit)
        cur = None
        for s, e in items:
            if cur is None or s > cur[1] + dt.timedelta(seconds=gap):
                if cur:
                    out.setdefault(unit, []).append(cur)
                cur = [s, e, 1]
            else:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
        out.setdefault(unit, []).append(cur)
    return sorted((u, s, e, n) for u, v in out.items() for s, e, n in v)


def test_sessions_match_brute_force_across_midnight(spark):
    rng = random.Random(3)
    start = dt.datetime(2023, 3, 1, 20, 0)
    rows = []
    for unit in ["M77", "E1", "T2"]:
        t = start
        for _ in range(60):
            t += dt.timedelta(minutes=rng.choice([1, 5, 20, 31, 45, 200]))
            rows.append((unit, t, t + dt.timedelta(minutes=rng.choice([0, 3, 40, 400]))))
    df = spark.createDataFrame(rows, "u string, s timestamp, e timestamp")
    got = sorted(tuple(r) for r in sessionize(df, ["u"], "s", "e", 1800).select("u", "session_start", "session_end", "rows").collect())
    assert got == brute_sessions(rows, 1800)


def test_peak_overlap_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2023, 5, 1, 18, 0)
    rows = []
    for _ in range(80):
        s = base + dt.timedelta(minutes=rng.randrange(0, 60 * 30))
        rows.append(("B1", s, s + dt.timedelta(minutes=rng.choice([1, 10, 90, 600, 2000]))))
    df = spark.createDataFrame(rows, "b string, s timestamp, e timestamp")
    got = {(r.b, r.day): (r.peak, r.peak_at) for r in peak_overlap_per_day(df, ["b"], "s", "e").collect()}
    days = sorted({(s + dt.timedelta(days=i)).date() for _, s, e in rows for i in range((e.date() - s.date()).days + 1)
                   if s + dt.timedelta(days=i) < e or i == 0})
    for day in days:
        lo = dt.datetime.combine(day, dt.time())
        hi = lo + dt.timedelta(days=1)
        instants = sorted({max(s, lo) for _, s, e in rows if s < hi and e > lo})
        if not instants:
            continue
        best = max(instants, key=lambda t: (sum(s <= t < e for _, s, e in rows), -t.timestamp()))
        peak = sum(s <= best < e for _, s, e in rows)
        assert got[("B1", day)] == (peak, best)


def test_kmeans_reaches_fixed_point(spark):
    rng = random.Random(11)
    pts = [(i, rng.gauss(cx, 0.3), rng.gauss(cy, 0.3)) for i, (cx, cy) in
           enumerate([(0, 0)] * 40 + [(5, 5)] * 40 + [(0, 6)] * 40)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    out, _ = kmeans_fixed_point(df, ["x", "y"], 3)
    rows = out.collect()
    clusters = {r.cluster for r in rows}
    assert clusters == {0, 1, 2}
    means = {c: (sum(r.x for r in rows if r.cluster == c) / sum(1 for r in rows if r.cluster == c),
                 sum(r.y for r in rows if r.cluster == c) / sum(1 for r in rows if r.cluster == c)) for c in clusters}
    for r in rows:
        d = {c: math.dist((r.x, r.y), m) for c, m in means.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
