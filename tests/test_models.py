"""Models and estimates meet their quality bars on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from embertide.functions.text import normalize_spaces
from embertide.functions.times import parse_call_date
from embertide.plans import call_estimates as est
from embertide.plans import models
from embertide.plans.calls import deduped_calls, load_calls, response_delay
from embertide.plans.retail import load_invoice_lines


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


def assert_fixed_point(rows, features, cluster, k, tol):
    clusters = {r[cluster] for r in rows}
    assert clusters == set(range(k))
    means = {}
    for c in clusters:
        members = [r for r in rows if r[cluster] == c]
        means[c] = [sum(r[f] for r in members) / len(members) for f in features]
    for r in rows:
        d = {c: math.dist([r[f] for f in features], m) for c, m in means.items()}
        assert d[r[cluster]] <= min(d.values()) + tol


def test_classifier_holds_out_and_predicts(spark, mid):
    out = models.run_specimen_classifier(spark, mid).collect()
    labelled = [r for r in out if r.species is not None]
    held = [r for r in labelled if not r.in_training]
    assert len(held) >= 0.2 * len(labelled)
    assert sum(r.predicted == r.species for r in held) >= 0.9 * len(held)
    assert not any(r.in_training for r in out if r.species is None)


def test_hotspots_fixed_point(spark, mid):
    rows = models.run_call_hotspots(spark, mid).collect()
    assert len({r.RowID for r in rows}) == len(rows)
    assert_fixed_point(rows, ["lon", "lat"], "cluster", 20, 1e-12)


def test_customer_segments_fixed_point(spark, mid):
    rows = models.run_customer_segments(spark, mid).collect()
    assert_fixed_point(rows, ["r_z", "f_z", "m_z"], "segment", 4, 1e-9)


def test_delay_model_beats_median(spark, mid):
    scored = models.run_response_delay_model(spark, mid)
    rows = models.delay_rows(deduped_calls(spark, mid))
    median = rows.where("_year <= 2023").approxQuantile("delay", [0.5], 0.0)[0]
    mae = models.mean_absolute_error(scored, "actual_delay", "predicted_delay")
    base = scored.agg(F.avg(F.abs(F.col("actual_delay") - F.lit(median)))).first()[0]
    assert scored.count() == rows.where("_year = 2024").count()
    assert mae <= 0.95 * base


def test_forecast_beats_recent_mean(spark, mid):
    calls = load_calls(spark, mid)
    forecast = models.run_call_volume_forecast(spark, mid)
    day = F.to_date(parse_call_date(calls["CallDate"]))
    actual = (calls.select("Battalion", "CallNumber", day.alias("day")).where("Battalion is not null")
              .groupBy("Battalion", "day").agg(F.countDistinct("CallNumber").alias("a")))
    recent = actual.where((F.col("day") < "2024-10-01") & (F.col("day") >= "2024-08-06")).groupBy("Battalion").agg(
        (F.sum("a") / 56).alias("b"))
    j = forecast.join(actual, ["Battalion", "day"], "left").fillna(0, ["a"]).join(recent, "Battalion", "left").fillna(0.0, ["b"])
    e = j.agg(F.sum(F.abs(F.col("forecast") - F.col("a"))).alias("m"), F.sum(F.abs(F.col("b") - F.col("a"))).alias("bm")).first()
    assert forecast.select("day").distinct().count() == 92
    assert e["m"] <= 1.05 * e["bm"]


def test_distinct_addresses_within_five_percent(spark, mid):
    calls = load_calls(spark, mid)
    got = {r.IncidentYear: r.est_addresses for r in est.approx_distinct_addresses(calls).collect()}
    exact = calls.select(F.year(parse_call_date(calls["CallDate"])).alias("y"),
                         normalize_spaces("Address").alias("a")).where("y is not null and a is not null")
    for r in exact.groupBy("y").agg(F.countDistinct("a").alias("n")).collect():
        assert abs(got[r.y] - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_bound(spark, mid):
    calls = load_calls(spark, mid)
    got = {r.CallType: r for r in est.approx_delay_quantiles(calls).collect()}
    d = calls.select("CallType", response_delay(calls).alias("d")).where("CallType is not null and d > 0")
    groups = {}
    for r in d.collect():
        groups.setdefault(r.CallType, []).append(r.d)
    for t, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[t].n == n
        for p, q in ((0.5, got[t].q50), (0.9, got[t].q90), (0.99, got[t].q99)):
            lo = sum(v < q for v in vals) + 1
            hi = sum(v <= q for v in vals)
            # Read as a span of the distribution, and as a position when any fits.
            assert lo - 1 - 0.01 * n - 1e-9 <= p * n <= hi + 0.01 * n + 1e-9
            if any(abs(r - p * n) <= 0.01 * n for r in range(1, n + 1)):
                assert any(abs(r - p * n) <= 0.01 * n + 1e-9 for r in range(lo, hi + 1))


def test_heavy_hitters_bounds(spark, mid):
    calls = load_calls(spark, mid)
    got = {r.CallType: r.est_count for r in est.approx_top_call_types(calls).collect()}
    counts = {r.CallType: r["count"] for r in calls.where("CallType is not null").groupBy("CallType").count().collect()}
    n = sum(counts.values())
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[t] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert t not in got


def test_sampled_summary_shape(spark, mid):
    r = est.sampled_response_summary(load_calls(spark, mid)).first()
    assert r.est_rows == r.sample_rows * 100


def test_return_prediction_ignores_what_comes_after_the_cutoff(spark, mid, scratch):
    lines = load_invoice_lines(spark, mid)
    early = lines.where("InvoiceDate < '2022-10-01'")
    full, cut = (
        {r.CustomerID: r for r in models.customer_return_prediction(rows, f"{scratch}/{name}").collect()}
        for name, rows in (("full", lines), ("cut", early))
    )
    assert full.keys() == cut.keys() and any(r.returned for r in full.values())
    assert not any(r.returned for r in cut.values())
    assert all(0 <= r.probability <= 1 for r in full.values())
    assert all(math.isclose(r.probability, cut[c].probability, abs_tol=1e-6) for c, r in full.items())
