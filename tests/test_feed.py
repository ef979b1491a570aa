"""API feed: sample, latest records, merge into the call log, streams."""

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from embertide.sources import feed
from embertide.streaming import feed_stream
from tests import feed_reference as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_api_sample_is_first_records_in_order(spark, tables):
    got = feed.run_call_api_sample(spark, tables).orderBy("position").collect()
    want = ref.api_sample(tables)
    assert [r.position for r in got] == list(range(len(want)))
    for r, w in zip(got, want):
        assert r.rowid == w.get("rowid") and r.call_number == w.get("call_number")
        assert r.als_unit == w.get("als_unit")
        loc = w.get("case_location")
        assert (r.case_location.coordinates if r.case_location else None) == (loc["coordinates"] if loc else None)


def test_api_sample_limit_cuts_inside_a_page(spark, tables):
    got = feed.call_api_sample(feed.load_pages(spark, tables), limit=7).orderBy("position").collect()
    assert [r.rowid for r in got] == [w.get("rowid") for w in ref.api_sample(tables, 7)]


def test_feed_records_keep_latest_version(spark, tables):
    got = {r.rowid: r for r in feed.run_feed_records(spark, tables).collect()}
    want = ref.latest_by_rowid(ref.versions(tables))
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].fetched_at == w["fetched_at"]
        assert got[k].call_final_disposition == w.get("call_final_disposition")
        assert got[k].available_dttm == w.get("available_dttm")


def test_merge_replaces_feed_rows_once_and_is_idempotent(spark, tables):
    calls = spark.read.parquet(f"{tables}/fire_calls.parquet")
    pages = feed.load_pages(spark, tables)
    merged = feed.merge_feed_into_call_log(calls, pages).persist()
    feed_ids = set(ref.latest_by_rowid(ref.versions(tables)))
    kept = calls.where(~calls.RowID.isin(list(feed_ids))).count()
    assert merged.count() == kept + len(feed_ids)
    assert merged.where(merged.RowID.isin(list(feed_ids))).groupBy("RowID").count().where("count > 1").count() == 0
    again = feed.merge_feed_into_call_log(merged, pages)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    row = merged.where(merged.RowID.isin(list(feed_ids))).where("ReceivedDtTm is not null").first()
    assert dt.datetime.strptime(row.ReceivedDtTm, "%m/%d/%Y %I:%M:%S %p")
    assert row.CaseLocation is None or row.CaseLocation.startswith("POINT (")


def test_stream_calls_per_hour(spark, tables):
    got = {(r.window_start, r.call_type): r.records for r in feed_stream.run_stream_calls_per_hour(spark, tables).collect()}
    cells = defaultdict(set)
    for v in ref.with_event(ref.versions(tables)):
        if not v["late"]:
            cells[(v["event"].replace(minute=0, second=0, microsecond=0), v.get("call_type"))].add(v.get("rowid"))
    assert got == {k: len({x for x in s if x is not None}) for k, s in cells.items()}
    again = {(r.window_start, r.call_type): r.records for r in feed_stream.run_stream_calls_per_hour(spark, tables).collect()}
    assert again == got


def test_stream_late_records(spark, tables):
    got = {r.event_date: (r.late_versions, r.late_rowids, r.max_lateness_secs)
           for r in feed_stream.run_stream_late_records(spark, tables).collect()}
    days = defaultdict(list)
    for v in ref.with_event(ref.versions(tables)):
        if v["late"]:
            days[v["event"].date()].append(v)
    want = {d: (len(vs), len({v.get("rowid") for v in vs if v.get("rowid") is not None}),
                int(max((v["fetched_at"] - v["event"]).total_seconds() for v in vs))) for d, vs in days.items()}
    assert got == want


def test_stream_first_seen(spark, tables):
    got = {r.rowid: r for r in feed_stream.run_stream_first_seen_records(spark, tables).collect()}
    want = ref.first_by_rowid(ref.versions(tables))
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].first_fetched_at == w["fetched_at"] and got[k].unit_id == w.get("unit_id")


def test_stream_sliding_delay(spark, tables):
    got = {(r.window_start, r.battalion): (r.records, round(r.avg_delay, 6))
           for r in feed_stream.run_stream_sliding_delay(spark, tables).collect()}
    kept = [v for v in ref.with_event(ref.versions(tables)) if not v["late"]]
    firsts = ref.first_by_rowid(kept)
    cells = defaultdict(list)
    for v in firsts.values():
        scene = ref.iso_time(v.get("on_scene_dttm"))
        if scene is None or v.get("battalion") is None:
            continue
        base = v["event"].replace(second=0, microsecond=0)
        base -= dt.timedelta(minutes=base.minute % 15)
        for k in range(4):
            cells[(base - dt.timedelta(minutes=15 * k), v["battalion"])].append((scene - v["event"]).total_seconds())
    want = {k: (len(d), round(sum(d) / len(d), 6)) for k, d in cells.items()}
    assert got == want


def test_stream_upsert_equals_latest_records(spark, tables):
    got = feed_stream.run_stream_feed_upsert(spark, tables)
    cols = got.columns
    want = feed.run_feed_records(spark, tables).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_page_audit_counts(spark, tables):
    pages = pd.read_parquet(f"{tables}/call_feed_pages.parquet")
    got = {r.page_offset: (r.attempts, r.failures) for r in feed.run_feed_page_audit(spark, tables).collect()}
    want = {o: (len(g), int((g.http_status != 200).sum())) for o, g in pages.groupby("page_offset")}
    assert got == want
