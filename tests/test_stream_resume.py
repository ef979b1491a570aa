"""Streams over page files that arrive over time: a stop and a restart lose
nothing and count nothing twice."""

import glob
import os
import time
from collections import defaultdict

import pandas as pd

from embertide.sources import feed
from embertide.streaming import feed_stream
from tests import feed_reference as ref


def land_pages(pages: pd.DataFrame, folder: str, start: int, stop: int, per_file: int) -> None:
    """Write pages[start:stop] (in fetch order) as files of ``per_file`` pages."""
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop, per_file):
        pages.iloc[i:min(i + per_file, stop)].to_parquet(f"{folder}/pages-{i:06d}.parquet", index=False)
        time.sleep(0.01)


def test_resume_after_stop(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    pages = pd.read_parquet(f"{tables}/call_feed_pages.parquet").sort_values(["fetched_at", "page_id"])
    folder, half = f"{scratch}/landing", len(pages) // 2
    land_pages(pages, folder, 0, half, 3)
    state = {name: f"{scratch}/{name}" for name in ("hourly", "first", "upsert")}
    feed_stream.stream_calls_per_hour(spark, folder, state["hourly"])
    feed_stream.stream_first_seen_records(spark, folder, state["first"])
    feed_stream.stream_feed_upsert(spark, folder, state["upsert"])
    land_pages(pages, folder, half, len(pages), 3)

    hourly = {(r.window_start, r.call_type): r.records
              for r in feed_stream.stream_calls_per_hour(spark, folder, state["hourly"]).collect()}
    cells = defaultdict(set)
    for v in ref.with_event(ref.versions(tables)):
        if not v["late"]:
            cells[(v["event"].replace(minute=0, second=0, microsecond=0), v.get("call_type"))].add(v.get("rowid"))
    assert hourly == {k: len({x for x in s if x is not None}) for k, s in cells.items()}

    first = feed_stream.stream_first_seen_records(spark, folder, state["first"])
    want = ref.first_by_rowid(ref.versions(tables))
    assert first.count() == len(want)
    assert {r.rowid: r.first_fetched_at for r in first.collect()} == {k: v["fetched_at"] for k, v in want.items()}

    upserted = feed_stream.stream_feed_upsert(spark, folder, state["upsert"])
    latest = feed.run_feed_records(spark, tables).select(*upserted.columns)
    assert upserted.exceptAll(latest).count() == 0 and latest.exceptAll(upserted).count() == 0

    emitted = spark.read.parquet(f"{state['hourly']}/windows").collect()
    keys = [(r.window_start, r.call_type) for r in emitted]
    assert emitted and len(keys) == len(set(keys))
    assert all(hourly[(r.window_start, r.call_type)] == r.records for r in emitted)


def test_continuous_stream_takes_new_files(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    pages = pd.read_parquet(f"{tables}/call_feed_pages.parquet").sort_values(["fetched_at", "page_id"])
    folder, state = f"{scratch}/landing", f"{scratch}/upsert"
    land_pages(pages, folder, 0, len(pages) // 2, 4)
    query = feed_stream.start_stream(spark, folder, state, feed_stream.upsert_handler(state), every="1 second")
    try:
        query.processAllAvailable()
        land_pages(pages, folder, len(pages) // 2, len(pages), 4)
        query.processAllAvailable()
    finally:
        query.stop()
    versions = spark.read.parquet(f"{state}/versions")
    got = feed_stream.current_records(versions)
    latest = feed.run_feed_records(spark, tables).select(*got.columns)
    assert got.exceptAll(latest).count() == 0 and latest.exceptAll(got).count() == 0


def test_a_replaced_page_file_is_another_source(spark, data_root, scratch):
    pages = pd.read_parquet(f"{data_root}/sf0.001/call_feed_pages.parquet")
    for size in (len(pages), len(pages) // 2):
        pages.head(size).to_parquet(f"{scratch}/call_feed_pages.parquet", index=False)
        got = feed_stream.run_stream_feed_upsert(spark, scratch)
        want = feed.run_feed_records(spark, scratch)
        assert sorted(r.rowid for r in got.collect()) == sorted(r.rowid for r in want.collect())


def test_emitted_hours_are_not_counted_again(spark, scratch):
    # Made-up pages of one record each, fetched an hour after its call over four days.
    hours = pd.date_range("2024-05-01", periods=96, freq="h")
    bodies = [f'[{{"rowid": "{i}", "call_type": "Fire", "received_dttm": "{h:%Y-%m-%dT%H:00:00.000}"}}]' for i, h in enumerate(hours)]
    fetched = (hours + pd.Timedelta(hours=1)).as_unit("us").tz_localize("UTC")
    pages = pd.DataFrame({"page_id": range(96), "fetched_at": fetched, "http_status": 200, "body": bodies})
    folder, state = f"{scratch}/landing", f"{scratch}/state"
    hourly = lambda: sorted((r.window_start, r.records) for r in feed_stream.stream_calls_per_hour(spark, folder, state).collect())
    land_pages(pages, folder, 0, 80, 40)
    assert hourly() == [(hour, 1) for hour in hours[:80]]
    # What was stored about the first day is not needed any more.
    for file in glob.glob(f"{state}/kept/*/*/day_key={hours[0].timestamp() // 86400:.0f}/*.parquet"):
        os.rename(file, f"{scratch}/{os.path.basename(file)}")
    land_pages(pages, folder, 80, 96, 16)
    assert hourly() == [(hour, 1) for hour in hours]
