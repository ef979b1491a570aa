"""Incident reports over pages that arrive in several batches, with a stop in between."""

import glob
import json
import random
from datetime import datetime, timedelta

import pandas as pd

from embertide.streaming.incident_reports import incident_reports, start_incident_reports
from tests.test_stream_resume import land_pages


def test_each_incident_is_reported_once(spark, scratch):
    # Made-up pages every five hours, on which incidents come back after a while or not at all.
    rng = random.Random(6)
    start, rows = datetime(2024, 5, 1), []
    for i in range(60):
        records = [
            {"incident_number": rng.choice([str(i // 6), str(rng.randrange(12)), None]), "rowid": rng.choice("abc"), "unit_id": rng.choice(["u", None])}
            for _ in range(4)
        ]
        rows.append((i, start + timedelta(hours=5 * i), 200 if i % 7 else 429, json.dumps([{k: v for k, v in r.items() if v} for r in records])))
    pages = pd.DataFrame(rows, columns=["page_id", "fetched_at", "http_status", "body"])
    pages["fetched_at"] = pages["fetched_at"].astype("datetime64[us]").dt.tz_localize("UTC")

    open_reports, want = {}, []
    for _, at, status, body in rows:
        for r in json.loads(body) if status == 200 else []:
            number = r.get("incident_number")
            if number and number in open_reports and at - open_reports[number][1] > timedelta(hours=24):
                want.append((number, *open_reports.pop(number)))
            if number:
                report = open_reports.setdefault(number, [at, at, 0, set(), set()])
                report[1], report[2] = at, report[2] + 1
                report[3].add(r["rowid"])
                report[4] |= {r["unit_id"]} if "unit_id" in r else set()
    closed = len(want)
    want = sorted((*r[:4], len(r[4]), len(r[5])) for r in [*want, *((n, *r) for n, r in open_reports.items())])
    assert closed > 10 and len(want) > closed

    folder, state = f"{scratch}/landing", f"{scratch}/state"
    land_pages(pages, folder, 0, 25, 10)
    start_incident_reports(spark, folder, state, files_per_batch=1).awaitTermination()
    land_pages(pages, folder, 25, 60, 20)
    got = incident_reports(spark, folder, state, files_per_batch=1)
    assert sorted(tuple(r) for r in got.collect()) == want
    # Nothing is kept about closed reports.
    kept = lambda name: spark.read.format("statestore").option("stateVarName", name).load(f"{state}/checkpoint")
    assert kept("report").count() < len(want) and len(glob.glob(f"{state}/reports/*.parquet")) > 1
    still_open = {r.incident_number for r in kept("report").select("key.incident_number").collect()}
    assert {r.incident_number for r in kept("met").select("key.incident_number").collect()} <= still_open
