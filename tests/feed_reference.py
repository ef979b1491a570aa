"""Plain-Python statements of the feed results, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$")


def iso_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


def versions(tables_dir: str) -> list[dict]:
    pages = pd.read_parquet(f"{tables_dir}/call_feed_pages.parquet")
    out = []
    for p in pages.itertuples():
        if p.http_status != 200:
            continue
        fetched = p.fetched_at.tz_convert(None).to_pydatetime() if p.fetched_at.tzinfo else p.fetched_at.to_pydatetime()
        for pos, rec in enumerate(json.loads(p.body)):
            out.append({"page_id": p.page_id, "page_offset": p.page_offset, "fetched_at": fetched, "pos": pos, **rec})
    return out


def first_good_pages(tables_dir: str) -> list:
    pages = pd.read_parquet(f"{tables_dir}/call_feed_pages.parquet")
    ok = pages[pages.http_status == 200].sort_values(["page_offset", "fetched_at", "page_id"])
    return list(ok.groupby("page_offset").head(1).itertuples())


def api_sample(tables_dir: str, limit: int = 2000) -> list[dict]:
    records = []
    for p in first_good_pages(tables_dir):
        records.extend(json.loads(p.body))
    return records[:limit]


def latest_by_rowid(vs: list[dict]) -> dict[str, dict]:
    best = {}
    for v in vs:
        if v.get("rowid") is None:
            continue
        key = (-v["fetched_at"].timestamp(), v["page_id"], v["pos"])
        if v["rowid"] not in best or key < best[v["rowid"]][0]:
            best[v["rowid"]] = (key, v)
    return {k: v for k, (_, v) in best.items()}


def first_by_rowid(vs: list[dict]) -> dict[str, dict]:
    best = {}
    for v in vs:
        if v.get("rowid") is None:
            continue
        key = (v["fetched_at"], v["page_id"], v["pos"])
        if v["rowid"] not in best or key < best[v["rowid"]][0]:
            best[v["rowid"]] = (key, v)
    return {k: v for k, (_, v) in best.items()}


def with_event(vs: list[dict]) -> list[dict]:
    out = []
    for v in vs:
        ev = iso_time(v.get("received_dttm"))
        if ev is None:
            continue
        out.append({**v, "event": ev, "late": v["fetched_at"] > ev + dt.timedelta(hours=6)})
    return out
