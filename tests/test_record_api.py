"""The record API as a data source, against made-up servers and stored pages."""

import json
import os

import pytest
from pyspark.sql import functions as F

from embertide.session import prepare
from embertide.sources.record_api import RecordApi, RecordPages, download_records


def made_up_api(total, log, missing=()):
    """A source whose server fails the first request of each page, and those of
    ``missing`` pages always. It notes the offsets asked for in the folder ``log``."""

    def answer(url, timeout):
        size, offset = (int(part.rpartition("=")[2]) for part in url.partition("?")[2].split("&"))
        asked = f"{log}/{offset}-{size}"
        if offset in missing or not os.path.exists(asked):
            open(asked, "w").close()
            return 429, b""
        return 200, json.dumps([{"rowid": str(i)} for i in range(offset, min(offset + size, total))]).encode()

    return type("MadeUpApi", (RecordApi,), {"transport": staticmethod(answer)})


@pytest.mark.parametrize("total", [0, 1, 80, 123])
def test_download_ends_with_the_last_record(spark, scratch, total):
    got = download_records(spark, "http://h/calls", made_up_api(total, scratch), page_size=10, tries=2, wait=0)
    rows = sorted((r.position, r.page_offset, r.rowid) for r in got.collect())
    assert rows == [(i, i - i % 10, str(i)) for i in range(total)]


def test_download_fails_when_a_page_is_missing(spark, scratch):
    with pytest.raises(Exception, match="status 429"):
        download_records(spark, "http://h/calls", made_up_api(60, scratch, {20}), page_size=10, tries=2, wait=0)


def test_a_limit_asks_for_its_pages_only(spark, scratch):
    prepare(spark).dataSource.register(made_up_api(1000, scratch))
    pages = spark.read.format("record_api").option("url", "http://h/calls").option("page_size", 10)
    rows = pages.option("limit", 25).option("wait", 0).load().orderBy("page_offset").collect()
    assert [(r.page_offset, r.page_limit, len(json.loads(r.body))) for r in rows] == [(0, 10, 10), (10, 10, 10), (20, 5, 5)]
    assert sorted(os.listdir(scratch)) == ["0-10", "10-10", "20-5"]


def stored_pages(folder, total, size=10):
    for at in range(0, total, size):
        with open(f"{folder}/{at}.json", "w") as fh:
            json.dump([{"rowid": str(i)} for i in range(at, min(at + size, total))], fh)


def test_stored_pages_that_lack_records_are_noticed(spark, scratch):
    stored_pages(scratch, 95)
    address = f"file://{scratch}/{{offset}}.json"
    assert download_records(spark, address, page_size=10).count() == 95
    with open(f"{scratch}/40.json", "w") as fh:
        fh.write('[{"rowid": "40"}]')
    with pytest.raises(Exception, match="lack"):
        download_records(spark, address, page_size=10)


def test_the_end_takes_few_requests():
    asked = []

    def answer(url, timeout):
        offset = int(url.rpartition("=")[2])
        asked.append(offset)
        return 200, json.dumps(list(range(offset, min(offset + 10, 54_321)))).encode()

    assert RecordPages({"url": "http://h/calls", "page_size": 10}, answer).end() == 54_321
    assert len(asked) < 40


def test_a_stream_goes_on_where_it_stopped(spark, scratch):
    os.makedirs(f"{scratch}/pages")
    prepare(spark).dataSource.register(RecordApi)

    def take():
        stream = spark.readStream.format("record_api").option("page_size", 10)
        stream = stream.option("url", f"file://{scratch}/pages/{{offset}}.json").load()
        ids = stream.select(F.explode(F.from_json("body", "array<struct<rowid:string>>")).alias("r")).select("r.rowid")
        query = ids.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
        query.format("parquet").start(f"{scratch}/out").awaitTermination()
        return sorted(int(r.rowid) for r in spark.read.parquet(f"{scratch}/out").collect())

    stored_pages(f"{scratch}/pages", 20)
    assert take() == list(range(20))
    stored_pages(f"{scratch}/pages", 35)
    assert take() == list(range(35))
