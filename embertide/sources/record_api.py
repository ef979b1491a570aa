"""The call log's record API as a Spark data source.

``spark.read.format("record_api")`` gives the pages of the dataset, one partition
each, so that executors fetch them at the same time; ``readStream`` goes on with
records published since. ``page_records`` turns pages into records.

Options:

* ``url``: the address, in which ``{offset}`` and ``{limit}`` stand for the first
  record and the number of records asked for. Without them, they are added as
  the parameters ``$offset`` and ``$limit``. A folder of stored pages can be read
  as well, by ``file:`` addresses.
* ``limit``: how many records to read; only the pages that hold them are fetched.
  Without it, the source looks for the end of the dataset first.
* ``page_size`` (2000), ``tries`` (6), ``wait`` (1 second before the first repeat,
  twice as long before each further one) and ``timeout`` (60 seconds).
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.error import URLError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from embertide.session import materialize, prepare
from embertide.sources.feed import RECORD_KEYS, page_records
from embertide.sources.remote import Transport, urllib_transport, with_retries

PAGE_SCHEMA = "page_id long, page_offset long, page_limit int, fetched_at timestamp, http_status int, body string"


@dataclass
class PagePartition(InputPartition):
    offset: int
    limit: int


def stored_or_sent(transport: Transport) -> Transport:
    """``transport`` for stored pages too: those past the end of the dataset don't exist."""

    def answer(url: str, timeout: float) -> tuple[int, bytes]:
        try:
            return transport(url, timeout)
        except URLError as exc:
            if isinstance(exc.reason, FileNotFoundError):
                return 200, b"[]"
            raise

    return answer


class RecordPages:
    """Requests to one record API, by the options of the source."""

    def __init__(self, options, transport):
        self.url = options["url"]
        if "{offset}" not in self.url:
            self.url += ("&" if "?" in self.url else "?") + "$limit={limit}&$offset={offset}"
        self.size = int(options.get("page_size", 2000))
        self.timeout = float(options.get("timeout", 60))
        self.request = with_retries(
            stored_or_sent(transport), int(options.get("tries", 6)), float(options.get("wait", 1))
        )

    def fetch(self, offset: int, limit: int) -> str:
        """The JSON array of up to ``limit`` records from ``offset`` on."""
        url = self.url.replace("{offset}", str(offset)).replace("{limit}", str(limit))
        status, body = self.request(url, self.timeout)
        if status != 200:
            raise RuntimeError(f"no records from {url}: status {status}")
        return body.decode()

    def end(self, start: int = 0) -> int:
        """The number of records in the dataset, at least ``start`` of them known.

        Pages twice as far each time are looked at until one is not full, then
        the last full one is searched for in between: a few requests in all.
        """
        first = start // self.size
        found = lambda page: len(json.loads(self.fetch(page * self.size, self.size)))
        full, step = first - 1, 1
        while (count := found(full + step)) == self.size:
            full, step = full + step, step * 2
        short = full + step
        while short - full > 1:
            middle = (full + short) // 2
            at = found(middle)
            if at == self.size:
                full = middle
            else:
                short, count = middle, at
        if found(short + 1):
            raise RuntimeError(f"the page at offset {short * self.size} lacks records")
        return max(start, short * self.size + count)

    def split(self, start: int, end: int) -> list[PagePartition]:
        """The pages that hold the records from ``start`` to ``end``."""
        edges = [start, *range((start // self.size + 1) * self.size, end, self.size), end]
        return [PagePartition(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        body = self.fetch(partition.offset, partition.limit)
        yield (partition.offset // self.size, partition.offset, partition.limit, datetime.now(UTC), 200, body)


class PageReader(DataSourceReader):
    def __init__(self, pages: RecordPages, limit: int | None):
        self.pages, self.limit = pages, limit

    def partitions(self) -> Sequence[InputPartition]:
        end = self.pages.end() if self.limit is None else self.limit
        # Spark reads a single unnamed partition when there is none.
        return self.pages.split(0, end) or [PagePartition(0, self.pages.size)]

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        return self.pages.read(partition)


class PageStreamReader(DataSourceStreamReader):
    def __init__(self, pages: RecordPages):
        self.pages, self.seen = pages, 0

    def initialOffset(self) -> dict:
        return {"records": 0}

    def latestOffset(self) -> dict:
        self.seen = self.pages.end(self.seen)
        return {"records": self.seen}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return self.pages.split(start["records"], end["records"])

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        return self.pages.read(partition)


class RecordApi(DataSource):
    """See the module's text. ``transport`` makes the requests."""

    transport = staticmethod(urllib_transport)

    @classmethod
    def name(cls) -> str:
        return "record_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        limit = self.options.get("limit")
        return PageReader(RecordPages(self.options, self.transport), None if limit is None else int(limit))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PageStreamReader(RecordPages(self.options, self.transport))


def download_records(spark: SparkSession, url: str, source: type[DataSource] = RecordApi, **options) -> DataFrame:
    """All records of a record API, each with its 0-based ``position``.

    The pages are stored before they are read, so each is fetched once. A page
    that can't be had, or lacks records in the middle, fails the job.
    """
    prepare(spark).dataSource.register(source)
    reader = spark.read.format(source.name()).option("url", url)
    for name, value in options.items():
        reader = reader.option(name, value)
    pages = materialize(reader.load(), spark, "api-pages")
    records = F.json_array_length("body")
    last = pages.agg(F.max("page_offset")).first()[0]
    short = pages.where((F.col("page_offset") < last) & (F.coalesce(records, F.lit(0)) < F.col("page_limit")))
    lacking = [row.page_offset for row in short.select("page_offset").take(20)]
    if lacking:
        raise RuntimeError(f"the pages at offsets {lacking} lack records")
    rows = page_records(pages, "page_offset")
    return rows.select((F.col("page_offset") + F.col("pos")).alias("position"), "page_offset", *RECORD_KEYS)


def download_call_records(spark: SparkSession, url: str, **options) -> DataFrame:
    """Download the whole call dataset and write it as one table."""
    return materialize(download_records(spark, url, **options), spark, "downloaded-call-records")
