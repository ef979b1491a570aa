"""Fetching remote files on executors.

``fetch_urls`` downloads the bytes behind a table of URLs, one task per slice
of URLs, and reports status and content per URL instead of failing the job.
``stage_remote_files`` copies the files named in a manifest into shared
storage (write to a temporary name, then rename, so a retried task never
leaves a half-written file) so that Spark can scan them.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embertide.session import materialize
from embertide.sources.archives import decode_workbooks, zipped_workbook_sales_from

FETCH_SCHEMA = "url string, status int, content binary, error string"
STAGE_SCHEMA = "url string, path string, bytes long, error string"

Transport = Callable[[str, float], tuple[int, bytes]]


def urllib_transport(url: str, timeout: float) -> tuple[int, bytes]:
    """GET ``url``; returns (status, body). ``file://`` URLs answer 200."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read()
    except urllib.error.HTTPError as exc:
        return exc.code, b""


def with_retries(transport: Transport, tries: int, wait: float) -> Transport:
    """Repeat requests that fail in a way that may pass: no answer, 429 or 5xx."""

    def request(url: str, timeout: float) -> tuple[int, bytes]:
        for left in reversed(range(tries)):
            try:
                status, body = transport(url, timeout)
                if left == 0 or not (status == 429 or status >= 500):
                    return status, body
            except Exception:
                if left == 0:
                    raise
            time.sleep(wait * 2 ** (tries - 1 - left))
        raise ValueError("at least one try is needed")

    return request


def _fetch_batches(transport: Transport, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                try:
                    status, body = transport(url, timeout)
                except Exception as exc:  # network failures become rows, not job failures
                    out.append((url, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                if status != 200:
                    out.append((url, status, None, f"download failed with status {status}"))
                else:
                    out.append((url, status, body, None))
            yield pd.DataFrame(out, columns=["url", "status", "content", "error"])

    return run


def fetch_urls(
    urls: DataFrame, url_col: str = "url", transport: Transport | None = None, timeout: float = 60.0,
    tries: int = 1, wait: float = 1.0,
) -> DataFrame:
    """(url, status, content, error) for every distinct URL; any status but
    200 gives no content and an error naming the status.

    Requests that fail for a time are made up to ``tries`` times, the first
    repeat after ``wait`` seconds and each further one after twice as long.
    """
    distinct = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    parts = max(1, urls.sparkSession.sparkContext.defaultParallelism)
    fn = _fetch_batches(with_retries(transport or urllib_transport, tries, wait), timeout)
    return distinct.repartition(parts, "url").mapInPandas(fn, FETCH_SCHEMA)


def as_uri(path: str) -> str:
    """Hadoop-style ``file:/x`` and bare ``/x`` paths as ``file:///x`` URIs."""
    if path.startswith("/"):
        return "file://" + path
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def _stream_copy(url: str, timeout: float, filesystem, path: str, chunk: int = 1 << 22) -> tuple[int, int]:
    """Copy ``url`` to ``path`` in chunks; returns (status, bytes written)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            size = 0
            with filesystem.open_output_stream(path) as stream:
                while block := resp.read(chunk):
                    stream.write(block)
                    size += len(block)
            expected = resp.headers.get("Content-Length") if resp.headers else None
            if expected is not None and size != int(expected):
                raise OSError(f"download ended after {size} of {expected} bytes")
            return getattr(resp, "status", None) or 200, size
    except urllib.error.HTTPError as exc:
        return exc.code, 0


def _stage_batches(target_dir: str, transport: Transport | None, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(as_uri(target_dir))
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            out = []
            for url, name in zip(pdf["url"], pdf["name"]):
                final = f"{root}/{name}"
                try:
                    partial = f"{root}/.{name}.{uuid.uuid4().hex}.partial"
                    if transport is None:
                        status, size = _stream_copy(url, timeout, filesystem, partial)
                    else:
                        status, body = transport(url, timeout)
                        size = len(body)
                        if status == 200:
                            with filesystem.open_output_stream(partial) as stream:
                                stream.write(body)
                    if status != 200:
                        out.append((url, None, None, f"download failed with status {status}"))
                        continue
                    filesystem.move(partial, final)
                    out.append((url, f"{target_dir.rstrip('/')}/{name}", size, None))
                except Exception as exc:  # one bad URL must not fail the other files
                    out.append((url, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["url", "path", "bytes", "error"])

    return run


def stage_remote_files(
    manifest: DataFrame,
    target_dir: str,
    transport: Transport | None = None,
    timeout: float = 600.0,
) -> DataFrame:
    """Copy each ``url`` of the manifest to ``target_dir/name``; returns
    (url, path, bytes, error) per entry. ``target_dir`` must be shared by all
    executors (a distributed file system or a shared mount)."""
    parts = max(1, manifest.sparkSession.sparkContext.defaultParallelism)
    entries = manifest.select("url", "name").repartition(parts, "url")
    return entries.mapInPandas(_stage_batches(target_dir, transport, timeout), STAGE_SCHEMA)


def fetch_workbook_sales(
    urls: DataFrame, transport: Transport | None = None, timeout: float = 60.0
) -> tuple[DataFrame, DataFrame]:
    """Sales rows of the zipped workbooks behind ``archive_id, url``, and the
    archives that gave none with their reason. Downloads are written once."""
    spark = urls.sparkSession
    fetched = materialize(fetch_urls(urls, transport=transport, timeout=timeout), spark, "fetched-workbooks")
    archives = urls.join(fetched, "url").select("archive_id", F.col("status").alias("http_status"), "content")
    return zipped_workbook_sales_from(materialize(decode_workbooks(archives), spark, "decoded-workbooks"))


def load_workbook_urls(urls: DataFrame, transport: Transport | None = None, timeout: float = 60.0) -> DataFrame:
    """Write the sales table of the zipped workbooks behind ``archive_id, url``
    and the report of failed ones; return the sales table."""
    sales, failed = fetch_workbook_sales(urls, transport, timeout)
    materialize(failed, urls.sparkSession, "workbook-url-failures")
    return materialize(sales, urls.sparkSession, "workbook-url-sales")
