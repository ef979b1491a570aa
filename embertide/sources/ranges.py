"""Copy one very large remote file into shared storage by byte ranges.

Many tasks fetch ranges of the file at once and write each at its place in a
hidden file. What each task has stored is written down in a journal, so a run
that follows a failure fetches only ranges that are missing. The file gets its
name once all ranges are there.
"""

from __future__ import annotations

import hashlib
import os
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.session import committed_writes, materialize, source_tag, write_parquet
from embertide.sources.remote import as_uri

RANGE_BYTES = 262_144
# Ranges that a task fetches one after the other.
RANGES_PER_TASK = 256
RANGE_SCHEMA = "range_start long, length long, sha256 string, error string"

# Gives the bytes of a range, the size of the whole file, and a text that changes with the file.
ReadRange = Callable[[str, int, int], tuple[bytes, int, str]]


def _web_range(url: str, start: int, length: int, timeout: float) -> tuple[bytes, int, str]:
    wanted = urllib.request.Request(url, headers={"Range": f"bytes={start}-{start + length - 1}"})
    try:
        with urllib.request.urlopen(wanted, timeout=timeout) as answer:
            data, status, headers = answer.read(), answer.status, answer.headers
    except urllib.error.HTTPError as exc:
        data, status, headers = b"", exc.code, exc.headers
    # A range past the end, as asked of an empty file, has status 416 and the size alone.
    if status not in (206, 416):
        raise OSError(f"the server answered a range request with status {status}")
    version = headers.get("ETag") or headers.get("Last-Modified") or ""
    return data, int(headers["Content-Range"].rpartition("/")[2]), version


def read_range(url: str, start: int, length: int, timeout: float = 60.0) -> tuple[bytes, int, str]:
    """A byte range of the file at ``url``, its whole size and its version.

    Web servers get a range request; any other address is opened in place.
    """
    if urlsplit(url).scheme in ("http", "https"):
        return _web_range(url, start, length, timeout)
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(as_uri(url))
    version = str(store.get_file_info(path).mtime_ns)
    with store.open_input_file(path) as file:
        size = file.size()
        return file.read_at(max(0, min(length, size - start)), start), size, version


def _fetch_into(url: str, path: str, source: tuple[int, str], read: ReadRange):
    """Fetch ranges into their place in the file at ``path``, and tell their digests."""

    def fetch(file: int, start: int, length: int) -> str:
        data, *found = read(url, start, length)
        if tuple(found) != source:
            raise OSError(f"the file changed from {source} to {tuple(found)}")
        if len(data) != length:
            raise OSError(f"the answer ended after {len(data)} of {length} bytes")
        done = 0
        while done < length:
            done += os.pwrite(file, data[done:], start + done)
        return hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file = os.open(path, os.O_WRONLY)
        try:
            for pdf in batches:
                rows = []
                for start, length in zip(pdf["range_start"], pdf["length"]):
                    try:
                        rows.append((start, length, fetch(file, int(start), int(length)), None))
                    except Exception as exc:  # a lost range is fetched again alone
                        rows.append((start, length, None, f"{type(exc).__name__}: {exc}"))
                # A range counts as stored only when it would outlast this machine.
                os.fsync(file)
                yield pd.DataFrame(rows, columns=["range_start", "length", "sha256", "error"])
        finally:
            os.close(file)

    return run


def stage_large_file(
    spark: SparkSession, url: str, target_dir: str, name: str, range_bytes: int = RANGE_BYTES, tries: int = 4,
    read: ReadRange = read_range,
) -> DataFrame:
    """Copy the file at ``url`` to ``target_dir/name`` and return its manifest.

    The manifest has a row per range: ``range_start, length, sha256``. Ranges
    that fail are asked for again, up to ``tries`` times. If some are still
    missing then, the job fails, and calling it again fetches only those.
    ``target_dir`` must be a folder mounted under the same path on all machines,
    as ranges are written in place. A file already staged is replaced at once.
    """
    folder = as_uri(target_dir).removeprefix("file://").rstrip("/")
    if urlsplit(folder).scheme:
        raise ValueError(f"ranges can be written only into a mounted folder, not to {target_dir}")
    os.makedirs(folder, exist_ok=True)
    _, size, version = read(url, 0, 1)
    # Ranges of another version of the file never mix in, as they go by another name.
    work = f"{folder}/.{name}.{source_tag(url, str(size), version, str(range_bytes))}"
    journal, partial = f"{work}.ranges", f"{work}.partial"
    if not os.path.exists(partial):
        _set_aside(journal)
        with open(partial, "ab"):
            pass
    start = F.col("id") * range_bytes
    ranges = spark.range(-(-size // range_bytes)).select(
        start.alias("range_start"), F.least(F.lit(range_bytes), F.lit(size) - start).alias("length")
    )
    for _ in range(tries):
        stored = _stored_ranges(spark, journal)
        missing = ranges.join(stored, "range_start", "left_anti")
        left = missing.count()
        if not left:
            break
        tasks = max(1, min(left, max(spark.sparkContext.defaultParallelism, left // RANGES_PER_TASK)))
        fetched = missing.repartition(tasks, "range_start").mapInPandas(_fetch_into(url, partial, (size, version), read), RANGE_SCHEMA)
        write_parquet(fetched, f"file://{journal}/round={uuid.uuid4().hex}")
    stored = _stored_ranges(spark, journal)
    lost = [r.range_start for r in ranges.join(stored, "range_start", "left_anti").take(20)]
    if lost:
        raise RuntimeError(f"ranges at {lost} could not be fetched")
    manifest = materialize(stored, spark, "staged-ranges")
    os.replace(partial, f"{folder}/{name}")
    _set_aside(journal)
    return manifest


def _set_aside(journal: str) -> None:
    """Put away a journal whose bytes have been published, so that it is not taken up again."""
    if os.path.exists(journal):
        os.replace(journal, f"{journal}-{uuid.uuid4().hex}")


def _stored_ranges(spark: SparkSession, journal: str) -> DataFrame:
    rounds = committed_writes(spark, f"file://{journal}", "round=*")
    if not rounds:
        return spark.createDataFrame([], "range_start long, length long, sha256 string")
    return spark.read.parquet(*rounds).where("sha256 IS NOT NULL").select("range_start", "length", "sha256")
