"""Unpack ZIP archives into one row per member file, with its content.

Archives held in a table are unpacked where their row is. Archives that lie in a
folder are listed first, and their members are then dealt out, so that a large
archive is unpacked by many tasks, each reading only the members it was given.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.session import materialize
from embertide.sources.archives import load_archives, spread_archives
from embertide.sources.remote import as_uri

# A row can't hold more.
LARGEST_CONTENT = (1 << 31) - (1 << 20)
MEMBERS_PER_TASK = 64
BYTES_PER_TASK = 128 << 20

MEMBER = "member string, size long, content binary, error string"


def member_content(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[bytes | None, str | None]:
    """(content, None), or (None, ``damaged``) if the member can't be unpacked or
    doesn't match its checksum. Larger than a row can be, it is ``too_large``."""
    if info.file_size > LARGEST_CONTENT:
        return None, "too_large"
    try:
        with archive.open(info) as member:
            content = member.read()
        return (content, None) if len(content) == info.file_size else (None, "damaged")
    except Exception:  # damaged data fails in many ways, such as zlib.error or a wrong checksum
        return None, "damaged"


def files_in(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """The members that are files. Several may have one name."""
    return [info for info in archive.infolist() if not info.filename.endswith("/")]


def _rows(key: str, kind: pa.DataType, value, archive: zipfile.ZipFile, infos: Iterable) -> Iterator[pa.RecordBatch]:
    """One batch per member, so that no more than one is held at a time."""
    for info in infos:
        content, error = member_content(archive, info)
        yield pa.RecordBatch.from_arrays(
            [pa.array([value], kind), pa.array([info.filename]), pa.array([info.file_size], pa.int64()),
             pa.array([content], pa.binary()), pa.array([error], pa.string())],
            [key, "member", "size", "content", "error"],
        )


def unpack_archives(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members of all archives, archives that can't be read).

    ``archives`` has ``archive_id, content``. Members are ``archive_id, member,
    size, content, error``. An empty file has empty content. An archive without
    content gives no rows; one that is no ZIP archive is reported.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_id, content in zip(batch.column("archive_id"), batch.column("content")):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content.as_buffer()))
                except (zipfile.BadZipFile, ValueError, OSError):
                    yield pa.RecordBatch.from_pylist(
                        [{"archive_id": archive_id.as_py(), "error": "unreadable"}],
                        pa.schema([("archive_id", pa.int64()), ("member", pa.string()), ("size", pa.int64()),
                                   ("content", pa.binary()), ("error", pa.string())]),
                    )
                    continue
                yield from _rows("archive_id", pa.int64(), archive_id.as_py(), archive, files_in(archive))

    work = spread_archives(archives.select("archive_id", "content").where("content IS NOT NULL"))
    stored = materialize(work.mapInArrow(unpack, f"archive_id long, {MEMBER}"), archives.sparkSession, "archive-members")
    return stored.where("member IS NOT NULL"), stored.where("member IS NULL").select("archive_id", "error")


def _open(path: str):
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(as_uri(path))
    return store.open_input_file(name)


def unpack_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(members of all ``.zip`` files in a folder, files that can't be read).

    Like ``unpack_archives``, with the ``path`` of the archive in place of its id.
    """

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                try:
                    with _open(path) as file:
                        sizes = [info.file_size for info in files_in(zipfile.ZipFile(file))]
                except (zipfile.BadZipFile, ValueError, OSError):
                    sizes = [None]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * n, pa.string()), pa.array(range(n), pa.int64()), pa.array(sizes, pa.int64())],
                    ["path", "nth", "size"],
                )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted: dict[str, list[int]] = {}
            for path, nth in zip(batch.column("path").to_pylist(), batch.column("nth").to_pylist()):
                wanted.setdefault(path, []).append(nth)
            for path, members in wanted.items():
                with _open(path) as file:
                    archive = zipfile.ZipFile(file)
                    infos = files_in(archive)
                    yield from _rows("path", pa.string(), path, archive, [infos[nth] for nth in members])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{zip,ZIP}").load(folder).select("path")
    parts = max(1, spark.sparkContext.defaultParallelism)
    listed = materialize(
        files.repartition(parts).mapInArrow(list_members, "path string, nth long, size long"), spark, "archive-listing"
    )
    count, size = listed.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tasks = max(1, count // MEMBERS_PER_TASK, size // BYTES_PER_TASK)
    dealt = listed.where("size IS NOT NULL").select("path", "nth").repartition(tasks, "path", "nth")
    members = materialize(dealt.mapInArrow(unpack, f"path string, {MEMBER}"), spark, "archive-members")
    return members, listed.where("size IS NULL").select("path", F.lit("unreadable").alias("error"))


def run_unpack_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all members of the downloaded archives, and the report of archives
    that can't be read; return the members."""
    members, failed = unpack_archives(load_archives(spark, tables_dir))
    materialize(failed, spark, "archives-not-unpacked")
    return members
