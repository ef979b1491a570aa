"""Loading what has no declared columns: workbooks, record keys, archives, large files."""

import hashlib
import os
import random
from datetime import datetime

import pytest

from embertide.functions.text import distinct_names
from embertide.sources.open_records import open_records, record_keys, records_with_all_keys
from embertide.sources.ranges import read_range, stage_large_file
from embertide.sources.unpack import unpack_archives, unpack_folder
from embertide.sources.workbooks import load_workbooks, read_workbooks
from tests.xlsx_builder import archive, workbook

ARCHIVES = "archive_id long, http_status int, content binary"


def archives_of(spark, *books):
    rows = [(i, 200, archive({"book.xlsx": workbook(rows)})) for i, rows in enumerate(books)]
    return spark.createDataFrame(rows, ARCHIVES)


def test_names_stay_apart_whatever_their_case():
    assert distinct_names(["a", "A", "a_2", "b", "a"]) == ["a", "A_3", "a_2", "b", "a_4"]


def test_types_follow_from_all_workbooks(spark):
    first = [["id", "share", "note", "day"], [9007199254740993, 1, "007", ("date", 44562.5)], [2, None, " x ", None]]
    second = [["id", "share", "extra", "day"], [3, 0.25, None, ("date", 44563)], [], [4, 2, 1, None]]
    table = load_workbooks(archives_of(spark, first, second))
    assert table.dtypes == [
        ("id", "bigint"), ("share", "double"), ("note", "string"), ("day", "timestamp"), ("extra", "bigint"),
    ]
    rows = sorted((tuple(r) for r in table.collect()), key=str)
    assert rows == sorted([
        (9007199254740993, 1.0, "007", datetime(2022, 1, 1, 12), None), (2, None, " x ", None, None),
        (3, 0.25, None, datetime(2022, 1, 2), None), (None,) * 5, (4, 2.0, None, None, 1),
    ], key=str)


def test_columns_without_a_proper_name(spark):
    table = load_workbooks(archives_of(spark, [["x", None, "X", "x"], [1, 2, "a", 1.5, "beyond"]]))
    assert table.columns == ["x", "column_2", "X_2", "x_3", "column_5"]
    assert tuple(table.first()) == (1, 2, "a", 1.5, "beyond")


def test_mixed_kinds_and_huge_numbers_are_text(spark):
    table = load_workbooks(archives_of(spark, [["a", "b", "c"], [1, 10**20, None], ["x", 5, None]]))
    assert table.dtypes == [("a", "string"), ("b", "string"), ("c", "string")]
    assert sorted(tuple(r) for r in table.collect()) == [("1", str(10**20), None), ("x", "5", None)]


def test_workbooks_that_fail_are_reported(spark):
    good = archives_of(spark, [["a"], [1]])
    bad = spark.createDataFrame(
        [(7, 404, None), (8, 200, b"no archive"), (9, 200, archive({"book.xlsx": b"no workbook"}))], ARCHIVES)
    rows, failed = read_workbooks(good.unionByName(bad))
    assert [r.a for r in rows.collect()] == [1]
    assert {r.archive_id: r.error.split(":")[0] for r in failed.collect()} == {
        7: "download", 8: "unreadable", 9: "unreadable_workbook"}


def test_every_key_is_a_column(spark):
    # Made-up records with keys that are declared nowhere.
    bodies = ['[{"A": 1, "a": "x", "o": {"p": null, "q": [{"r": 1}]}, "n": 1.5, "m": 1, "z": null, "t": true}]',
              '[{"A": 2, "m": "t", "n": 3, "o": {"s t": 2}}, {}]', "[]", "broken"]
    pages = spark.createDataFrame(
        [(200, b, datetime(2024, 1, i + 1)) for i, b in enumerate(bodies)] + [(500, '[{"e": 1}]', None)],
        "http_status int, body string, fetched_at timestamp")
    records = open_records(pages)
    keys = record_keys(records)
    got = {r.key: (r.column_type, r.filled, r.missing, r.last_seen.day) for r in keys.collect()}
    assert got == {
        "A": ("long", 2, 1, 2), "a": ("string", 1, 2, 1), "o": ("struct", 2, 1, 2), "n": ("double", 2, 1, 2),
        "m": ("string", 2, 1, 2), "z": ("string", 0, 3, 1), "t": ("boolean", 1, 2, 1),
    }
    table = records_with_all_keys(records, keys)
    assert table.columns == ["A", "a_2", "m", "n", "o", "t", "z"]
    rows = {r.A: r for r in table.collect()}
    assert set(rows) == {1, 2, None} and rows[1].a_2 == "x" and rows[2]["o"]["s t"] == 2
    assert rows[1]["o"]["q"][0]["r"] == 1 and rows[2].m == "t" and rows[1].m == "1"


def damaged(data, member):
    """The archive with one byte of the stored ``member`` turned over."""
    at = data.index(member)
    return data[:at] + bytes([data[at] ^ 255]) + data[at + 1 :]


def test_members_come_with_their_content(spark, scratch):
    files = {"a.txt": b"one", "in/b.bin": bytes(range(256)), "in/": b"", "empty": b"", "bad.txt": b"broken member"}
    data = damaged(archive(files), b"broken member")
    want = {("a.txt", b"one", None), ("in/b.bin", bytes(range(256)), None), ("empty", b"", None), ("bad.txt", None, "damaged")}
    rows = [(1, data), (2, b"no archive"), (3, None)]
    members, failed = unpack_archives(spark.createDataFrame(rows, "archive_id long, content binary"))
    content = lambda r: None if r.content is None else bytes(r.content)
    assert {(r.member, content(r), r.error) for r in members.collect()} == want
    assert [tuple(r) for r in failed.collect()] == [(2, "unreadable")]

    for name, body in {"one.zip": data, "two.ZIP": b"no archive", "notes.txt": b"x"}.items():
        with open(f"{scratch}/{name}", "wb") as fh:
            fh.write(body)
    members, failed = unpack_folder(spark, scratch)
    assert {(r.member, content(r), r.error) for r in members.collect()} == want
    assert [r.path.rpartition("/")[2] for r in failed.collect()] == ["two.ZIP"]


@pytest.fixture()
def large(scratch):
    data = random.Random(5).randbytes(10_500)
    with open(f"{scratch}/source.csv", "wb") as fh:
        fh.write(data)
    return f"file://{scratch}/source.csv", data, scratch


def test_ranges_add_up_to_the_file(spark, large):
    url, data, scratch = large
    manifest = stage_large_file(spark, url, f"{scratch}/staged", "copy.csv", range_bytes=1000)
    rows = sorted(tuple(r) for r in manifest.collect())
    assert rows == [(i, len(data[i : i + 1000]), hashlib.sha256(data[i : i + 1000]).hexdigest()) for i in range(0, 10_500, 1000)]
    assert open(f"{scratch}/staged/copy.csv", "rb").read() == data


def test_only_lost_ranges_are_fetched_again(spark, large):
    url, data, scratch = large

    def read(url, start, length):
        with open(f"{scratch}/log", "a") as fh:
            fh.write(f"{start}\n")
        if start == 3000 and not os.path.exists(f"{scratch}/mended"):
            raise ConnectionError("reset by peer")
        return read_range(url, start, length)

    stage = lambda: stage_large_file(spark, url, f"{scratch}/staged", "copy.csv", range_bytes=1000, tries=2, read=read)
    with pytest.raises(RuntimeError, match="3000"):
        stage()
    assert not os.path.exists(f"{scratch}/staged/copy.csv")
    open(f"{scratch}/mended", "w").close()
    assert stage().count() == 11
    asked = [int(line) for line in open(f"{scratch}/log")]
    assert asked.count(3000) == 3 and all(asked.count(i) == 1 for i in range(1000, 10_500, 1000) if i != 3000)
    assert open(f"{scratch}/staged/copy.csv", "rb").read() == data
    # A changed source is fetched anew, and an empty one gives an empty file.
    with open(f"{scratch}/source.csv", "wb"):
        pass
    assert stage().count() == 0 and os.path.getsize(f"{scratch}/staged/copy.csv") == 0
