"""Inputs that break naive loading; all rows and files here are made up."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from embertide.functions.text import plain_decimal
from embertide.functions.times import parse_call_date, parse_call_time
from embertide.operators.kmeans import kmeans_fixed_point
from embertide.sources import csv_lines
from embertide.sources.archives import decode_workbooks


def one(df):
    return df.first()[0]


def test_signed_long_years_are_no_dates(spark):
    df = spark.range(1)
    assert one(df.select(parse_call_date(F.lit("01/02/+12023")))) is None
    assert one(df.select(parse_call_time(F.lit("01/02/+12023 01:00:00 AM")))) is None
    assert one(df.select(parse_call_date(F.lit("01/02/2023")))) is not None


@pytest.mark.parametrize("value, text", [
    (12345678.0, "12345678.0"), (0.0004, "0.0004"), (-1.25e-5, "-0.0000125"), (1e22, "1" + "0" * 22 + ".0"),
    (123456789.125, "123456789.125"), (51.0, "51.0"), (0.0, "0.0"),
])
def test_plain_decimals(spark, value, text):
    assert one(spark.createDataFrame([(value,)], "x double").select(plain_decimal(F.col("x")))) == text


def test_long_quoted_field_is_counted(spark):
    line = '1,"' + "a,b" * 40000 + '","say ""x, y"" now",4'
    df = spark.createDataFrame([(line,)], "line string")
    assert one(df.select(csv_lines.field_count(F.col("line")))) == 4


def lines(spark, *files):
    rows = [(name, i + 1, f"{n},U{n}" + "," * 33 if i else "header") for name, calls in files for i, n in enumerate([0, *calls])]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def loaded(df):
    return sorted((r.file_name, r.CallNumber) for r in df.collect())


def test_every_file_is_loaded_exactly_once(spark, scratch):
    target = f"{scratch}/calls"
    # What a load that was stopped before its commit leaves behind.
    csv_lines.parse_call_csv(lines(spark, ("a", [1]))).write.parquet(f"{target}/load=000000-cut")
    os.rename(f"{target}/load=000000-cut/_SUCCESS", f"{target}/load=000000-cut/_stopped")
    first = lines(spark, ("a", [1, 2]))
    assert loaded(csv_lines.load_new_files(spark, first, target)) == [("a", 1), ("a", 2)]
    both = lines(spark, ("a", [1, 2]), ("b", [3]))
    assert loaded(csv_lines.load_new_files(spark, both, target)) == [("a", 1), ("a", 2), ("b", 3)]
    replaced = lines(spark, ("a", [1, 5]), ("b", [3]))
    for _ in range(2):
        assert loaded(csv_lines.load_new_files(spark, replaced, target)) == [("a", 1), ("a", 5), ("b", 3)]
    assert loaded(csv_lines.load_new_files(spark, lines(spark, ("b", [3])), target)) == [("b", 3)]
    assert loaded(csv_lines.load_new_files(spark, both, target)) == [("a", 1), ("a", 2), ("b", 3)]


def test_damaged_workbooks_are_reported(spark):
    def archive(book: bytes, flip: bool = False) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("sales.xlsx", book)
        data = bytearray(out.getvalue())
        if flip:
            data[45:60] = b"\xff" * 15
        return bytes(data)

    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as z:
        z.writestr("xl/workbook.xml", "<workbook")
    rows = [(1, 200, archive(os.urandom(500), flip=True)), (2, 200, archive(inner.getvalue())), (3, 404, None)]
    got = decode_workbooks(spark.createDataFrame(rows, "archive_id long, http_status int, content binary")).collect()
    assert sorted(r.archive_id for r in got) == [1, 2, 3] and all(r.error for r in got)


def test_fewer_points_than_clusters_is_an_error(spark):
    with pytest.raises(ValueError, match="distinct points"):
        kmeans_fixed_point(spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "x double"), ["x"], 3)
