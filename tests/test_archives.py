"""Zipped invoice workbooks: members, workbook choice, decoding and typing."""

import datetime as dt

from embertide.sources.archives import (
    SALES_COLUMNS,
    merge_deliveries,
    select_workbook,
    workbook_column_types,
    zip_members,
    zipped_workbook_sales,
)
from embertide.sources.xlsx import read_first_sheet
from tests.xlsx_builder import archive, workbook

# Invoice lines and archives below are made up for the test, including a
# deliberately truncated archive.
HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
# Serial 44927.5 is 2023-01-01 12:00:00.
LINES = [
    [536365, "85123A", "WHITE HANGER", 6, ("date", 44927.5), 2.55, 17850, "United Kingdom"],
    ["C536379", "D", "Discount", -1, ("date", 44927.25), 27.5, None, "United Kingdom"],
    [536366, 22633, None, 0, ("date", 44928), 1.85, 17850, "France"],
]


def archives_frame(spark, entries):
    rows = [(i, f"a{i}.zip", f"https://example.invalid/a{i}.zip", dt.datetime(2023, 1, 1), status, content)
            for i, (status, content) in enumerate(entries)]
    return spark.createDataFrame(
        rows, "archive_id long, archive_name string, source_url string, fetched_at timestamp, "
              "http_status int, content binary")


def sample_archives(spark):
    book = workbook([HEADER] + LINES, second_sheet=[["Notes"], ["ignored"]])
    return archives_frame(spark, [
        (200, archive({"README.txt": b"x", "Retail.XLSX": book})),
        (200, archive({"b.xlsx": workbook([HEADER, LINES[0]]), "a.xlsx": book, "n.txt": b""})),
        (200, archive({"export/nested/book.xlsx": book})),
        (200, archive({"invoices.csv": b"a,b"})),
        (404, None),
        (200, b"PK\x03\x04 truncated"),
    ])


def test_member_listing(spark):
    got = {(r.archive_id, r.member): (r.top_level, r.size) for r in zip_members(sample_archives(spark)).collect()}
    assert got[(2, "export/nested/book.xlsx")][0] is False
    assert got[(0, "README.txt")] == (True, 1)
    assert not any(a == 5 for a, _ in got)


def test_workbook_choice_and_errors(spark):
    got = {r.archive_id: (r.workbook, r.error) for r in select_workbook(sample_archives(spark)).collect()}
    assert got == {0: ("Retail.XLSX", None), 1: ("a.xlsx", None), 2: (None, "no_workbook"),
                   3: (None, "no_workbook"), 4: (None, "download"), 5: (None, "unreadable")}


def test_sales_rows_are_typed_and_amounted(spark):
    sales, failed = zipped_workbook_sales(sample_archives(spark))
    rows = sorted(sales.where("archive_id = 0").collect(), key=lambda r: r.InvoiceNo)
    assert [r.InvoiceNo for r in rows] == ["536365", "536366", "C536379"]
    first = rows[0]
    assert (first.StockCode, first.Quantity, first.InvoiceDate, first.CustomerID) == (
        "85123A", 6, dt.datetime(2023, 1, 1, 12, 0), 17850.0)
    assert first.SalesAmount == 6 * 2.55
    assert rows[1].StockCode == "22633" and rows[1].Description is None and rows[1].SalesAmount == 0.0
    assert rows[2].SalesAmount == -27.5 and rows[2].CustomerID is None
    assert sales.count() == 6
    assert {r.archive_id: r.error for r in failed.collect()} == {2: "no_workbook", 3: "no_workbook", 4: "download",
                                                                5: "unreadable"}


def test_inline_strings_and_skipped_cells():
    rows = read_first_sheet(workbook([["a", None, "c"], [1, 2.5, None]], inline=True))
    assert rows[0] == [("text", "a"), (None, None), ("text", "c")]
    assert rows[1] == [("number", 1.0), ("number", 2.5)]


def test_column_types(spark):
    got = {r.column_name: (r.position, r.inferred_type, r.non_empty)
           for r in workbook_column_types(sample_archives(spark)).collect()}
    # Archives 0 and 1 each choose a workbook with the three lines.
    assert got["InvoiceNo"] == (0, "string", 6)
    assert got["InvoiceDate"] == (4, "timestamp", 6)
    assert got["Quantity"] == (3, "long", 6)
    assert got["UnitPrice"] == (5, "double", 6)
    assert got["CustomerID"] == (6, "long", 4)
    assert got["Description"][1:] == ("string", 4)


def test_task_side_choice_agrees_with_select_workbook(spark, data_root):
    from embertide.sources.archives import open_chosen_workbook

    archives = spark.read.parquet(f"{data_root}/sf0.01/retail_archives.parquet")
    chosen = {r.archive_id: r.error for r in select_workbook(archives).collect()}
    for r in archives.collect():
        _, error = open_chosen_workbook(r.http_status, r.content)
        assert error == chosen[r.archive_id]


def test_merged_lines_stand_as_often_as_in_their_fullest_delivery(spark):
    kinds = ", ".join(f"{n} {t}" for n, t in SALES_COLUMNS)
    line = lambda no: (no, "S", None, 1, None, 2.5, None, "X")
    lines = spark.createDataFrame([line("1"), line("1"), line("2")], kinds)
    delivered = [(7, "1"), (7, "3"), (7, "3"), (8, "3"), (8, "2"), (8, "2"), (8, "2")]
    sales = spark.createDataFrame([(a, *line(no)) for a, no in delivered], f"archive_id long, {kinds}")
    merged = merge_deliveries(lines, sales)
    assert sorted(r.InvoiceNo for r in merged.collect()) == ["1", "1", "2", "2", "2", "3", "3"]
    again = merge_deliveries(merged, sales)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
