"""Zipped workbooks of unknown layout as one typed table.

Each workbook is opened once. Its task stores the rows as text cells and counts
the kinds of cells per column. The sums of these counts over all workbooks
decide the column types, and Spark then casts the stored cells. So a column has
one type however its rows are spread over workbooks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embertide.functions.text import distinct_names
from embertide.session import materialize
from embertide.sources.archives import open_chosen_workbook, spread_archives
from embertide.sources.xlsx import number_text, stream_first_sheet

ROWS_PER_BATCH = 10_000
LONG_RANGE = range(-(1 << 63), 1 << 63)

# A row of a sheet has cells and the header they stand under. The last row of a
# workbook has the names of its columns and the kinds of cells found in each, or
# the error that stopped it.
CELLS = pa.schema([
    ("archive_id", pa.int64()),
    ("header", pa.string()),
    ("cells", pa.list_(pa.string())),
    ("names", pa.list_(pa.string())),
    ("kinds", pa.list_(pa.list_(pa.string()))),
    ("error", pa.string()),
])
CELLS_DDL = (
    "archive_id long, header string, cells array<string>, names array<string>, "
    "kinds array<array<string>>, error string"
)


def _kind_and_text(cell: tuple) -> tuple[str | None, str | None]:
    """What a cell says about its column's type, and its value as text.

    Whole numbers keep all digits. Those beyond 64 bits make the column text.
    """
    kind, text = cell
    if kind is None or text == "":
        return None, None
    if kind == "bool":
        return "other", "TRUE" if text == "1" else "FALSE"
    if kind == "text":
        return "text", text
    if not text.lstrip("-").isdigit():
        value = float(text)
        text = number_text(value)
        if not value.is_integer():
            return ("date" if kind == "date" else "fraction"), text
    if kind == "date":
        return "date", text
    return ("integer" if int(text) in LONG_RANGE else "other"), text


def _decode_book(archive_id: int, status, content) -> Iterator[dict]:
    book, error = open_chosen_workbook(status, content)
    names: list[str | None] = []
    kinds: list[set] = []
    header = None
    try:
        for row in stream_first_sheet(book) if book else ():
            typed = [_kind_and_text(cell) for cell in row]
            if header is None:
                names = [text for _, text in typed]
                header = json.dumps(names)
                continue
            kinds += [set() for _ in typed[len(kinds) :]]
            for seen, (kind, _) in zip(kinds, typed):
                seen.add(kind)
            yield {"archive_id": archive_id, "header": header, "cells": [text for _, text in typed]}
    except Exception as exc:  # a damaged workbook is reported and does not stop the others
        error = f"unreadable_workbook: {exc}"
    kinds += [set() for _ in names[len(kinds) :]]
    names += [None] * (len(kinds) - len(names))
    found = [sorted(kind for kind in seen if kind) for seen in kinds]
    yield {"archive_id": archive_id, "header": header, "names": names, "kinds": found, "error": error}


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            rows = []
            for row in _decode_book(*(batch.column(c)[i].as_py() for c in range(3))):
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, CELLS)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, CELLS)


def column_labels(names: list[str | None]) -> list[str]:
    """Labels of a sheet's columns: the header's names, ``column_<n>`` where it
    has none, and a number added where a name repeats."""
    return distinct_names([name or f"column_{i + 1}" for i, name in enumerate(names)])


def column_type(kinds: set[str]) -> str:
    """The one type that fits all kinds of cells found in a column."""
    if kinds == {"date"}:
        return "timestamp"
    if kinds == {"integer"}:
        return "long"
    return "double" if kinds and kinds <= {"integer", "fraction"} else "string"


def _typed(text: Column, kind: str) -> Column:
    if kind != "timestamp":
        return text.cast(kind)
    # Dates are stored as days since the end of 1899.
    return F.timestamp_seconds(F.round((text.cast("double") - 25569) * 86400).cast("long"))


def read_workbooks(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of all workbooks, archives that gave none with their ``error``).

    ``archives`` has ``archive_id, http_status, content``. Row 1 of each first
    sheet names the columns; every further row of the sheet is a row, also if it
    is empty. Columns come in the order of the workbook with the smallest id,
    then those that only later ones have. Empty cells are null. A workbook that
    breaks off in the middle gives no rows at all.
    """
    spark = archives.sparkSession
    work = spread_archives(archives.select("archive_id", "http_status", "content"))
    stored = materialize(work.mapInArrow(_decode, CELLS_DDL), spark, "workbook-cells")
    ends = stored.where("names IS NOT NULL")
    failed = ends.where("error IS NOT NULL").select("archive_id", "error")

    # One row per different header and set of types, not per workbook, reaches the driver.
    layouts = (
        ends.where("error IS NULL").groupBy("header", "names", "kinds")
        .agg(F.min("archive_id").alias("first")).orderBy("first").collect()
    )
    kinds: dict[str, set] = {}
    places: dict[str, dict[str, int]] = {}
    for layout in layouts:
        for i, label in enumerate(column_labels(layout.names)):
            if layout.names[i] or layout.kinds[i]:
                kinds.setdefault(label, set()).update(layout.kinds[i])
                places.setdefault(label, {})[layout.header] = i
    rows = stored.where("cells IS NOT NULL").join(failed.select("archive_id"), "archive_id", "left_anti")
    columns = []
    # Spark takes names that differ only in case for one column, so these get a number too.
    for (label, found), name in zip(kinds.items(), distinct_names(list(kinds))):
        at = F.create_map(*[F.lit(x) for pair in places[label].items() for x in pair])
        columns.append(_typed(F.get("cells", F.try_element_at(at, F.col("header"))), column_type(found)).alias(name))
    return rows.select(*columns), failed


def load_workbooks(archives: DataFrame) -> DataFrame:
    """Write the table of all workbooks and the report of archives that can't be
    read; return the table."""
    spark = archives.sparkSession
    rows, failed = read_workbooks(archives)
    failed = materialize(failed, spark, "workbook-failures")
    if not rows.columns:
        raise ValueError(f"no workbook has columns; archives that can't be read: {failed.take(20)}")
    return materialize(rows, spark, "workbook-rows")
