"""Downloaded ZIP archives of invoice workbooks (``retail_archives``).

Archives cannot be split, so each one is decoded whole inside a task by
``mapInPandas``; archives are spread over tasks by id and Arrow batches are
kept small because a row carries a whole archive. Everything after decoding
(choosing a workbook, typing, summing) is ordinary Spark.
"""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.sources.xlsx import number_text, read_first_sheet, serial_to_datetime
from embertide.session import fresh_output, materialize, prepare, read_table, write_parquet

# Archives per task, on average: a row carries a whole archive, so tasks (and
# the Arrow batches inside them) are kept to a handful of archives.
ARCHIVES_PER_TASK = 8

MEMBER_SCHEMA = "archive_id long, member string, top_level boolean, size long, readable boolean"

SALES_COLUMNS = [
    ("InvoiceNo", "string"),
    ("StockCode", "string"),
    ("Description", "string"),
    ("Quantity", "long"),
    ("InvoiceDate", "timestamp"),
    ("UnitPrice", "double"),
    ("CustomerID", "double"),
    ("Country", "string"),
]
SALES_SCHEMA = "archive_id long, " + ", ".join(f"{n} {t}" for n, t in SALES_COLUMNS) + ", error string"

KIND_SCHEMA = (
    "archive_id long, column_name string, position int, dates long, integers long, "
    "fractions long, texts long, others long"
)


def load_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "retail_archives")


def spread_archives(archives: DataFrame) -> DataFrame:
    """Hash the archives over enough tasks for a few archives each (the row
    count of a Parquet table comes from its metadata)."""
    count = archives.count()
    parts = max(archives.sparkSession.sparkContext.defaultParallelism, math.ceil(count / ARCHIVES_PER_TASK), 1)
    return archives.repartition(parts, "archive_id")


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for aid, content in zip(pdf["archive_id"], pdf["content"]):
            if content is None:
                continue
            try:
                infos = zipfile.ZipFile(io.BytesIO(content)).infolist()
            except (zipfile.BadZipFile, ValueError, OSError):
                out.append((aid, None, None, None, False))
                continue
            for info in infos:
                out.append((aid, info.filename, "/" not in info.filename, info.file_size, True))
        yield pd.DataFrame(out, columns=["archive_id", "member", "top_level", "size", "readable"])


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of every archive with content; an archive that is
    not a readable ZIP gives one row with ``readable`` false and no member."""
    return spread_archives(archives.select("archive_id", "content")).mapInPandas(_list_members, MEMBER_SCHEMA)


def zip_members(archives: DataFrame) -> DataFrame:
    """Members of every readable archive: name, top-level flag, size."""
    listed = archive_members(archives).where(F.col("readable"))
    return listed.select("archive_id", "member", "top_level", "size")


def select_workbook(archives: DataFrame) -> DataFrame:
    """Per archive, the top-level ``.xlsx`` member with the smallest name, or
    the reason there is none: download, unreadable or no_workbook."""
    members = archive_members(archives)
    per_archive = members.groupBy("archive_id").agg(
        F.min(F.when(F.col("top_level") & F.lower("member").endswith(".xlsx"), F.col("member"))).alias("_wb"),
        F.bool_and("readable").alias("_readable"),
    )
    meta = archives.select("archive_id", "http_status", F.col("content").isNull().alias("_empty"))
    joined = meta.join(per_archive, "archive_id", "left")
    error = (
        F.when((F.col("http_status") != 200) | F.col("_empty"), F.lit("download"))
        .when(~F.col("_readable"), F.lit("unreadable"))
        .when(F.col("_wb").isNull(), F.lit("no_workbook"))
    )
    return joined.select(
        "archive_id", F.when(error.isNull(), F.col("_wb")).alias("workbook"), error.alias("error")
    )


def choose_workbook(names: list[str]) -> str | None:
    """The top-level ``.xlsx`` member (any letter case) with the smallest name."""
    books = [n for n in names if "/" not in n and n.lower().endswith(".xlsx")]
    return min(books) if books else None


def open_chosen_workbook(status, content) -> tuple[bytes | None, str | None]:
    """(workbook bytes, None) or (None, reason) for one archive, by the same
    rule as ``select_workbook``."""
    if status != 200 or content is None:
        return None, "download"
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = [i.filename for i in z.infolist()]
    except (zipfile.BadZipFile, ValueError, OSError):
        return None, "unreadable"
    chosen = choose_workbook(names)
    if chosen is None:
        return None, "no_workbook"
    try:
        return z.read(chosen), None
    except Exception as exc:  # damaged data fails in many ways, such as zlib.error
        return None, f"unreadable_workbook: {exc}"


def _to_text(cell):
    kind, value = cell
    if kind is None:
        return None
    if kind in ("number", "date"):
        return number_text(value)
    if kind == "bool":
        return "TRUE" if value else "FALSE"
    return value


def _to_float(cell):
    kind, value = cell
    if kind in ("number", "date"):
        return float(value)
    if kind == "text":
        try:
            return float(value)
        except ValueError:
            return None
    return None


def _to_long(cell):
    v = _to_float(cell)
    return int(v) if v is not None and float(v).is_integer() else None


def _to_time(cell):
    kind, value = cell
    if kind in ("number", "date"):
        return serial_to_datetime(value)
    if kind == "text":
        try:
            return datetime.fromisoformat(value.strip())
        except ValueError:
            return None
    return None


_CONVERT = {"string": _to_text, "long": _to_long, "double": _to_float, "timestamp": _to_time}


def _sales_rows(book: bytes) -> list[tuple]:
    """Typed invoice rows of a workbook's first sheet."""
    rows = read_first_sheet(book)
    if not rows:
        return []
    names = [n for n, _ in SALES_COLUMNS]
    header = [_to_text(c) for c in rows[0]]
    where = {name: header.index(name) for name in names if name in header}
    out = []
    for row in rows[1:]:
        if all(kind is None for kind, _ in row):
            continue
        values = []
        for name, dtype in SALES_COLUMNS:
            i = where.get(name)
            cell = row[i] if i is not None and i < len(row) else (None, None)
            values.append(_CONVERT[dtype](cell))
        out.append(tuple(values))
    return out


def _decode_sales(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One frame per archive; whatever is wrong with one becomes its error row."""
    names = [n for n, _ in SALES_COLUMNS]
    for pdf in batches:
        for aid, status, content in zip(pdf["archive_id"], pdf["http_status"], pdf["content"]):
            book, error = open_chosen_workbook(status, content)
            rows = []
            if book is not None:
                try:
                    rows = _sales_rows(book)
                except Exception as exc:
                    error = f"unreadable_workbook: {exc}"
            if error is not None:
                rows = [(*([None] * len(names)), error)]
            else:
                rows = [(*r, None) for r in rows]
            frame = pd.DataFrame(rows, columns=[*names, "error"])
            frame.insert(0, "archive_id", aid)
            frame["InvoiceDate"] = pd.to_datetime(frame["InvoiceDate"])
            frame["Quantity"] = frame["Quantity"].astype("Int64")
            yield frame


def decode_workbooks(archives: DataFrame) -> DataFrame:
    """Invoice rows of each archive's chosen workbook (first sheet), typed;
    an archive that gives no rows because it cannot be read yields one row
    whose ``error`` says why. One pass: each task opens its archives once."""
    work = archives.select("archive_id", "http_status", "content")
    return spread_archives(work).mapInPandas(_decode_sales, SALES_SCHEMA)


def zipped_workbook_sales(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales rows with ``SalesAmount``, failed archives with their reason)."""
    return zipped_workbook_sales_from(decode_workbooks(archives))


def zipped_workbook_sales_from(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into sales rows and failed archives."""
    names = [n for n, _ in SALES_COLUMNS]
    sales = decoded.where(F.col("error").isNull()).select(
        "archive_id", *names, (F.col("Quantity") * F.col("UnitPrice")).cast("double").alias("SalesAmount")
    )
    failed = decoded.where(F.col("error").isNotNull()).select("archive_id", "error")
    return sales, failed


def _column_kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for aid, status, content in zip(pdf["archive_id"], pdf["http_status"], pdf["content"]):
            book, error = open_chosen_workbook(status, content)
            if book is None:
                continue
            try:
                rows = read_first_sheet(book)
            except Exception:  # reported by the sales load; it has no columns to count
                continue
            if not rows:
                continue
            header = [_to_text(c) for c in rows[0]]
            for pos, name in enumerate(header):
                if name is None:
                    continue
                counts = {"date": 0, "int": 0, "frac": 0, "text": 0, "other": 0}
                for row in rows[1:]:
                    kind, value = row[pos] if pos < len(row) else (None, None)
                    if kind is None:
                        continue
                    if kind == "date":
                        counts["date"] += 1
                    elif kind == "number":
                        counts["int" if float(value).is_integer() else "frac"] += 1
                    elif kind == "text":
                        counts["text"] += 1
                    else:
                        counts["other"] += 1
                out.append((aid, name, pos, counts["date"], counts["int"], counts["frac"],
                            counts["text"], counts["other"]))
        yield pd.DataFrame(out, columns=["archive_id", "column_name", "position", "dates", "integers",
                                         "fractions", "texts", "others"])


def workbook_column_types(archives: DataFrame) -> DataFrame:
    """One inferred type per column of the chosen workbooks.

    Each task counts the cell kinds of its workbooks per column; Spark sums
    the counts, so no workbook's cells ever leave its task. Columns and their
    (0-based) positions come from the first workbook by archive id.
    """
    work = archives.select("archive_id", "http_status", "content")
    kinds = spread_archives(work).mapInPandas(_column_kinds, KIND_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    first = kinds.agg(F.min("archive_id").alias("archive_id"))
    columns = kinds.join(first, "archive_id").select("column_name", "position")
    totals = kinds.groupBy("column_name").agg(
        *[F.sum(c).alias(c) for c in ("dates", "integers", "fractions", "texts", "others")]
    )
    t = columns.join(totals, "column_name", "left")
    numbers = F.col("integers") + F.col("fractions")
    non_empty = F.col("dates") + numbers + F.col("texts") + F.col("others")
    inferred = (
        F.when(non_empty == 0, "string")
        .when(F.col("dates") == non_empty, "timestamp")
        .when(F.col("integers") == non_empty, "long")
        .when(numbers == non_empty, "double")
        .otherwise("string")
    )
    return t.select(
        "column_name", F.col("position").cast("int"), inferred.alias("inferred_type"),
        non_empty.cast("long").alias("non_empty"),
    )


def merge_deliveries(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """The invoice table with the lines of further deliveries added.

    Every line stands in the result as often as in the delivery that holds it
    most often, ``lines`` being one delivery and each ``archive_id`` another.
    So a line delivered again adds nothing, and merging again changes nothing.
    """
    names = [n for n, _ in SALES_COLUMNS]
    every = lines.select(F.lit(None).cast("long").alias("archive_id"), *names).unionByName(
        delivered.select("archive_id", *names)
    )
    copies = every.groupBy("archive_id", *names).agg(F.count(F.lit(1)).alias("copies"))
    most = copies.groupBy(*names).agg(F.max("copies").alias("copies"))
    return most.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*names)


def run_merge_workbooks_into_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged invoice table and the report of archives that can't be
    read; return the merged table."""
    decoded = materialize(decode_workbooks(load_archives(spark, tables_dir)), spark, "decoded_workbooks")
    sales, failed = zipped_workbook_sales_from(decoded)
    write_parquet(failed, fresh_output(spark, "merged_archive_failures"))
    merged = merge_deliveries(read_table(spark, tables_dir, "invoice_lines"), sales)
    return materialize(merged, spark, "merged_invoice_lines")


def run_zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zip_members(load_archives(spark, tables_dir))


def run_select_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_workbook(load_archives(spark, tables_dir))


def run_workbook_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook_column_types(load_archives(spark, tables_dir))


def run_zipped_workbook_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every archive in parallel, write the sales table and the report
    of failed archives, and return the sales rows. The decoded rows are kept
    for both writes so each archive is opened once."""
    decoded = decode_workbooks(load_archives(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    sales, failed = zipped_workbook_sales_from(decoded)
    write_parquet(failed, fresh_output(spark, "retail_archive_failures"))
    path = fresh_output(spark, "retail_sales")
    write_parquet(sales, path)
    decoded.unpersist()
    return spark.read.parquet(path)
