"""Call-log CSV exports delivered as lines (``call_csv_lines``: file_name,
line_no, line).

Fields bind by position to the declared 35-column schema; the header line of
each file is skipped whatever its names say. Parsing is Spark's own CSV parser
(``from_csv``) applied to the line column, so every file is parsed in
parallel and no schema is inferred. A field that does not parse as its type is
null; missing trailing fields are null and extra fields are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embertide.functions.times import parse_call_time
from embertide.schemas import CALL_LOG_COLUMNS, CSV_DECLARED_SCHEMA
from embertide.session import (
    fresh_output,
    materialize,
    prepare,
    read_table,
    committed_writes,
    stable_output,
    write_parquet,
)

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
NUMBER_FIELDS = ["CallNumber", "IncidentNumber", "Zipcode", "FinalPriority", "NumAlarms", "UnitSequenceInCallDispatch"]
EXPECTED_FIELDS = len(CALL_LOG_COLUMNS)

_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CALL_LOG_COLUMNS])


def read_call_log_csv_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Scan call-log CSV files with the declared schema.

    The header line is skipped and never read for names: fields bind by
    position, so files whose headers are spelled differently load alike. No
    schema is inferred (inference would read every file once more); values
    that do not parse as their type become null.
    """
    reader = spark.read.schema(CSV_DECLARED_SCHEMA).option("header", True).option("enforceSchema", True)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(paths)


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines but each file's header (line 1) and empty lines."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def typed_fields(line: Column) -> Column:
    """The line parsed into the declared schema (a struct of 35 fields)."""
    return F.from_csv(line, CSV_DECLARED_SCHEMA.simpleString(), CSV_OPTIONS)


def text_fields(line: Column) -> Column:
    """The line split into 35 text fields (quotes removed), nulls for empty."""
    return F.from_csv(line, _TEXT_SCHEMA.simpleString(), CSV_OPTIONS)


def field_count(line: Column) -> Column:
    """Number of fields: commas outside double-quoted runs, plus one.

    A doubled quote ends one run and starts the next, which counts the same.
    """
    unquoted = F.regexp_replace(line, r'"[^"]*+"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_call_csv(lines: DataFrame) -> DataFrame:
    """Typed call rows from data lines, each with its file_name and line_no."""
    rows = data_lines(lines).select("file_name", "line_no", typed_fields(F.col("line")).alias("r"))
    return rows.select("file_name", "line_no", *[F.col(f"r.{c}").alias(c) for c in CALL_LOG_COLUMNS])


def _is_int32(c: Column) -> Column:
    return c.rlike(r"^[+-]?[0-9]+$") & c.try_cast("int").isNotNull()


def quarantine_reason(f: Column, line: Column) -> Column:
    """Why a data line is set aside, or null when it is accepted: the first
    of field_count, bad_number, missing_key, bad_time. ``f`` is the line's
    text fields (``text_fields``)."""
    bad_number = F.lit(False)
    for name in NUMBER_FIELDS:
        v = f.getField(name)
        bad_number = bad_number | (v.isNotNull() & ~_is_int32(v))
    als = f.getField("ALSUnit")
    bad_number = bad_number | (als.isNotNull() & ~F.lower(als).isin("true", "false"))
    missing_key = f.getField("CallNumber").isNull() | f.getField("UnitID").isNull()
    bad_time = parse_call_time(f.getField("ReceivedDtTm")).isNull()
    return (
        F.when(field_count(line) != EXPECTED_FIELDS, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(missing_key, F.lit("missing_key"))
        .when(bad_time, F.lit("bad_time"))
    )


def _typed_from_text(f: Column) -> list[Column]:
    """Typed columns from text fields already checked by the quarantine: the
    numbers are plain 32-bit integers and the flag is true or false."""
    cols = []
    for field in CSV_DECLARED_SCHEMA.fields:
        v = f.getField(field.name)
        if isinstance(field.dataType, T.BooleanType):
            v = F.lower(v) == "true"
        elif not isinstance(field.dataType, T.StringType):
            v = v.cast(field.dataType)
        cols.append(v.alias(field.name))
    return cols


def split_quarantine(lines: DataFrame, required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined lines with their reason).

    Each line is split once; both outputs come from that one parse. A line
    without a value in one of the further ``required`` fields has ``missing_key``.
    """
    split = data_lines(lines).select("file_name", "line_no", "line", text_fields(F.col("line")).alias("_f"))
    reason = quarantine_reason(F.col("_f"), F.col("line"))
    for name in required:
        reason = F.coalesce(reason, F.when(F.col("_f").getField(name).isNull(), F.lit("missing_key")))
    checked = split.withColumn("reason", reason)
    bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    good = checked.where(F.col("reason").isNull()).select("file_name", "line_no", *_typed_from_text(F.col("_f")))
    return good, bad


def raw_preview(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines of every file, unparsed, header and blanks kept."""
    return lines.where(F.col("line_no") <= n).select("file_name", "line_no", "line")


def load_new_files(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Load files that ``target`` lacks or holds in another version; return the
    rows of all files in ``lines``, and of no others.

    Every load is a write of its own and counts only once it is committed, so
    a rerun after a stop loads each file exactly once. Files are told apart by
    name and content: the newest load of a file replaces earlier ones.
    """
    content = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).cast("string")
    versions = lines.groupBy("file_name").agg(F.concat_ws(":", F.count("line"), content).alias("version"))
    current = versions = materialize(versions, spark, "export-file-versions")
    loads = committed_writes(spark, target, "load=*")
    if loads:
        current = current.join(_newest_versions(_read_loads(spark, target, loads)), ["file_name", "version"], "left_anti")
    rows = parse_call_csv(lines).join(current, "file_name")
    write_parquet(rows, f"{target}/load={len(loads):06d}-{uuid.uuid4().hex}")
    table = _read_loads(spark, target, committed_writes(spark, target, "load=*"))
    newest = _newest_versions(table).join(versions, ["file_name", "version"], "left_semi")
    return table.join(newest, ["file_name", "version", "load"], "left_semi").drop("version", "load")


def _read_loads(spark: SparkSession, target: str, loads: list[str]) -> DataFrame:
    return spark.read.option("basePath", target).parquet(*loads)


def _newest_versions(table: DataFrame) -> DataFrame:
    """The version and load of each file that was loaded last."""
    newest = table.groupBy("file_name").agg(F.max(F.struct("load", "version")).alias("newest"))
    return newest.select("file_name", "newest.version", "newest.load")


def run_load_call_log_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every export file into the typed call table (kept in shared
    storage, keyed by the source) and return the table."""
    prepare(spark)
    source = f"{tables_dir.rstrip('/')}/call_csv_lines.parquet"
    target = stable_output(spark, "call_log_csv", source)
    return load_new_files(spark, read_table(spark, tables_dir, "call_csv_lines"), target)


def run_call_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted lines as typed rows and quarantined lines with their
    reason; return the quarantined lines."""
    prepare(spark)
    lines = read_table(spark, tables_dir, "call_csv_lines").persist(StorageLevel.MEMORY_AND_DISK)
    good, bad = split_quarantine(lines)
    write_parquet(good, fresh_output(spark, "call_log_accepted"))
    bad_path = fresh_output(spark, "call_log_quarantine")
    write_parquet(bad, bad_path)
    lines.unpersist()
    return spark.read.parquet(bad_path)


def run_raw_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return raw_preview(read_table(spark, tables_dir, "call_csv_lines"))


RAW_PREVIEW_SQL = "SELECT file_name, line_no, line FROM call_csv_lines WHERE line_no <= 20"
