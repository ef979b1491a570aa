"""Pages polled from the call log's record API (``call_feed_pages``).

A page with status 200 holds a JSON array of up to ``page_limit`` records;
``page_offset`` counts records in publication order, so the first n records
of the dataset live on pages with offset below n when no page is missing.
Records keep their JSON string values as text; ``als_unit`` is a JSON boolean
and ``case_location`` a point object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embertide.functions.text import plain_decimal
from embertide.functions.times import parse_feed_time
from embertide.operators.pick import pick_one_per_key
from embertide.schemas import CALL_LOG_FIELDS, FEED_RECORD_KEYS, feed_record_schema
from embertide.session import materialize, prepare, read_table

RECORD_SCHEMA = feed_record_schema()
RECORD_KEYS = [k for k, _ in FEED_RECORD_KEYS]


def load_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "call_feed_pages")


def ok_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("http_status") == 200)


def page_records(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per record version: the page columns in ``keep``, ``pos`` (its
    0-based place in the body array) and the 35 record keys."""
    parsed = F.from_json("body", T.ArrayType(RECORD_SCHEMA))
    exploded = pages.select(*keep, F.posexplode(parsed).alias("pos", "rec"))
    return exploded.select(*keep, "pos", *[F.col(f"rec.{k}").alias(k) for k in RECORD_KEYS])


def first_good_fetch(pages: DataFrame) -> DataFrame:
    """Per page offset, its earliest successful fetch (then smallest page_id) and
    the number of its ``records``. Bodies stay where they are."""
    cols = ["page_id", "page_offset", "fetched_at", "records"]
    counted = ok_pages(pages).withColumn("records", F.json_array_length("body").cast("long"))
    return pick_one_per_key(counted.select(*cols), ["page_offset"], [F.col("fetched_at"), F.col("page_id")], cols)


def call_api_sample(pages: DataFrame, limit: int = 2000) -> DataFrame:
    """The first ``limit`` records of the dataset, one row each, with their
    0-based ``position`` in (page_offset, array position) order.

    Only pages with offset below a bound are read (the bound starts at
    ``limit`` and widens only if pages are missing), so the scan skips the
    rest of the feed.
    """
    bound = limit
    while True:
        firsts = first_good_fetch(pages.where(F.col("page_offset") < bound))
        # At most ``bound`` pages, ordered by offset and without their bodies: a small window.
        before = Window.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
        starts = firsts.withColumn("_start", F.coalesce(F.sum("records").over(before), F.lit(0)))
        found = starts.agg(F.sum("records")).first()[0] or 0
        if found >= limit or ok_pages(pages).where(F.col("page_offset") >= bound).limit(1).count() == 0:
            break
        bound *= 2
    needed = starts.where(F.col("_start") < limit).select("page_id", "_start")
    bodies = pages.where(F.col("page_offset") < bound).select("page_id", "body")
    records = page_records(bodies.join(needed, "page_id"), "_start")
    positioned = records.select((F.col("_start") + F.col("pos")).alias("position"), *RECORD_KEYS)
    return positioned.where(F.col("position") < limit)


def feed_records(pages: DataFrame) -> DataFrame:
    """Latest published version of every record (by rowid): greatest
    fetched_at, then smallest page_id, then earliest array position."""
    versions = page_records(ok_pages(pages), "page_id", "fetched_at").where(F.col("rowid").isNotNull())
    out = ["rowid", "fetched_at", *[k for k in RECORD_KEYS if k != "rowid"]]
    order = [-F.unix_micros("fetched_at"), F.col("page_id"), F.col("pos")]
    return pick_one_per_key(versions, ["rowid"], order, out)


def feed_record_history(pages: DataFrame) -> DataFrame:
    """Every version of each record with the time span in which it was current.

    Of several versions fetched at one time, the one from the smallest page_id
    and then the earliest array position counts. A fetch that changes nothing
    gives no row. ``changed`` lists the keys that differ from the version before.
    """
    versions = page_records(ok_pages(pages), "page_id", "fetched_at").where(F.col("rowid").isNotNull())
    fetched = pick_one_per_key(
        versions, ["rowid", "fetched_at"], [F.col("page_id"), F.col("pos")], ["fetched_at", *RECORD_KEYS]
    )
    by_time = Window.partitionBy("rowid").orderBy("fetched_at")
    before = fetched.withColumn("before", F.lag(F.struct(*RECORD_KEYS)).over(by_time))
    differing = [
        F.when(~F.col(k).eqNullSafe(F.col("before").getField(k)), F.lit(k)) for k in sorted(RECORD_KEYS)
    ]
    first = F.col("before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    changes = before.withColumn("changed", changed).where(first | (F.size("changed") > 0))
    return changes.select(
        "rowid",
        F.row_number().over(by_time).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"),
        "changed",
        *[k for k in RECORD_KEYS if k != "rowid"],
    )


def _call_log_time(text: Column) -> Column:
    parsed = parse_feed_time(text)
    return F.when(parsed.isNotNull(), F.date_format(parsed, "MM/dd/yyyy hh:mm:ss a")).otherwise(text)


def _call_log_date(text: Column) -> Column:
    parsed = F.coalesce(parse_feed_time(text), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.when(parsed.isNotNull(), F.date_format(parsed, "MM/dd/yyyy")).otherwise(text)


def _point_text(loc: Column) -> Column:
    coords = loc.getField("coordinates")
    lon, lat = coords.getItem(0), coords.getItem(1)
    return F.when(
        lon.isNotNull() & lat.isNotNull(),
        F.concat(F.lit("POINT ("), plain_decimal(lon), F.lit(" "), plain_decimal(lat), F.lit(")")),
    )


def records_as_call_log(records: DataFrame) -> DataFrame:
    """Feed records in the call-log schema and text formats."""
    cols = []
    types = dict(CALL_LOG_FIELDS)
    for key, name in FEED_RECORD_KEYS:
        v = F.col(key)
        if name in ("CallDate", "WatchDate"):
            v = _call_log_date(v)
        elif name.endswith("DtTm"):
            v = _call_log_time(v)
        elif name == "CaseLocation":
            v = _point_text(v)
        elif isinstance(types[name], (T.LongType, T.IntegerType)):
            v = v.try_cast(types[name])
        cols.append(v.cast(types[name]).alias(name))
    return records.select(*cols)


def merge_feed_into_call_log(calls: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert the latest feed records into the call log by RowID: call-log rows
    whose RowID is in the feed are replaced by exactly one feed row. Running it
    again with the same feed gives the same table."""
    latest = records_as_call_log(feed_records(pages))
    kept = calls.join(latest.select("RowID"), "RowID", "left_anti")
    return kept.select(*calls.columns).unionByName(latest)


def feed_page_audit(pages: DataFrame) -> DataFrame:
    """Per page offset: fetch attempts, failures, first good fetch time, its
    record count, and whether all good fetches returned identical bodies."""
    ok = F.col("http_status") == 200
    stats = pages.groupBy("page_offset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~ok, 1)).alias("failures"),
        F.count_distinct(F.when(ok, F.sha2("body", 256))).alias("_bodies"),
    )
    firsts = first_good_fetch(pages).select("page_offset", F.col("fetched_at").alias("first_ok_at"), "records")
    joined = stats.join(firsts, "page_offset", "left")
    consistent = F.when(F.col("_bodies") > 0, F.col("_bodies") == 1)
    return joined.select(
        "page_offset", "attempts", "failures", "first_ok_at", "records", consistent.alias("consistent")
    )


def run_call_api_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_api_sample(load_pages(spark, tables_dir))


def run_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_records(load_pages(spark, tables_dir))


def run_feed_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history table to shared storage and return it."""
    return materialize(feed_record_history(load_pages(spark, tables_dir)), spark, "feed_record_history")


def run_merge_feed_into_call_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged call table to shared storage and return it."""
    pages = load_pages(spark, tables_dir)
    calls = read_table(spark, tables_dir, "fire_calls")
    return materialize(merge_feed_into_call_log(calls, pages), spark, "merged_call_log")


def run_feed_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_page_audit(load_pages(spark, tables_dir))


FEED_PAGE_AUDIT_SQL = """WITH f AS (
  SELECT page_offset, fetched_at AS first_ok_at, CAST(json_array_length(body) AS BIGINT) AS records
  FROM (SELECT *, row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at, page_id) AS rn
        FROM call_feed_pages WHERE http_status = 200) WHERE rn = 1)
SELECT page_offset, count(*) AS attempts, count(*) FILTER (WHERE http_status <> 200) AS failures,
       any_value(f.first_ok_at) AS first_ok_at, any_value(f.records) AS records,
       CASE WHEN count(*) FILTER (WHERE http_status = 200) > 0
            THEN count(DISTINCT body) FILTER (WHERE http_status = 200) = 1 END AS consistent
FROM call_feed_pages LEFT JOIN f USING (page_offset) GROUP BY page_offset"""
