"""Structured Streaming over the record API's pages.

Pages arrive as files (one or more per poll) in a folder or table that
``readStream`` watches; a checkpoint records which files were processed. Each
micro-batch explodes its pages into record versions and hands them to a
handler that appends to tables in a state folder, one sub-folder per batch.
A batch that already has a committed write is skipped, so a batch replayed
after a stop is never counted twice; what a cut-off write left is not read.
Files not yet in the checkpoint are picked up on restart, so nothing is lost.

Event time is ``received_dttm`` in the API's ISO format. A version is late when
its page was fetched more than six hours after its event time.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from embertide.functions.times import parse_feed_time, seconds_between
from embertide.operators.pick import pick_one_per_key
from embertide.session import committed_writes, is_folder, prepare, source_signature, stable_output
from embertide.sources.feed import page_records

LATENESS_HOURS = 6


def lateness() -> Column:
    return F.make_interval(hours=F.lit(LATENESS_HOURS))


BatchHandler = Callable[[DataFrame, int], None]


def record_versions(pages: DataFrame) -> DataFrame:
    """Record versions of successful pages with ``event_time`` and ``late``."""
    ok = pages.where(F.col("http_status") == 200)
    versions = page_records(ok, "page_id", "fetched_at")
    event = parse_feed_time(F.col("received_dttm"))
    return versions.withColumn("event_time", event).withColumn(
        "late", F.col("fetched_at") > F.col("event_time") + lateness()
    )


def kept_versions(versions: DataFrame) -> DataFrame:
    """Versions with a valid event time that did not arrive late."""
    return versions.where(F.col("event_time").isNotNull() & ~F.col("late"))


def first_order() -> list[Column]:
    return [F.col("fetched_at"), F.col("page_id"), F.col("pos")]


def latest_order() -> list[Column]:
    return [-F.unix_micros("fetched_at"), F.col("page_id"), F.col("pos")]


def append_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Append one micro-batch's rows to ``table`` exactly once."""
    batch = f"batch_id={batch_id}"
    if committed_writes(df.sparkSession, table, f"{batch}/attempt=*"):
        return
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{batch}/attempt={uuid.uuid4().hex}")


def read_state(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed batches of a state table (empty before the first)."""
    writes = committed_writes(spark, table, "batch_id=*/attempt=*")
    if not writes:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*writes).drop("attempt")


def page_stream(spark: SparkSession, pages_path: str, files_per_batch: int | None) -> DataFrame:
    schema = spark.read.parquet(pages_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder = pages_path.rstrip("/")
    if not is_folder(spark, folder):
        # A single stored table file: watch its folder, taking only that name.
        folder, name = folder.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def start_stream(spark: SparkSession, pages_path: str, state_dir: str, handler: BatchHandler,
                 files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start the stream over the page files with its checkpoint in
    ``state_dir``. With ``every`` (for example ``"10 minutes"``, the polling
    interval) it keeps running and takes new files as they land; without it
    it processes what is there and stops."""
    prepare(spark)
    stream = page_stream(spark, pages_path, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        handler(record_versions(batch), batch_id)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state_dir}/_checkpoint")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_stream(spark: SparkSession, pages_path: str, state_dir: str, handler: BatchHandler,
               files_per_batch: int | None = None) -> None:
    """Process every page file not yet processed, then stop.

    The source is a folder (or single file) of page Parquet files. What is
    there makes one batch, unless ``files_per_batch`` limits it. Results do
    not depend on the order in which files are taken.
    """
    start_stream(spark, pages_path, state_dir, handler, files_per_batch).awaitTermination()


# ---------------------------------------------------------------- calls per hour and late records

KEPT_SCHEMA = "window_start timestamp, call_type string, rowid string, fetched_at timestamp, day_key long"
LATE_SCHEMA = "event_date date, rowid string, lateness_secs long"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, call_type string, records long"


def hourly_handler(state_dir: str) -> BatchHandler:
    """Split each batch into kept and late versions; count distinct records
    per hour and call type; emit an hour once no later page can change it."""
    kept_table, late_table, windows_table, clock_table = (
        f"{state_dir}/{t}" for t in ("kept", "late", "windows", "clock")
    )

    def handle(versions: DataFrame, batch_id: int) -> None:
        spark = versions.sparkSession
        versions = versions.persist()
        kept = kept_versions(versions).select(
            F.date_trunc("hour", "event_time").alias("window_start"), "call_type", "rowid", "fetched_at",
            F.floor(F.unix_seconds("event_time") / 86400).alias("day_key"),
        )
        correct_emitted_windows(spark, kept, state_dir, batch_id)
        append_batch(kept, kept_table, batch_id, ["day_key"])
        late = versions.where(F.col("event_time").isNotNull() & F.col("late")).select(
            F.to_date("event_time").alias("event_date"), "rowid",
            seconds_between(F.col("fetched_at"), F.col("event_time")).alias("lateness_secs"),
        )
        append_batch(late, late_table, batch_id)
        append_batch(versions.agg(F.max("fetched_at").alias("fetched_at")), clock_table, batch_id)
        versions.unpersist()
        emit_final_windows(spark, kept_table, windows_table, clock_table, batch_id)

    return handle


def _window_counts(kept: DataFrame) -> DataFrame:
    counts = kept.groupBy("window_start", "call_type").agg(F.count_distinct("rowid").alias("records"))
    return counts.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "call_type", "records",
    )


def correct_emitted_windows(spark: SparkSession, kept: DataFrame, state_dir: str, batch_id: int) -> None:
    """Write new counts for hours already emitted that this batch adds to.

    That happens when page files arrive out of the order they were fetched in.
    """
    windows = read_state(spark, f"{state_dir}/windows", f"{WINDOW_SCHEMA}, batch_id int")
    last = windows.where(F.col("batch_id") < batch_id).agg(F.max("window_start")).first()[0]
    if last is None:
        return
    touched = kept.where(F.col("window_start") <= F.lit(last))
    hours = touched.select("window_start").distinct()
    before = read_state(spark, f"{state_dir}/kept", f"{KEPT_SCHEMA}, batch_id int").where(F.col("batch_id") < batch_id)
    again = before.join(hours, "window_start", "left_semi").select(*kept.columns).unionByName(touched)
    append_batch(_window_counts(again), f"{state_dir}/corrections", batch_id)


def _open_hours(spark: SparkSession, kept_table: str, windows_table: str) -> DataFrame:
    """Kept versions of hours not yet emitted.

    Hours close in time order, so every hour up to the last emitted one is
    final. The kept log is partitioned by day, so only the days holding open
    hours are read, not the whole history.
    """
    kept = read_state(spark, kept_table, f"{KEPT_SCHEMA}, batch_id int")
    last = read_state(spark, windows_table, f"{WINDOW_SCHEMA}, batch_id int").agg(F.max("window_start")).first()[0]
    if last is None:
        return kept
    day = int(last.timestamp()) // 86400
    return kept.where((F.col("day_key") >= F.lit(day)) & (F.col("window_start") > F.lit(last)))


def emit_final_windows(spark: SparkSession, kept_table: str, windows_table: str, clock_table: str,
                       batch_id: int) -> None:
    """Append the hours that can no longer change and were not yet emitted.

    Pages arrive in fetch order and a version older than six hours at fetch
    is late, so an hour ending more than six hours before the newest fetch
    seen (of any page, kept versions or not) is final.
    """
    clock = read_state(spark, clock_table, "fetched_at timestamp, batch_id int")
    newest = clock.agg(F.max("fetched_at")).first()[0]
    if newest is None:
        return
    closed = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + lateness() <= F.lit(newest)
    pending = _open_hours(spark, kept_table, windows_table).where(closed)
    append_batch(_window_counts(pending), windows_table, batch_id)


def run_hourly_stream(spark: SparkSession, pages_path: str, state_dir: str) -> None:
    run_stream(spark, pages_path, state_dir, hourly_handler(state_dir))


def stream_calls_per_hour(spark: SparkSession, pages_path: str, state_dir: str) -> DataFrame:
    """Distinct records per hour of receipt and call type from the feed,
    late versions excluded.

    Emitted hours are read as they were counted, or as they were last corrected
    for what arrived after that. Only hours still open at the end of the input are
    counted here (a later page could still add to them).
    """
    run_hourly_stream(spark, pages_path, state_dir)
    kept, windows, corrections = (f"{state_dir}/{table}" for table in ("kept", "windows", "corrections"))
    emitted = read_state(spark, windows, f"{WINDOW_SCHEMA}, batch_id int").unionByName(
        read_state(spark, corrections, f"{WINDOW_SCHEMA}, batch_id int")
    )
    columns = ["window_start", "window_end", "call_type", "records"]
    newest = pick_one_per_key(emitted, ["window_start", "call_type"], [-F.col("batch_id")], columns)
    return newest.unionByName(_window_counts(_open_hours(spark, kept, windows)))


def stream_late_records(spark: SparkSession, pages_path: str, state_dir: str) -> DataFrame:
    """Late versions per event day, from the stream's side-output table."""
    run_hourly_stream(spark, pages_path, state_dir)
    late = read_state(spark, f"{state_dir}/late", f"{LATE_SCHEMA}, batch_id int")
    return late.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("late_versions"),
        F.count_distinct("rowid").alias("late_rowids"),
        F.max("lateness_secs").alias("max_lateness_secs"),
    )


# ---------------------------------------------------------------- first seen, sliding delay, upsert

FIRST_COLUMNS = ["rowid", "call_number", "unit_id", "call_type", "received_dttm", "call_final_disposition"]
FIRST_SCHEMA = (
    "rowid string, call_number string, unit_id string, call_type string, received_dttm string, "
    "call_final_disposition string, fetched_at timestamp, page_id long, pos int"
)


def first_seen_handler(state_dir: str) -> BatchHandler:
    table = f"{state_dir}/first_seen"

    def handle(versions: DataFrame, batch_id: int) -> None:
        v = versions.where(F.col("rowid").isNotNull())
        columns = [*FIRST_COLUMNS, "fetched_at", "page_id", "pos"]
        append_batch(pick_one_per_key(v, ["rowid"], first_order(), columns), table, batch_id)

    return handle


def stream_first_seen_records(spark: SparkSession, pages_path: str, state_dir: str) -> DataFrame:
    """The first version seen of every record.

    Each batch stores its own first versions; reading picks the first of all.
    """
    run_stream(spark, pages_path, state_dir, first_seen_handler(state_dir))
    stored = read_state(spark, f"{state_dir}/first_seen", f"{FIRST_SCHEMA}, batch_id int")
    first = pick_one_per_key(stored, ["rowid"], first_order(), [*FIRST_COLUMNS, "fetched_at"])
    return first.withColumnRenamed("fetched_at", "first_fetched_at")


DELAY_COLUMNS = ["rowid", "battalion", "event_time", "delay", "fetched_at", "page_id", "pos"]
DELAY_SCHEMA = (
    "rowid string, battalion string, event_time timestamp, delay long, fetched_at timestamp, page_id long, pos int"
)


def first_kept_handler(state_dir: str) -> BatchHandler:
    table = f"{state_dir}/first_kept"

    def handle(versions: DataFrame, batch_id: int) -> None:
        kept = kept_versions(versions).where(F.col("rowid").isNotNull())
        delay = seconds_between(parse_feed_time(F.col("on_scene_dttm")), F.col("event_time"))
        kept = kept.withColumn("delay", delay)
        append_batch(pick_one_per_key(kept, ["rowid"], first_order(), DELAY_COLUMNS), table, batch_id)

    return handle


def stream_sliding_delay(spark: SparkSession, pages_path: str, state_dir: str) -> DataFrame:
    """Mean delay per battalion over one-hour windows sliding every 15
    minutes, over each record's first kept version."""
    run_stream(spark, pages_path, state_dir, first_kept_handler(state_dir))
    stored = read_state(spark, f"{state_dir}/first_kept", f"{DELAY_SCHEMA}, batch_id int")
    first = pick_one_per_key(stored, ["rowid"], first_order(), DELAY_COLUMNS)
    rows = first.where(F.col("delay").isNotNull() & F.col("battalion").isNotNull())
    windows = rows.groupBy(F.window("event_time", "1 hour", "15 minutes").alias("w"), "battalion").agg(
        F.count(F.lit(1)).alias("records"), F.avg("delay").alias("avg_delay")
    )
    return windows.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "battalion", "records", "avg_delay",
    )


UPSERT_COLUMNS = [
    "rowid", "fetched_at", "call_number", "unit_id", "call_type", "received_dttm", "on_scene_dttm",
    "available_dttm", "call_final_disposition", "battalion",
]
UPSERT_SCHEMA = (
    "rowid string, fetched_at timestamp, call_number string, unit_id string, call_type string, "
    "received_dttm string, on_scene_dttm string, available_dttm string, call_final_disposition string, "
    "battalion string, page_id long, pos int"
)


def upsert_handler(state_dir: str) -> BatchHandler:
    table = f"{state_dir}/versions"

    def handle(versions: DataFrame, batch_id: int) -> None:
        v = versions.where(F.col("rowid").isNotNull())
        best = pick_one_per_key(v, ["rowid"], latest_order(), [*UPSERT_COLUMNS, "page_id", "pos"])
        append_batch(best, table, batch_id)

    return handle


def current_records(versions: DataFrame) -> DataFrame:
    """The record table as of now: per rowid, the newest stored version."""
    return pick_one_per_key(versions, ["rowid"], latest_order(), UPSERT_COLUMNS)


def stream_feed_upsert(spark: SparkSession, pages_path: str, state_dir: str) -> DataFrame:
    """Keep the record table up to date from the page stream.

    Every micro-batch upserts by appending each record's newest version of
    the batch; reading the table resolves each rowid to its newest version
    (merge on read), so older and replayed versions change nothing.
    """
    run_stream(spark, pages_path, state_dir, upsert_handler(state_dir))
    return current_records(read_state(spark, f"{state_dir}/versions", f"{UPSERT_SCHEMA}, batch_id int"))


# ---------------------------------------------------------------- jobs


def _job(name: str, fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        prepare(spark)
        pages = f"{tables_dir.rstrip('/')}/call_feed_pages.parquet"
        # A folder only gains files. A single file that was replaced is another source.
        version = [] if is_folder(spark, pages) else [source_signature(spark, pages)]
        return fn(spark, pages, stable_output(spark, name, pages, *version))

    run.__name__ = f"run_{name}"
    run.__doc__ = f"Run ``{name}`` over the page table as a stream, resuming from its checkpoint."
    return run


run_stream_calls_per_hour = _job("stream_calls_per_hour", stream_calls_per_hour)
run_stream_late_records = _job("stream_late_records", stream_late_records)
run_stream_first_seen_records = _job("stream_first_seen_records", stream_first_seen_records)
run_stream_sliding_delay = _job("stream_sliding_delay", stream_sliding_delay)
run_stream_feed_upsert = _job("stream_feed_upsert", stream_feed_upsert)
