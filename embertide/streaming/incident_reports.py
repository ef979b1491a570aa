"""Report each incident of the API feed once, when it has gone quiet.

Spark keeps one open report per incident and a timer for it. Every further version
of a record moves the timer on. When it runs out, the report is emitted and all
that was kept about it is dropped, so state grows with the open incidents alone.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from embertide.session import is_folder, prepare, source_signature, stable_output
from embertide.sources.feed import ok_pages, page_records
from embertide.streaming.feed_stream import page_stream

QUIET_HOURS = 24
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Times are microseconds in the state, and timestamps in the stored reports.
REPORT = "opened_at long, last_at long, versions long, records long, units long"
REPORT_SCHEMA = f"incident_number string, {REPORT}"
STORED_SCHEMA = REPORT_SCHEMA.replace("_at long", "_at timestamp")
COLUMNS = ["incident_number", "opened_at", "last_at", "versions", "records", "units"]
Report = Row(*COLUMNS)


class IncidentReports(StatefulProcessor):
    """Opens, extends and closes the reports of one incident.

    Each use of the state is a call to another process, so an incident's state is
    read and written once per batch, however many versions arrive.
    """

    def __init__(self, quiet_hours: int = QUIET_HOURS):
        self.quiet = quiet_hours * 3_600_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.report = handle.getValueState("report", REPORT)
        # Record and unit ids met so far, so that each counts once.
        self.met = handle.getValueState("met", "records array<string>, units array<string>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        report = self.report.get()
        timer = self._runs_out(report[1]) if report else None
        opened, last, versions = report[:3] if report else (None, None, 0)
        records, units = map(set, self.met.get() if report else ((), ()))
        for at, record, unit in sorted(((r.at, r.rowid, r.unit_id) for r in rows), key=lambda version: version[0]):
            if versions and at - last > self.quiet:
                yield Report(*key, opened, last, versions, len(records), len(units))
                versions, records, units = 0, set(), set()
            opened, last, versions = opened if versions else at, at, versions + 1
            records |= {record} - {None}
            units |= {unit} - {None}
        self.report.update((opened, last, versions, len(records), len(units)))
        self.met.update((sorted(records), sorted(units)))
        if timer != self._runs_out(last):
            if timer:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(self._runs_out(last))

    def _runs_out(self, last_at: int) -> int:
        """The first millisecond at which the report is closed."""
        return (last_at + self.quiet) // 1000 + 1

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        report = self.report.get()
        self.report.clear()
        self.met.clear()
        yield Report(*key, *report)

    def close(self) -> None:
        pass


def _stored(reports: DataFrame) -> DataFrame:
    """Reports with their times as timestamps."""
    return reports.select(*[F.timestamp_micros(c).alias(c) if c.endswith("_at") else F.col(c) for c in COLUMNS])


def start_incident_reports(
    spark: SparkSession, pages_path: str, state_dir: str, files_per_batch: int | None = None, every: str | None = None
):
    """Start the stream, which appends closed reports to ``state_dir/reports``.

    Pages must arrive in the order they were fetched in. With ``every`` the stream
    keeps running; without it, it processes what is there and stops.
    """
    prepare(spark).conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)
    pages = ok_pages(page_stream(spark, pages_path, files_per_batch))
    versions = page_records(pages, "fetched_at").where("incident_number IS NOT NULL")
    reports = (
        versions.select("incident_number", "fetched_at", F.unix_micros("fetched_at").alias("at"), "rowid", "unit_id")
        # Pages fetched at the same time may come in two batches.
        .withWatermark("fetched_at", "1 second")
        .groupBy("incident_number")
        .transformWithState(IncidentReports(), REPORT_SCHEMA, "append", "eventTime")
    )
    writer = _stored(reports).writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(f"{state_dir}/reports")


def incident_reports(spark: SparkSession, pages_path: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """All reports on the pages that are there: the emitted ones, and those still
    open, which the end of the pages closes."""
    start_incident_reports(spark, pages_path, state_dir, files_per_batch).awaitTermination()
    emitted = spark.read.schema(STORED_SCHEMA).parquet(f"{state_dir}/reports")
    state = spark.read.format("statestore").option("stateVarName", "report").load(f"{state_dir}/checkpoint")
    still_open = state.select("key.incident_number", "value.*")
    return emitted.select(*COLUMNS).unionByName(_stored(still_open))


def run_stream_incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the incidents of the page table as a stream, resuming from its checkpoint."""
    prepare(spark)
    pages = f"{tables_dir.rstrip('/')}/call_feed_pages.parquet"
    version = [] if is_folder(spark, pages) else [source_signature(spark, pages)]
    return incident_reports(spark, pages, stable_output(spark, "stream_incident_reports", pages, *version))
