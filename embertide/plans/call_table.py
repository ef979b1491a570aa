"""One clean call table from the call log, its CSV exports and the API feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.operators.pick import pick_one_per_rarely_repeated_key
from embertide.plans.calls import derive_call_times, load_calls, version_order
from embertide.schemas import CALL_LOG_COLUMNS, CALL_LOG_FIELDS
from embertide.session import derived_table, materialize, read_table
from embertide.sources.csv_lines import split_quarantine
from embertide.sources.feed import feed_records, records_as_call_log


def unified_call_table(calls: DataFrame, exported: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per RowID found in any source, with derived times.

    Versions in the call log and the ``exported`` rows compete by the rules of
    ``dedupe_call_log``; a feed record replaces what they hold. ``source`` is
    where the row comes from, ``log`` if equal rows stand in log and export.
    """
    spark = calls.sparkSession
    widened = exported.select(*[F.col(name).cast(kind).alias(name) for name, kind in CALL_LOG_FIELDS])
    # Both take long to parse, and choosing the rows reads them more than once.
    widened = materialize(widened, spark, "exported_calls")
    latest = materialize(records_as_call_log(feed_records(pages)), spark, "latest_feed_records")
    tables = [t.select(*CALL_LOG_COLUMNS, F.lit(rank).alias("rank")) for rank, t in enumerate([calls, widened, latest])]
    stored = tables[0].unionByName(tables[1]).unionByName(tables[2])
    order = [F.col("rank") != 2, *version_order()]
    merged = pick_one_per_rarely_repeated_key(stored, ["RowID"], order, [*CALL_LOG_COLUMNS, "rank"])
    source = F.element_at(F.array(F.lit("log"), F.lit("csv"), F.lit("feed")), F.col("rank") + 1)
    derived = derive_call_times(merged.withColumn("source", source).drop("rank"))
    return derived.withColumn("IncidentYear", F.year("IncidentDate"))


def run_unified_call_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the call table by IncidentYear, and the CSV lines set aside with
    their reason; return the call table. While the sources are unchanged, a
    rerun finds both tables in place."""
    calls = load_calls(spark, tables_dir)
    folder = tables_dir.rstrip("/")
    names = ["fire_calls", "call_csv_lines", "call_feed_pages"]
    sources = [f"{folder}/{name}.parquet" for name in names]
    good, bad = split_quarantine(read_table(spark, tables_dir, "call_csv_lines"), required=["RowID"])
    derived_table(spark, "call_table_quarantine", sources[1], lambda: bad)
    pages = read_table(spark, tables_dir, "call_feed_pages")
    table = derived_table(
        spark, "call_table", sources, lambda: unified_call_table(calls, good, pages), partition_by=["IncidentYear"]
    )
    columns = derive_call_times(calls).columns
    return table.select(*columns, F.col("IncidentYear").cast("int"), "source")
