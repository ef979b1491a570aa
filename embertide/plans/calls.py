"""Questions about the emergency-call log.

The call log has one row per unit dispatched to a call. Times are text in the
local ``MM/dd/yyyy hh:mm:ss a`` form; ``derive_call_times`` parses them once
and the questions build on it. Each question is a ``DataFrame`` transform plus
a ``run_*`` job that reads the tables from a folder; each stated result also
has reference SQL (``*_SQL``) over a view named ``fire_calls``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.functions.times import parse_call_date, parse_call_time, seconds_between
from embertide.operators.pick import asc_nulls_last, desc_nulls_last_numeric, pick_one_per_rarely_repeated_key
from embertide.plans.sql import CALLS_PARSED_CTE, DEDUPED_CTE
from embertide.schemas import CALL_LOG_COLUMNS
from embertide.session import derived_table, materialize, prepare, read_table

DERIVED_COLUMNS = ["ResponseDelayedinSecs", "IncidentDate", "OnWatchDate", "AvailableDtTS"]


def load_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored call log (``fire_calls``)."""
    prepare(spark)
    return read_table(spark, tables_dir, "fire_calls")


# ---------------------------------------------------------------- derived times


def response_delay(df: DataFrame, strict: bool = False, zone: str | None = None) -> Column:
    """On-scene minus received time in whole seconds, signed.

    This is the difference of the clock times, or with ``zone`` the time that
    really passed there. A clock time that a change of the clocks skips or
    repeats takes the offset in force before the change.
    """
    times = [parse_call_time(df[c], strict) for c in ("OnSceneDtTm", "ReceivedDtTm")]
    if zone:
        times = [F.to_utc_timestamp(t, zone) for t in times]
    return seconds_between(*times)


def elapsed_response_delay(df: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """The really elapsed response delay of every row, beside the texts it comes from."""
    return df.select("RowID", "ReceivedDtTm", "OnSceneDtTm", response_delay(df, zone=zone).alias("ResponseDelayedinSecs"))


def derive_call_times(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the response delay and the parsed incident, watch and availability
    times, dropping the three source texts. Bad time text becomes null, or
    with ``strict`` fails the job naming the text."""
    kept = [c for c in df.columns if c not in ("CallDate", "WatchDate", "AvailableDtTm")]
    return df.select(
        *kept,
        response_delay(df, strict).alias("ResponseDelayedinSecs"),
        parse_call_date(df["CallDate"], strict).alias("IncidentDate"),
        parse_call_date(df["WatchDate"], strict).alias("OnWatchDate"),
        parse_call_time(df["AvailableDtTm"], strict).alias("AvailableDtTS"),
    )


def run_derive_call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the derived call table to shared storage and return it."""
    return materialize(derive_call_times(load_calls(spark, tables_dir)), spark, "derived_calls")


def version_order() -> list[Column]:
    """Order of the versions of a row, the one to keep first."""
    available = F.unix_micros(parse_call_time(F.col("AvailableDtTm")))
    return desc_nulls_last_numeric(available) + asc_nulls_last(F.col("CallFinalDisposition"))


def dedupe_call_log(df: DataFrame) -> DataFrame:
    """One row per RowID: exact repeats collapse, and of different versions
    the one whose AvailableDtTm is latest wins (unparsable ranks lowest), then
    the smallest disposition, then the smallest row column by column."""
    return pick_one_per_rarely_repeated_key(df, ["RowID"], version_order(), CALL_LOG_COLUMNS)


def deduped_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated call log, written once to shared storage and reused
    by every job that needs it while ``fire_calls`` is unchanged."""
    prepare(spark)
    source = f"{tables_dir.rstrip('/')}/fire_calls.parquet"
    return derived_table(spark, "deduped_calls", source, lambda: dedupe_call_log(load_calls(spark, tables_dir)))


def run_dedupe_call_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated call table to shared storage and return it."""
    return deduped_calls(spark, tables_dir)


# ---------------------------------------------------------------- Q-series


def call_count(df: DataFrame) -> DataFrame:
    """Number of rows, repeats and corrections included."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def exclude_call_type(df: DataFrame, value: str = "Medical Incident") -> DataFrame:
    """Rows whose call type is known and not exactly ``value``."""
    return df.where(F.col("CallType") != F.lit(value)).select(
        "IncidentNumber", "AvailableDtTm", "CallType"
    )


def count_call_types(df: DataFrame) -> DataFrame:
    """Number of distinct non-null call types (exact text)."""
    return df.agg(F.count_distinct("CallType").alias("distinct_call_types"))


def call_types(df: DataFrame) -> DataFrame:
    """The distinct non-null call types (exact text), unordered."""
    return df.select("CallType").where(F.col("CallType").isNotNull()).distinct()


def slow_responses(df: DataFrame, seconds: int = 300) -> DataFrame:
    """Every response delay strictly longer than ``seconds``."""
    delay = response_delay(df).alias("ResponseDelayedinSecs")
    return df.select(delay).where(F.col("ResponseDelayedinSecs") > seconds)


def call_type_counts(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("CallType").isNotNull())
        .groupBy("CallType")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_call_types(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest call types, count descending then type ascending."""
    return call_type_counts(df).orderBy(F.desc("count"), F.asc("CallType")).limit(k)


def call_type_chart_series(df: DataFrame, k: int = 20) -> DataFrame:
    """Bar-chart series (x = CallType, y = count) of the ``k`` commonest types."""
    return top_call_types(df, k).select("CallType", "count")


def neighborhoods_in_zips(df: DataFrame, zips: tuple[int, ...] = (94102, 94103)) -> DataFrame:
    """Distinct (Neighborhood, Zipcode) pairs within the zip codes."""
    return df.where(F.col("Zipcode").isin(list(zips))).select("Neighborhood", "Zipcode").distinct()


def response_summary(df: DataFrame) -> DataFrame:
    """Alarm total and delay mean, min and max over positive delays."""
    delay = response_delay(df)
    positive = df.select("NumAlarms", delay.alias("d")).where(F.col("d") > 0)
    return positive.agg(
        F.sum("NumAlarms").cast("long").alias("TotalAlarms"),
        F.avg("d").alias("AvgResponseDelayedinSecs"),
        F.min("d").alias("MinResponseDelayedinSecs"),
        F.max("d").alias("MaxResponseDelayedinSecs"),
    )


def incident_year(df: DataFrame) -> Column:
    return F.year(parse_call_date(df["CallDate"]))


def years_present(df: DataFrame) -> DataFrame:
    """Distinct incident years, newest first, a null year last."""
    years = df.select(incident_year(df).alias("IncidentYear")).distinct()
    return years.orderBy(F.col("IncidentYear").desc_nulls_last())


def busiest_weeks(df: DataFrame, year: int = 2023) -> DataFrame:
    """Rows per ISO week of incidents within ``year``, busiest first."""
    date = parse_call_date(df["CallDate"])
    in_year = df.select(date.alias("d")).where(F.year("d") == year)
    weeks = in_year.groupBy(F.weekofyear("d").alias("IncidentWeek")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return weeks.orderBy(F.desc("count"), F.asc("IncidentWeek"))


def response_sample(df: DataFrame, year: int = 2023, n: int = 20) -> DataFrame:
    """Any ``n`` (Neighborhood, delay) pairs of incidents within ``year``."""
    rows = df.where(incident_year(df) == year)
    return rows.select("Neighborhood", response_delay(rows).alias("ResponseDelayedinSecs")).limit(n)


def worst_neighborhoods(df: DataFrame, year: int = 2018, k: int = 20) -> DataFrame:
    """The ``k`` neighborhoods with the highest mean positive delay in ``year``."""
    rows = df.where((incident_year(df) == year) & F.col("Neighborhood").isNotNull())
    delays = rows.select("Neighborhood", response_delay(rows).alias("d")).where(F.col("d") > 0)
    means = delays.groupBy("Neighborhood").agg(F.avg("d").alias("AvgResponseDelayedinSecs"))
    return means.orderBy(F.desc("AvgResponseDelayedinSecs"), F.asc("Neighborhood")).limit(k)


# ---------------------------------------------------------------- jobs


def run_elapsed_response_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elapsed_response_delay(load_calls(spark, tables_dir))


def run_call_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_count(load_calls(spark, tables_dir))


def run_exclude_call_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exclude_call_type(load_calls(spark, tables_dir))


def run_count_call_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_call_types(load_calls(spark, tables_dir))


def run_call_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_types(load_calls(spark, tables_dir))


def run_slow_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slow_responses(load_calls(spark, tables_dir))


def run_top_call_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_call_types(load_calls(spark, tables_dir))


def run_call_type_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_type_chart_series(load_calls(spark, tables_dir))


def run_neighborhoods_in_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighborhoods_in_zips(load_calls(spark, tables_dir))


def run_response_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_summary(load_calls(spark, tables_dir))


def run_years_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return years_present(load_calls(spark, tables_dir))


def run_busiest_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_weeks(load_calls(spark, tables_dir))


def run_response_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_sample(load_calls(spark, tables_dir))


def run_worst_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worst_neighborhoods(load_calls(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_DERIVED_KEPT = ", ".join(
    c for c in CALL_LOG_COLUMNS if c not in ("CallDate", "WatchDate", "AvailableDtTm")
)

DERIVED_CALL_TIMES_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT {_DERIVED_KEPT}, ResponseDelayedinSecs, IncidentDate, OnWatchDate,
       t_AvailableDtTm AS AvailableDtTS
FROM calls"""

DEDUPED_CALL_LOG_SQL = f"WITH {DEDUPED_CTE} SELECT * FROM deduped"

CALL_COUNT_SQL = "SELECT count(*) AS count FROM fire_calls"

EXCLUDED_CALL_TYPE_SQL = """SELECT IncidentNumber, AvailableDtTm, CallType FROM fire_calls
WHERE CallType <> 'Medical Incident'"""

DISTINCT_CALL_TYPE_COUNT_SQL = (
    "SELECT count(DISTINCT CallType) AS distinct_call_types FROM fire_calls"
)

DISTINCT_CALL_TYPES_SQL = "SELECT DISTINCT CallType FROM fire_calls WHERE CallType IS NOT NULL"

SLOW_RESPONSES_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT ResponseDelayedinSecs FROM calls WHERE ResponseDelayedinSecs > 300"""

TOP_TEN_CALL_TYPES_SQL = """SELECT CallType, count(*) AS count FROM fire_calls
WHERE CallType IS NOT NULL GROUP BY CallType ORDER BY count DESC, CallType LIMIT 10"""

TOP_TWENTY_CALL_TYPES_SQL = TOP_TEN_CALL_TYPES_SQL.replace("LIMIT 10", "LIMIT 20")

NEIGHBORHOODS_IN_ZIPS_SQL = """SELECT DISTINCT Neighborhood, Zipcode FROM fire_calls
WHERE Zipcode IN (94102, 94103)"""

POSITIVE_DELAY_SUMMARY_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT CAST(sum(NumAlarms) AS BIGINT) AS TotalAlarms,
       avg(ResponseDelayedinSecs) AS AvgResponseDelayedinSecs,
       min(ResponseDelayedinSecs) AS MinResponseDelayedinSecs,
       max(ResponseDelayedinSecs) AS MaxResponseDelayedinSecs
FROM calls WHERE ResponseDelayedinSecs > 0"""

INCIDENT_YEARS_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT DISTINCT CAST(year(IncidentDate) AS INTEGER) AS IncidentYear FROM calls
ORDER BY IncidentYear DESC NULLS LAST"""

WEEKLY_CALLS_2023_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT CAST(weekofyear(IncidentDate) AS INTEGER) AS IncidentWeek, count(*) AS count
FROM calls WHERE year(IncidentDate) = 2023
GROUP BY 1 ORDER BY count DESC, IncidentWeek"""

WORST_NEIGHBORHOODS_2018_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT Neighborhood, avg(ResponseDelayedinSecs) AS AvgResponseDelayedinSecs
FROM calls
WHERE year(IncidentDate) = 2018 AND Neighborhood IS NOT NULL AND ResponseDelayedinSecs > 0
GROUP BY Neighborhood ORDER BY AvgResponseDelayedinSecs DESC, Neighborhood LIMIT 20"""
