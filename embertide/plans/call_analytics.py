"""Operational analytics over the call log: mixes, rollups, rankings, time
profiles, workload, concurrency and data quality.

Questions about dispatches take the deduplicated log (``dedupe_call_log``; the
jobs read the copy kept in shared storage by ``deduped_calls``);
questions about calls count distinct ``CallNumber`` values, so repeats and
multi-unit calls count once. Reference SQL constants (``*_SQL``) state the
same results over a view named ``fire_calls``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embertide.functions.text import normalize_spaces
from embertide.functions.times import parse_call_date, parse_call_time, seconds_between
from embertide.operators.day_sets import day_sets, rolling_distinct
from embertide.operators.intervals import peak_overlap_per_day
from embertide.operators.percentiles import nearest_rank_percentiles
from embertide.operators.pick import pick_one_per_key
from embertide.operators.sessions import sessionize
from embertide.plans.calls import deduped_calls, load_calls, response_delay
from embertide.plans.sql import (
    CALLS_PARSED_CTE,
    DEDUPED_PARSED_CTE,
    date_sql,
    normalized_sql,
    secs_sql,
    time_sql,
)
from embertide.schemas import CALL_LOG_FIELDS, DATE_COLUMNS, TIME_COLUMNS


def _share(rows: str, *part: str) -> F.Column:
    return F.col(rows) / F.sum(rows).over(Window.partitionBy(*part))


# ---------------------------------------------------------------- mixes and rollups


def disposition_mix_by_type(df: DataFrame) -> DataFrame:
    """Share of each final disposition within each call type (deduplicated)."""
    d = df.where(F.col("CallType").isNotNull())
    counts = d.groupBy("CallType", "CallFinalDisposition").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("CallType", "CallFinalDisposition", "rows", _share("rows", "CallType").alias("share"))


def battalion_station_rollup(df: DataFrame) -> DataFrame:
    """Rows and mean positive delay by battalion and station area, with
    battalion subtotals (level 1) and a grand total (level 2)."""
    d = df
    d = d.select("Battalion", "StationArea", response_delay(d).alias("_d"))
    agg = d.rollup("Battalion", "StationArea").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col("_d") > 0, F.col("_d"))).alias("avg_delay"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "Battalion", "StationArea", "rows", "avg_delay")


YEARS = list(range(2016, 2025))


def call_type_year_pivot(df: DataFrame) -> DataFrame:
    """Distinct calls per call type, one column per year 2016-2024."""
    d = df.select("CallType", "CallNumber", F.year(parse_call_date(df["CallDate"])).alias("_y"))
    d = d.where(F.col("CallType").isNotNull() & F.col("_y").isNotNull())
    calls = d.groupBy("CallType", "_y").agg(F.count_distinct("CallNumber").alias("_c"))
    wide = calls.groupBy("CallType").pivot("_y", YEARS).agg(F.first("_c"))
    return wide.select(
        "CallType", *[F.coalesce(F.col(str(y)), F.lit(0)).cast("long").alias(f"y{y}") for y in YEARS]
    )


def busiest_week_per_year(df: DataFrame) -> DataFrame:
    """Per year, every ISO week whose row count is the year's largest."""
    date = parse_call_date(df["CallDate"])
    d = df.select(date.alias("_d")).where(F.col("_d").isNotNull())
    weeks = d.groupBy(
        F.year("_d").alias("IncidentYear"), F.weekofyear("_d").alias("IncidentWeek")
    ).agg(F.count(F.lit(1)).alias("count"))
    best = F.max("count").over(Window.partitionBy("IncidentYear"))
    return weeks.withColumn("_best", best).where(F.col("count") == F.col("_best")).drop("_best")


def zip_dominant_neighborhood(df: DataFrame) -> DataFrame:
    """Per zip code, the neighborhood with the most distinct calls and its share."""
    d = df.where(F.col("Zipcode").isNotNull() & F.col("Neighborhood").isNotNull())
    pairs = d.groupBy("Zipcode", "Neighborhood").agg(F.count_distinct("CallNumber").alias("calls"))
    top = pick_one_per_key(pairs, ["Zipcode"], [-F.col("calls"), F.col("Neighborhood")])
    per_zip = d.groupBy("Zipcode").agg(
        F.count_distinct("Neighborhood").alias("neighborhoods"),
        F.count_distinct("CallNumber").alias("_zip_calls"),
    )
    return top.join(per_zip, "Zipcode").select(
        "Zipcode", "Neighborhood", "calls", "neighborhoods",
        (F.col("calls") / F.col("_zip_calls")).alias("share"),
    )


# ---------------------------------------------------------------- workload and time


def concurrent_units_peak(df: DataFrame) -> DataFrame:
    """Per battalion and day, the most units committed at one instant."""
    d = df
    d = d.select(
        "Battalion",
        parse_call_time(d["DispatchDtTm"]).alias("_s"),
        parse_call_time(d["AvailableDtTm"]).alias("_e"),
    ).where(F.col("Battalion").isNotNull() & (F.col("_e") > F.col("_s")))
    return peak_overlap_per_day(d, ["Battalion"], "_s", "_e")


def unit_activity_sessions(df: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each unit's work sessions, split by at least ``idle_minutes`` idle."""
    d = df
    dispatch = parse_call_time(d["DispatchDtTm"])
    available = parse_call_time(d["AvailableDtTm"])
    rows = d.select("UnitID", dispatch.alias("_s"), available.alias("_a")).where(F.col("_s").isNotNull())
    rows = rows.select(
        "UnitID", "_s", F.when(F.col("_a") >= F.col("_s"), F.col("_a")).otherwise(F.col("_s")).alias("_e")
    )
    s = sessionize(rows, ["UnitID"], "_s", "_e", idle_minutes * 60)
    return s.select("UnitID", "session_start", "session_end", F.col("rows").alias("dispatches"))


def transport_times_by_neighborhood(df: DataFrame) -> DataFrame:
    """Transports and mean scene-to-transport / transport-to-hospital seconds."""
    d = df.where(F.col("Neighborhood").isNotNull())
    tr = parse_call_time(d["TransportDtTm"])
    ho = parse_call_time(d["HospitalDtTm"])
    on = parse_call_time(d["OnSceneDtTm"])
    t = d.select(
        "Neighborhood",
        seconds_between(ho, tr).alias("_h"),
        seconds_between(tr, on).alias("_s"),
    ).where(F.col("_h").isNotNull())
    return t.groupBy("Neighborhood").agg(
        F.count(F.lit(1)).alias("transports"),
        F.avg("_h").alias("avg_to_hospital_secs"),
        F.avg("_s").alias("avg_scene_to_transport_secs"),
    )


def unit_workload_daily(df: DataFrame) -> DataFrame:
    """Per unit and dispatch day: dispatches and committed seconds."""
    d = df
    s = parse_call_time(d["DispatchDtTm"])
    a = parse_call_time(d["AvailableDtTm"])
    rows = d.select("UnitID", s.alias("_s"), a.alias("_a")).where(F.col("_s").isNotNull())
    busy = F.when(F.col("_a") >= F.col("_s"), seconds_between(F.col("_a"), F.col("_s")))
    return rows.groupBy("UnitID", F.to_date("_s").alias("day")).agg(
        F.count(F.lit(1)).alias("dispatches"),
        F.coalesce(F.sum(busy), F.lit(0)).cast("long").alias("busy_seconds"),
    )


def dispatch_stage_durations(df: DataFrame) -> DataFrame:
    """Mean seconds in each dispatch stage per call type."""
    d = df.where(F.col("CallType").isNotNull())
    t = {c: parse_call_time(d[c]) for c in ("ReceivedDtTm", "EntryDtTm", "DispatchDtTm", "ResponseDtTm", "OnSceneDtTm")}
    return d.groupBy("CallType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(seconds_between(t["EntryDtTm"], t["ReceivedDtTm"])).alias("avg_entry_secs"),
        F.avg(seconds_between(t["DispatchDtTm"], t["EntryDtTm"])).alias("avg_dispatch_secs"),
        F.avg(seconds_between(t["ResponseDtTm"], t["DispatchDtTm"])).alias("avg_turnout_secs"),
        F.avg(seconds_between(t["OnSceneDtTm"], t["ResponseDtTm"])).alias("avg_travel_secs"),
    )


def delay_percentiles_by_battalion(df: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of positive delays."""
    d = df
    d = d.select("Battalion", response_delay(d).alias("_d"))
    d = d.where(F.col("Battalion").isNotNull() & (F.col("_d") > 0))
    return nearest_rank_percentiles(d, ["Battalion"], "_d", [50, 90]).select(
        "Battalion", "n", "p50", "p90"
    )


def monthly_call_volume(df: DataFrame) -> DataFrame:
    """Distinct calls per calendar month and call-type group."""
    date = parse_call_date(df["CallDate"])
    d = df.select("CallTypeGroup", "CallNumber", date.alias("_d")).where(F.col("_d").isNotNull())
    return d.groupBy(
        F.year("_d").alias("IncidentYear"), F.month("_d").alias("IncidentMonth"), "CallTypeGroup"
    ).agg(F.count_distinct("CallNumber").alias("calls"))


def hourly_call_profile(df: DataFrame) -> DataFrame:
    """Distinct calls by day of week (1 = Monday) and hour of receipt."""
    r = parse_call_time(df["ReceivedDtTm"])
    d = df.select("CallNumber", r.alias("_r")).where(F.col("_r").isNotNull())
    return d.groupBy(
        ((F.dayofweek("_r") + 5) % 7 + 1).alias("day_of_week"), F.hour("_r").alias("hour")
    ).agg(F.count_distinct("CallNumber").alias("calls"))


def neighborhood_year_rank(df: DataFrame) -> DataFrame:
    """Neighborhoods ranked by distinct calls within each year (ties share)."""
    date = parse_call_date(df["CallDate"])
    d = df.select("Neighborhood", "CallNumber", F.year(date).alias("IncidentYear"))
    d = d.where(F.col("Neighborhood").isNotNull() & F.col("IncidentYear").isNotNull())
    calls = d.groupBy("IncidentYear", "Neighborhood").agg(F.count_distinct("CallNumber").alias("calls"))
    rank = F.rank().over(Window.partitionBy("IncidentYear").orderBy(F.desc("calls")))
    return calls.select("IncidentYear", "Neighborhood", "calls", rank.cast("int").alias("rank"))


def station_area_yoy(df: DataFrame) -> DataFrame:
    """Mean positive delay per station area and year, with the change from
    the previous calendar year."""
    d = df
    d = d.select(
        "StationArea", F.year(parse_call_date(d["CallDate"])).alias("IncidentYear"), response_delay(d).alias("_d")
    ).where(F.col("StationArea").isNotNull() & F.col("IncidentYear").isNotNull() & (F.col("_d") > 0))
    cur = d.groupBy("StationArea", "IncidentYear").agg(F.avg("_d").alias("avg_delay"))
    prev = cur.select(
        "StationArea", (F.col("IncidentYear") + 1).alias("IncidentYear"), F.col("avg_delay").alias("prev_avg_delay")
    )
    return cur.join(prev, ["StationArea", "IncidentYear"], "left").select(
        "StationArea", "IncidentYear", "avg_delay", "prev_avg_delay",
        (F.col("avg_delay") - F.col("prev_avg_delay")).alias("change"),
    )


def priority_escalation_matrix(df: DataFrame) -> DataFrame:
    """How often each original priority ends as each final priority."""
    d = df
    counts = d.groupBy("OriginalPriority", "FinalPriority").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "OriginalPriority", "FinalPriority", "rows", _share("rows", "OriginalPriority").alias("share")
    )


def call_type_delay_summary(df: DataFrame) -> DataFrame:
    """The response summary per call type: over rows with a positive delay,
    their count, alarm total and mean, minimum and maximum delay."""
    d = df.select("CallType", "NumAlarms", response_delay(df).alias("_d"))
    d = d.where(F.col("CallType").isNotNull() & (F.col("_d") > 0))
    return d.groupBy("CallType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("NumAlarms").cast("long").alias("TotalAlarms"),
        F.avg("_d").alias("AvgResponseDelayedinSecs"),
        F.min("_d").alias("MinResponseDelayedinSecs"),
        F.max("_d").alias("MaxResponseDelayedinSecs"),
    )


def hourly_delay_heatmap(df: DataFrame) -> DataFrame:
    """Mean positive delay of dispatches (deduplicated log) by day of week
    (1 = Monday) and hour of receipt."""
    r = parse_call_time(df["ReceivedDtTm"])
    d = df.select(r.alias("_r"), response_delay(df).alias("_d")).where(F.col("_r").isNotNull() & (F.col("_d") > 0))
    return d.groupBy(
        ((F.dayofweek("_r") + 5) % 7 + 1).alias("day_of_week"), F.hour("_r").alias("hour")
    ).agg(F.count(F.lit(1)).alias("rows"), F.avg("_d").alias("avg_delay"))


# ---------------------------------------------------------------- text and quality


def frequent_addresses(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` normalized addresses with the most distinct incidents."""
    d = df.where(F.col("Address").isNotNull()).select(
        normalize_spaces("Address", "upper").alias("address_key"), "IncidentNumber"
    )
    counts = d.groupBy("address_key").agg(F.count_distinct("IncidentNumber").alias("incidents"))
    return counts.orderBy(F.desc("incidents"), F.asc("address_key")).limit(k)


def rolling_distinct_addresses(df: DataFrame, windows: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Per incident date, the distinct normalized addresses of the trailing ``windows`` of days.

    The summary of addresses per day is stored, so other periods can be counted from it.
    """
    rows = df.select(parse_call_date("CallDate").alias("day"), normalize_spaces("Address", "upper").alias("address"))
    counts = rolling_distinct(day_sets(rows, "day", "address"), windows)
    return counts.withColumnsRenamed({f"distinct_{n}": f"addresses_{n}" for n in windows})


def normalized_call_type_counts(df: DataFrame) -> DataFrame:
    """Rows per call type ignoring case and spacing, with its spellings."""
    d = df.where(F.col("CallType").isNotNull())
    exact = d.groupBy(
        normalize_spaces("CallType", "lower").alias("type_key"), "CallType"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return exact.groupBy("type_key").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("CallType").alias("t"))).getField("t").alias("canonical"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("spellings"),
    )


def call_log_quality_report(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empty texts, and unparsable dates or times.

    One pass over the table computes every count; the result is then turned
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, (name, dtype) in enumerate(CALL_LOG_FIELDS):
        c = F.col(name)
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"n{i}"))
        is_text = isinstance(dtype, T.StringType)
        aggs.append(F.sum((c == "").cast("long")).alias(f"e{i}") if is_text else F.lit(0).cast("long").alias(f"e{i}"))
        if name in DATE_COLUMNS or name in TIME_COLUMNS:
            parsed = parse_call_date(c) if name in DATE_COLUMNS else parse_call_time(c)
            bad = c.isNotNull() & (c != "") & parsed.isNull()
            aggs.append(F.sum(bad.cast("long")).alias(f"u{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"u{i}"))
        entries.append(F.struct(
            F.lit(name).alias("column_name"), F.col("rows").alias("rows"),
            F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("nulls"),
            F.coalesce(F.col(f"e{i}"), F.lit(0)).alias("empties"),
            (F.coalesce(F.col(f"u{i}"), F.lit(0)) if name in DATE_COLUMNS or name in TIME_COLUMNS
             else F.col(f"u{i}")).alias("unparsable"),
        ))
    totals = df.agg(*aggs)
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def incident_rollup(df: DataFrame) -> DataFrame:
    """One row per incident: calls, units, first receipt and arrival, last
    release and highest alarm level."""
    return df.groupBy("IncidentNumber").agg(
        F.count_distinct("CallNumber").alias("calls"),
        F.count_distinct("UnitID").alias("units"),
        F.min(parse_call_time(F.col("ReceivedDtTm"))).alias("first_received"),
        F.min(parse_call_time(F.col("OnSceneDtTm"))).alias("first_on_scene"),
        F.max(parse_call_time(F.col("AvailableDtTm"))).alias("last_available"),
        F.max("NumAlarms").alias("max_alarms"),
    )


# ---------------------------------------------------------------- jobs


def _job(transform):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return transform(load_calls(spark, tables_dir))

    run.__name__ = f"run_{transform.__name__}"
    run.__doc__ = f"Read the call log from ``tables_dir`` and apply ``{transform.__name__}``."
    return run


def _dispatch_job(transform):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return transform(deduped_calls(spark, tables_dir))

    run.__name__ = f"run_{transform.__name__}"
    run.__doc__ = f"Read the deduplicated call log of ``tables_dir`` and apply ``{transform.__name__}``."
    return run


run_disposition_mix_by_type = _dispatch_job(disposition_mix_by_type)
run_battalion_station_rollup = _dispatch_job(battalion_station_rollup)
run_call_type_year_pivot = _job(call_type_year_pivot)
run_busiest_week_per_year = _job(busiest_week_per_year)
run_zip_dominant_neighborhood = _job(zip_dominant_neighborhood)
run_concurrent_units_peak = _dispatch_job(concurrent_units_peak)
run_unit_activity_sessions = _dispatch_job(unit_activity_sessions)
run_transport_times_by_neighborhood = _dispatch_job(transport_times_by_neighborhood)
run_unit_workload_daily = _dispatch_job(unit_workload_daily)
run_dispatch_stage_durations = _dispatch_job(dispatch_stage_durations)
run_delay_percentiles_by_battalion = _dispatch_job(delay_percentiles_by_battalion)
run_monthly_call_volume = _job(monthly_call_volume)
run_hourly_call_profile = _job(hourly_call_profile)
run_neighborhood_year_rank = _job(neighborhood_year_rank)
run_station_area_yoy = _dispatch_job(station_area_yoy)
run_priority_escalation_matrix = _dispatch_job(priority_escalation_matrix)
run_frequent_addresses = _job(frequent_addresses)
run_rolling_distinct_addresses = _job(rolling_distinct_addresses)
run_normalized_call_type_counts = _job(normalized_call_type_counts)
run_call_log_quality_report = _job(call_log_quality_report)
run_incident_rollup = _job(incident_rollup)
run_call_type_delay_summary = _job(call_type_delay_summary)
run_hourly_delay_heatmap = _dispatch_job(hourly_delay_heatmap)


# ---------------------------------------------------------------- reference SQL

DISPOSITION_SHARES_SQL = f"""WITH {DEDUPED_PARSED_CTE}
SELECT CallType, CallFinalDisposition, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY CallType) AS share
FROM dcalls WHERE CallType IS NOT NULL GROUP BY CallType, CallFinalDisposition"""

BATTALION_STATION_ROLLUP_SQL = f"""WITH {DEDUPED_PARSED_CTE}
SELECT CAST(CASE grouping(Battalion, StationArea) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       Battalion, StationArea, count(*) AS rows,
       avg(CASE WHEN ResponseDelayedinSecs > 0 THEN ResponseDelayedinSecs END) AS avg_delay
FROM dcalls GROUP BY ROLLUP (Battalion, StationArea)"""

_PIVOT_COLS = ",\n       ".join(
    f"count(DISTINCT CASE WHEN y = {y} THEN CallNumber END) AS y{y}" for y in YEARS
)
CALLS_PER_TYPE_AND_YEAR_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT CallType,
       {_PIVOT_COLS}
FROM (SELECT CallType, CallNumber, year(IncidentDate) AS y FROM calls
      WHERE CallType IS NOT NULL AND IncidentDate IS NOT NULL)
GROUP BY CallType"""

BUSIEST_WEEK_PER_YEAR_SQL = f"""WITH {CALLS_PARSED_CTE},
w AS (SELECT CAST(year(IncidentDate) AS INTEGER) AS IncidentYear,
             CAST(weekofyear(IncidentDate) AS INTEGER) AS IncidentWeek, count(*) AS count
      FROM calls WHERE IncidentDate IS NOT NULL GROUP BY 1, 2)
SELECT IncidentYear, IncidentWeek, count FROM w
WHERE count = (SELECT max(count) FROM w w2 WHERE w2.IncidentYear = w.IncidentYear)"""

ZIP_DOMINANT_NEIGHBORHOOD_SQL = """WITH d AS (
  SELECT * FROM fire_calls WHERE Zipcode IS NOT NULL AND Neighborhood IS NOT NULL),
p AS (SELECT Zipcode, Neighborhood, count(DISTINCT CallNumber) AS calls FROM d GROUP BY 1, 2),
z AS (SELECT Zipcode, count(DISTINCT Neighborhood) AS neighborhoods,
             count(DISTINCT CallNumber) AS zc FROM d GROUP BY 1),
t AS (SELECT *, row_number() OVER (PARTITION BY Zipcode ORDER BY calls DESC, Neighborhood) AS rn FROM p)
SELECT t.Zipcode, t.Neighborhood, t.calls, z.neighborhoods, t.calls / z.zc AS share
FROM t JOIN z USING (Zipcode) WHERE rn = 1"""

TRANSPORT_TIMES_SQL = f"""WITH {DEDUPED_PARSED_CTE}
SELECT Neighborhood, count(*) AS transports,
       avg({secs_sql('t_HospitalDtTm', 't_TransportDtTm')}) AS avg_to_hospital_secs,
       avg({secs_sql('t_TransportDtTm', 't_OnSceneDtTm')}) AS avg_scene_to_transport_secs
FROM dcalls
WHERE Neighborhood IS NOT NULL AND t_TransportDtTm IS NOT NULL AND t_HospitalDtTm IS NOT NULL
GROUP BY Neighborhood"""

UNIT_WORKLOAD_SQL = f"""WITH {DEDUPED_PARSED_CTE}
SELECT UnitID, CAST(t_DispatchDtTm AS DATE) AS day, count(*) AS dispatches,
       CAST(coalesce(sum(CASE WHEN t_AvailableDtTm >= t_DispatchDtTm
         THEN {secs_sql('t_AvailableDtTm', 't_DispatchDtTm')} END), 0) AS BIGINT) AS busy_seconds
FROM dcalls WHERE t_DispatchDtTm IS NOT NULL GROUP BY 1, 2"""

STAGE_DURATIONS_SQL = f"""WITH {DEDUPED_PARSED_CTE}
SELECT CallType, count(*) AS rows,
       avg({secs_sql('t_EntryDtTm', 't_ReceivedDtTm')}) AS avg_entry_secs,
       avg({secs_sql('t_DispatchDtTm', 't_EntryDtTm')}) AS avg_dispatch_secs,
       avg({secs_sql('t_ResponseDtTm', 't_DispatchDtTm')}) AS avg_turnout_secs,
       avg({secs_sql('t_OnSceneDtTm', 't_ResponseDtTm')}) AS avg_travel_secs
FROM dcalls WHERE CallType IS NOT NULL GROUP BY CallType"""

BATTALION_DELAY_PERCENTILES_SQL = f"""WITH {DEDUPED_PARSED_CTE},
d AS (SELECT Battalion, ResponseDelayedinSecs AS v,
             count(*) OVER (PARTITION BY Battalion) AS n,
             row_number() OVER (PARTITION BY Battalion ORDER BY ResponseDelayedinSecs) AS r
      FROM dcalls WHERE Battalion IS NOT NULL AND ResponseDelayedinSecs > 0)
SELECT Battalion, max(n) AS n,
       min(CASE WHEN r * 100 >= n * 50 THEN v END) AS p50,
       min(CASE WHEN r * 100 >= n * 90 THEN v END) AS p90
FROM d GROUP BY Battalion"""

MONTHLY_CALLS_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT CAST(year(IncidentDate) AS INTEGER) AS IncidentYear, CAST(month(IncidentDate) AS INTEGER) AS IncidentMonth,
       CallTypeGroup, count(DISTINCT CallNumber) AS calls
FROM calls WHERE IncidentDate IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_PROFILE_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT CAST(isodow(t_ReceivedDtTm) AS INTEGER) AS day_of_week, CAST(hour(t_ReceivedDtTm) AS INTEGER) AS hour,
       count(DISTINCT CallNumber) AS calls
FROM calls WHERE t_ReceivedDtTm IS NOT NULL GROUP BY 1, 2"""

NEIGHBORHOOD_YEAR_RANK_SQL = f"""WITH {CALLS_PARSED_CTE},
c AS (SELECT CAST(year(IncidentDate) AS INTEGER) AS IncidentYear, Neighborhood, count(DISTINCT CallNumber) AS calls
      FROM calls WHERE Neighborhood IS NOT NULL AND IncidentDate IS NOT NULL GROUP BY 1, 2)
SELECT IncidentYear, Neighborhood, calls,
       CAST(rank() OVER (PARTITION BY IncidentYear ORDER BY calls DESC) AS INTEGER) AS rank
FROM c"""

STATION_AREA_YOY_SQL = f"""WITH {DEDUPED_PARSED_CTE},
c AS (SELECT StationArea, CAST(year(IncidentDate) AS INTEGER) AS IncidentYear, avg(ResponseDelayedinSecs) AS avg_delay
      FROM dcalls WHERE StationArea IS NOT NULL AND IncidentDate IS NOT NULL AND ResponseDelayedinSecs > 0
      GROUP BY 1, 2)
SELECT c.StationArea, c.IncidentYear, c.avg_delay, p.avg_delay AS prev_avg_delay,
       c.avg_delay - p.avg_delay AS change
FROM c LEFT JOIN c p ON p.StationArea = c.StationArea AND p.IncidentYear = c.IncidentYear - 1"""

PRIORITY_ESCALATION_SQL = f"""WITH {DEDUPED_PARSED_CTE}
SELECT OriginalPriority, FinalPriority, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY OriginalPriority) AS share
FROM dcalls GROUP BY OriginalPriority, FinalPriority"""

TOP_ADDRESSES_BY_INCIDENTS_SQL = f"""SELECT {normalized_sql('Address', 'upper')} AS address_key,
       count(DISTINCT IncidentNumber) AS incidents
FROM fire_calls WHERE Address IS NOT NULL
GROUP BY 1 ORDER BY incidents DESC, address_key LIMIT 100"""

NORMALIZED_CALL_TYPES_SQL = f"""WITH e AS (
  SELECT {normalized_sql('CallType', 'lower')} AS type_key, CallType, count(*) AS n
  FROM fire_calls WHERE CallType IS NOT NULL GROUP BY 1, 2)
SELECT type_key, arg_min(CallType, (-n, CallType)) AS canonical, sum(n)::BIGINT AS rows,
       count(*) AS spellings
FROM e GROUP BY type_key"""


def _quality_row(i: int, name: str, dtype) -> str:
    is_text = isinstance(dtype, T.StringType)
    empties = f"count(*) FILTER (WHERE {name} = '')" if is_text else "0"
    if name in DATE_COLUMNS or name in TIME_COLUMNS:
        parsed = date_sql(name) if name in DATE_COLUMNS else time_sql(name)
        unparsable = f"count(*) FILTER (WHERE {name} IS NOT NULL AND {name} <> '' AND {parsed} IS NULL)"
    else:
        unparsable = "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
        f"CAST({empties} AS BIGINT) AS empties, {unparsable} AS unparsable FROM fire_calls"
    )


CALL_LOG_QUALITY_SQL = "\nUNION ALL\n".join(
    _quality_row(i, n, t) for i, (n, t) in enumerate(CALL_LOG_FIELDS)
)

INCIDENT_ROLLUP_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT IncidentNumber, count(DISTINCT CallNumber) AS calls, count(DISTINCT UnitID) AS units,
       min(t_ReceivedDtTm) AS first_received, min(t_OnSceneDtTm) AS first_on_scene,
       max(t_AvailableDtTm) AS last_available, max(NumAlarms) AS max_alarms
FROM calls GROUP BY IncidentNumber"""

UNIT_SESSIONS_SQL = f"""WITH {DEDUPED_PARSED_CTE},
r AS (SELECT UnitID, t_DispatchDtTm AS s,
             CASE WHEN t_AvailableDtTm >= t_DispatchDtTm THEN t_AvailableDtTm ELSE t_DispatchDtTm END AS e
      FROM dcalls WHERE t_DispatchDtTm IS NOT NULL),
f AS (SELECT *, CASE WHEN max(e) OVER (PARTITION BY UnitID ORDER BY s, e
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE >= s
                     THEN 0 ELSE 1 END AS new FROM r),
g AS (SELECT *, sum(new) OVER (PARTITION BY UnitID ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT UnitID, min(s) AS session_start, max(e) AS session_end, count(*) AS dispatches
FROM g GROUP BY UnitID, sid"""

CONCURRENT_UNITS_PEAK_SQL = f"""WITH {DEDUPED_PARSED_CTE},
iv AS (SELECT Battalion, t_DispatchDtTm AS s, t_AvailableDtTm AS e FROM dcalls
       WHERE Battalion IS NOT NULL AND t_AvailableDtTm > t_DispatchDtTm),
pd AS (SELECT Battalion, s, e, CAST(unnest(generate_series(CAST(s AS DATE),
              CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM iv),
ev AS (SELECT Battalion, day, greatest(s, CAST(day AS TIMESTAMP)) AS t, 1 AS d FROM pd
       UNION ALL
       SELECT Battalion, day, e AS t, -1 AS d FROM pd WHERE e < CAST(day AS TIMESTAMP) + INTERVAL 1 DAY),
net AS (SELECT Battalion, day, t, sum(d) AS d FROM ev GROUP BY 1, 2, 3),
run AS (SELECT *, sum(d) OVER (PARTITION BY Battalion, day ORDER BY t ROWS UNBOUNDED PRECEDING) AS open FROM net)
SELECT Battalion, day, CAST(max(open) AS BIGINT) AS peak, arg_min(t, (-open, t)) AS peak_at
FROM run GROUP BY Battalion, day"""

CALL_TYPE_DELAY_SUMMARY_SQL = f"""WITH {CALLS_PARSED_CTE}
SELECT CallType, count(*) AS rows, CAST(sum(NumAlarms) AS BIGINT) AS TotalAlarms,
       avg(ResponseDelayedinSecs) AS AvgResponseDelayedinSecs,
       min(ResponseDelayedinSecs) AS MinResponseDelayedinSecs,
       max(ResponseDelayedinSecs) AS MaxResponseDelayedinSecs
FROM calls WHERE CallType IS NOT NULL AND ResponseDelayedinSecs > 0 GROUP BY CallType"""

HOURLY_DELAY_HEATMAP_SQL = f"""WITH {DEDUPED_PARSED_CTE}
SELECT CAST(isodow(t_ReceivedDtTm) AS INTEGER) AS day_of_week, CAST(hour(t_ReceivedDtTm) AS INTEGER) AS hour,
       count(*) AS rows, avg(ResponseDelayedinSecs) AS avg_delay
FROM dcalls WHERE t_ReceivedDtTm IS NOT NULL AND ResponseDelayedinSecs > 0 GROUP BY 1, 2"""

ROLLING_ADDRESSES_SQL = f"""WITH {CALLS_PARSED_CTE},
seen AS (SELECT DISTINCT CAST(IncidentDate AS DATE) AS day, {normalized_sql('Address', 'upper')} AS address
         FROM calls WHERE IncidentDate IS NOT NULL AND Address IS NOT NULL)
SELECT d.day, count(DISTINCT CASE WHEN s.day > d.day - 7 THEN address END) AS addresses_7,
       count(DISTINCT CASE WHEN s.day > d.day - 30 THEN address END) AS addresses_30,
       count(DISTINCT address) AS addresses_365
FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day <= d.day AND s.day > d.day - 365 GROUP BY d.day"""
