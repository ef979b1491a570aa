"""What the call log tells about a dispatch through other dispatches: the
neighborhood of the nearest known location, and how busy the battalion was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embertide.functions.times import parse_call_time
from embertide.operators.nearest import nearest_locations
from embertide.plans.calls import deduped_calls, response_delay
from embertide.plans.models import POINT_PATTERN
from embertide.session import materialize

# ---------------------------------------------------------------- missing neighborhoods


def case_coordinates() -> list[Column]:
    """``lon`` and ``lat`` of the case location, null if it gives none."""
    part = lambda i: F.regexp_extract("CaseLocation", POINT_PATTERN, i).try_cast("double")
    return [part(1).alias("lon"), part(2).alias("lat")]


def missing_neighborhoods(calls: DataFrame) -> DataFrame:
    """For each located dispatch without a neighborhood, the one of the nearest
    location that has any: ``RowID, filled, distance_m``.

    Where a location has several, the one on most rows counts, then the smallest
    text. Without a known location both columns are null.
    """
    located = calls.select("RowID", "Neighborhood", *case_coordinates()).where("lon IS NOT NULL AND lat IS NOT NULL")
    rows = located.where("Neighborhood IS NOT NULL").groupBy("lon", "lat", "Neighborhood").count()
    commonest = F.min(F.struct(-F.col("count"), "Neighborhood")).alias("best")
    known = rows.groupBy("lon", "lat").agg(commonest).select("lon", "lat", F.col("best.Neighborhood").alias("filled"))
    known = materialize(known, calls.sparkSession, "known-neighborhoods")
    missing = located.where("Neighborhood IS NULL").select("RowID", "lon", "lat")
    names = known.withColumnsRenamed({"lon": "near_lon", "lat": "near_lat"})
    nearest = nearest_locations(missing, known).join(names, ["near_lon", "near_lat"])
    return missing.join(nearest, ["lon", "lat"], "left").select("RowID", "filled", "distance_m")


def with_filled_neighborhoods(calls: DataFrame, found: DataFrame) -> DataFrame:
    """The call table with missing neighborhoods filled; rows that have one stay as they are."""
    name = F.coalesce("Neighborhood", "filled").alias("Neighborhood")
    joined = calls.join(found.select("RowID", "filled"), "RowID", "left")
    return joined.select(*[name if c == "Neighborhood" else c for c in calls.columns])


def run_fill_missing_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated call table with filled neighborhoods; return what was filled."""
    calls = deduped_calls(spark, tables_dir)
    found = materialize(missing_neighborhoods(calls), spark, "filled-neighborhoods")
    materialize(with_filled_neighborhoods(calls, found), spark, "calls-with-neighborhoods")
    return found


# ---------------------------------------------------------------- busy units


def _by_day(spans: DataFrame) -> DataFrame:
    """Spans of time from ``start`` up to ``end`` cut at midnight, each piece with its ``day``."""
    last = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    days = spans.where(F.col("end") > F.col("start")).withColumn(
        "day", F.explode(F.sequence(F.to_date("start"), F.to_date(last)))
    )
    return days.withColumn("start", F.greatest("start", F.to_timestamp("day"))).withColumn(
        "end", F.least("end", F.to_timestamp(F.date_add("day", 1)))
    )


def _count_at(spans: DataFrame, moments: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``moments`` with the number of spans of the same keys and day that hold their ``time``.

    Starts and ends are counted in one sweep per key and day, so no span meets a moment in a join.
    """
    edge = lambda time, step: F.struct(F.col(time).alias("time"), F.lit(step).alias("step"))
    steps = spans.select(*keys, "day", F.inline(F.array(edge("start", 1), edge("end", -1))))
    both = moments.withColumn("step", F.lit(0)).unionByName(steps, allowMissingColumns=True)
    # A range up to the current row takes in all rows of the same time.
    so_far = Window.partitionBy(*keys, "day").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    counted = both.withColumn(name, F.sum("step").over(so_far))
    return counted.where(F.col("step") == 0).drop("step")


def delay_by_busy_units(calls: DataFrame) -> DataFrame:
    """Mean response delay by the number of the battalion's units already committed.

    ``busy_units`` counts distinct units that other calls held when the call was
    received: dispatched by then and not yet available again. Only dispatches with
    a battalion and a positive delay are measured.
    """
    spark = calls.sparkSession
    received = parse_call_time("ReceivedDtTm")
    rows = materialize(
        calls.where("Battalion IS NOT NULL").select(
            "Battalion", "CallNumber", "UnitID", received.alias("time"), response_delay(calls).alias("delay"),
            parse_call_time("DispatchDtTm").alias("start"), parse_call_time("AvailableDtTm").alias("end"),
        ),
        spark, "commitments",
    )
    spans = _by_day(rows.select("Battalion", "CallNumber", "UnitID", "start", "end"))
    measured = rows.where("delay > 0").groupBy("Battalion", "CallNumber", "time").agg(
        F.count("delay").alias("dispatches"), F.sum("delay").alias("seconds")
    )
    measured = measured.withColumn("day", F.to_date("time"))

    # Spans of one unit that overlap or touch become one, so that it counts once.
    by_start = Window.partitionBy("Battalion", "UnitID", "day").orderBy("start", "end")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    unit_spans = (
        spans.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(by_start))
        .groupBy("Battalion", "UnitID", "day", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    counted = _count_at(unit_spans, measured, ["Battalion"], "busy")

    # A unit that only the call itself held doesn't count. Few calls hold a unit
    # before they are received, so these are looked at one by one.
    own = spans.withColumnRenamed("day", "own_day").join(measured, ["Battalion", "CallNumber"]).where(
        (F.col("start") <= F.col("time")) & (F.col("end") > F.col("time"))
    )
    own = own.groupBy("Battalion", "CallNumber", "UnitID", "day", "time").agg(F.count(F.lit(1)).alias("own"))
    alone = _count_at(spans.select("Battalion", "UnitID", "day", "start", "end"), own, ["Battalion", "UnitID"], "held")
    alone = alone.where("held = own").groupBy("Battalion", "CallNumber", "time").agg(F.count(F.lit(1)).alias("alone"))
    busy = F.col("busy") - F.coalesce("alone", F.lit(0))
    return (
        counted.join(alone, ["Battalion", "CallNumber", "time"], "left")
        .groupBy("Battalion", busy.cast("long").alias("busy_units"))
        .agg(F.sum("dispatches").alias("dispatches"), (F.sum("seconds") / F.sum("dispatches")).alias("avg_delay"))
    )


def run_delay_by_busy_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_by_busy_units(deduped_calls(spark, tables_dir))
