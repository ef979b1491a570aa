"""Peak overlap of half-open time intervals, per group and calendar day.

Each interval is clipped to the days it overlaps (an interval carried over
from an earlier day starts at midnight), so the sweep runs per (group, day)
and a group holding a large share of the rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_overlap_per_day(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Per keys and day: ``peak`` (most intervals holding one instant of the
    day) and ``peak_at`` (the earliest such instant). Intervals are
    ``[start, end)`` and must have ``end > start``."""
    days = F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND")))
    per_day = df.select(*keys, start, end, F.explode(days).alias("day"))
    midnight = F.to_timestamp(F.col("day"))
    next_midnight = F.to_timestamp(F.date_add(F.col("day"), 1))
    clipped = per_day.select(
        *keys,
        "day",
        F.greatest(F.col(start), midnight).alias("_s"),
        F.when(F.col(end) < next_midnight, F.col(end)).alias("_e"),
    )
    # Both events of an interval come from one row, so the input is read once.
    pair = F.array(
        F.struct(F.col("_s").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("_e").alias("t"), F.lit(-1).alias("d")),
    )
    events = clipped.select(*keys, "day", F.explode(pair).alias("_ev")).where(F.col("_ev.t").isNotNull())
    events = events.select(*keys, "day", F.col("_ev.t").alias("_t"), F.col("_ev.d").alias("_d"))
    net = events.groupBy(*keys, "day", "_t").agg(F.sum("_d").alias("_d"))
    upto = Window.partitionBy(*keys, "day").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    running = net.select(*keys, "day", "_t", F.sum("_d").over(upto).alias("_open"))
    best = F.min(F.struct((-F.col("_open")).alias("neg"), F.col("_t").alias("t")))
    peaks = running.groupBy(*keys, "day").agg(best.alias("_b"))
    return peaks.select(
        *keys, "day", (-F.col("_b.neg")).cast("long").alias("peak"), F.col("_b.t").alias("peak_at")
    )
