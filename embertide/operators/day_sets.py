"""Exact distinct counts over any set of days, from one stored summary per day.

Every value gets a number of its own, and each day keeps a bitmap of the numbers it
saw. The bitmaps of several days are combined by OR, so a value that occurs on many
of them counts once. Counting needs the bitmaps only, not the rows behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embertide.session import materialize

# Bits of one bitmap, and how many values share one on average.
BITS = 8 * 4096
VALUES_PER_BITMAP = 16_384


def day_sets(rows: DataFrame, day: str, value: str) -> DataFrame:
    """The stored summary of distinct values per day: ``day, bucket, members``.

    Rows without a day or value are left aside. Values are numbered within buckets
    that a hash assigns, so no task sees all of them.
    """
    spark = rows.sparkSession
    seen = rows.select(F.col(day).cast("date").alias("day"), F.col(value).alias("value")).where(
        "day IS NOT NULL AND value IS NOT NULL"
    )
    seen = materialize(seen.distinct(), spark, "values-by-day")
    values = seen.select("value").distinct()
    buckets = max(1, values.count() // VALUES_PER_BITMAP)
    part = F.pmod(F.xxhash64("value"), F.lit(buckets))
    number = F.row_number().over(Window.partitionBy("part").orderBy("value")) - 1
    numbered = values.withColumn("part", part).withColumn("number", number).select(
        # A bucket that holds more than a bitmap can goes on in another.
        "value", F.struct("part", F.floor(F.col("number") / BITS).alias("more")).alias("bucket"),
        (F.col("number") % BITS).cast("long").alias("bit"),
    )
    sets = seen.join(numbered, "value").groupBy("day", "bucket").agg(F.bitmap_construct_agg("bit").alias("members"))
    return materialize(sets, spark, "day-sets")


def count_distinct_on(sets: DataFrame) -> int:
    """Distinct values on the days that ``sets`` holds; filter it to choose them."""
    united = sets.groupBy("bucket").agg(F.bitmap_or_agg("members").alias("members"))
    return united.agg(F.coalesce(F.sum(F.bitmap_count("members")), F.lit(0))).first()[0]


def _united(sets: DataFrame, *shifts: int) -> DataFrame:
    """Each day's set together with those of the days that lie ``shifts`` before it."""
    days = F.explode(F.array(*[F.date_add("day", shift) for shift in shifts]))
    return sets.select(days.alias("day"), "bucket", "members").groupBy("day", "bucket").agg(
        F.bitmap_or_agg("members").alias("members")
    )


def rolling_distinct(sets: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per day of ``sets``, the distinct values of the trailing ``windows`` (numbers
    of days, the day itself included), as ``day, distinct_<n>``.

    Sets of 1, 2, 4, ... days are built from one another. Two of these that overlap
    cover any window, so a window of a year takes ten steps, not 365.
    """
    spark, days = sets.sparkSession, sets.select("day").distinct()
    span, spans, out = 1, sets, days
    for window in sorted(windows):
        while 2 * span <= window:
            spans, span = _united(spans, 0, span), 2 * span
        spans = materialize(spans, spark, "day-spans")
        covered = _united(spans, 0, window - span) if window > span else spans
        counts = covered.groupBy("day").agg(F.sum(F.bitmap_count("members")).alias(f"distinct_{window}"))
        out = out.join(counts, "day")
    return out
