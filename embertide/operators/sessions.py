"""Split activity into sessions separated by idle gaps.

A row starts a new session when its start is more than ``gap`` after the
latest end of all earlier rows of its key. Done in two phases so that a key
holding a large share of the rows is not sorted in one task: sessions are first
found within each (key, day), then the per-day sessions (at most one per
``gap`` of the day) are merged across days with the same rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _islands(df: DataFrame, part: Sequence[str], start: str, end: str, gap_secs: int) -> DataFrame:
    order = Window.partitionBy(*part).orderBy(start, end)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(end).over(before)
    new = prev_end.isNull() | (
        F.col(start) > prev_end + F.make_interval(secs=F.lit(gap_secs))
    )
    flagged = df.withColumn("_new", new.cast("int"))
    return flagged.withColumn(
        "_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], start: str, end: str, gap_secs: int
) -> DataFrame:
    """Per keys: ``session_start``, ``session_end`` and the row count
    ``rows`` of every session. ``end`` must be at or after ``start``."""
    rows = df.select(*keys, start, end, F.to_date(start).alias("_day"))
    local = _islands(rows, [*keys, "_day"], start, end, gap_secs)
    pieces = local.groupBy(*keys, "_day", "_sid").agg(
        F.min(start).alias("_s"), F.max(end).alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    merged = _islands(pieces, keys, "_s", "_e", gap_secs)
    return merged.groupBy(*keys, "_sid").agg(
        F.min("_s").alias("session_start"),
        F.max("_e").alias("session_end"),
        F.sum("_n").alias("rows"),
    ).drop("_sid")
