"""Exact percentiles and medians without collecting a group's values.

Values are first counted per (key, value), which Spark combines map-side, so a
key holding a third of all rows costs no more than its number of distinct
values. A running count over those distinct values then finds the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    return counts.select(
        *keys,
        value,
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int], prefix: str = "p"
) -> DataFrame:
    """Per key: ``n`` and, for each p, the smallest value d such that at least
    p percent of the key's values are <= d (integer arithmetic, no rounding)."""
    ranked = _ranked_values(df.where(F.col(value).isNotNull()), keys, value)
    picks = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col(value))).alias(f"{prefix}{p}")
        for p in percents
    ]
    return ranked.groupBy(*keys).agg(F.max("_total").alias("n"), *picks)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "median", count_name: str | None = None
) -> DataFrame:
    """Per key, the middle value, or the mean of the two middle values (and,
    with ``count_name``, the number of non-null values)."""
    ranked = _ranked_values(df.where(F.col(value).isNotNull()), keys, value)
    low_rank = F.floor((F.col("_total") + 1) / 2)
    high_rank = F.floor(F.col("_total") / 2) + 1
    low = F.min(F.when(F.col("_cum") >= low_rank, F.col(value)))
    high = F.min(F.when(F.col("_cum") >= high_rank, F.col(value)))
    extra = [F.max("_total").alias(count_name)] if count_name else []
    return ranked.groupBy(*keys).agg(((low + high) / 2).cast("double").alias(name), *extra)


def banded_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], band: float, names: Sequence[str]
) -> DataFrame:
    """Per key: ``n`` and, for each probability p, a value whose rank lies
    within ``band * n`` of ``p * n``.

    The rank taken is the integer nearest ``p * n`` when that is inside the
    band, else ``ceil(p * n)`` (the value whose share of the cumulative
    distribution covers ``p``). Ranks come from counts per distinct value,
    so state is bounded by the number of distinct values, not rows.
    """
    ranked = _ranked_values(df.where(F.col(value).isNotNull()), keys, value)
    total = F.col("_total")
    picks = []
    for p, name in zip(probs, names):
        target = total * F.lit(p)
        nearest = F.round(target)
        rank = F.when(F.abs(nearest - target) <= total * F.lit(band), nearest).otherwise(F.ceil(target))
        rank = F.greatest(F.lit(1), F.least(total, rank))
        picks.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(F.max("_total").alias("n"), *picks)
