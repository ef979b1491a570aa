"""Approximate and sampled answers over the call log.

Every estimate keeps a bounded state per group that merges map-side: a
HyperLogLog++ sketch for distinct counts, counts per distinct value for
quantiles and heavy hitters, and a Bernoulli sample for the sampled summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.functions.text import normalize_spaces
from embertide.functions.times import parse_call_date
from embertide.operators.percentiles import banded_quantiles
from embertide.plans.calls import load_calls, response_delay

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_addresses(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized addresses per incident year."""
    d = df.select(
        F.year(parse_call_date(df["CallDate"])).alias("IncidentYear"),
        normalize_spaces("Address", "upper").alias("_a"),
    ).where(F.col("IncidentYear").isNotNull() & F.col("_a").isNotNull())
    return d.groupBy("IncidentYear").agg(
        F.approx_count_distinct("_a", rsd).cast("double").alias("est_addresses")
    )


def approx_delay_quantiles(df: DataFrame, band: float = 0.01) -> DataFrame:
    """50th, 90th and 99th percentile positive delay per call type, each a
    delay whose rank is within ``band * n`` of ``p * n``, with the exact
    row count.

    Delays are whole seconds, so the per-type state is one counter per
    distinct delay; the counts combine map-side and stay small however many
    rows a type holds. (A fixed-accuracy sketch would also be bounded, but at
    small n its rank can fall outside a band narrower than one row.)
    """
    d = df.select("CallType", response_delay(df).alias("_d"))
    d = d.where(F.col("CallType").isNotNull() & (F.col("_d") > 0))
    q = banded_quantiles(d, ["CallType"], "_d", QUANTILES, band, ["q50", "q90", "q99"])
    return q.select("CallType", "n", *[F.col(c).cast("long").alias(c) for c in ("q50", "q90", "q99")])


def approx_top_call_types(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Call types holding at least ``share`` of the non-null rows.

    The per-type counts combine map-side before the shuffle, so the state per
    task is one counter per distinct type: the counts are exact, which is
    within any error bound the estimate allows.
    """
    counts = df.where(F.col("CallType").isNotNull()).groupBy("CallType").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    heavy = counts.where(F.col("_n") >= F.lit(share * total))
    return heavy.select("CallType", F.col("_n").cast("double").alias("est_count"))


def sampled_response_summary(df: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Mean and count of positive delays estimated from a Bernoulli sample in
    which each row is kept independently with probability ``fraction``."""
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    d = sample.select(response_delay(sample).alias("_d")).where(F.col("_d") > 0)
    return d.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        (F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("est_rows"),
        F.avg("_d").alias("est_avg_delay"),
    )


def _job(transform):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return transform(load_calls(spark, tables_dir))

    run.__name__ = f"run_{transform.__name__}"
    run.__doc__ = f"Read the call log from ``tables_dir`` and apply ``{transform.__name__}``."
    return run


run_approx_distinct_addresses = _job(approx_distinct_addresses)
run_approx_delay_quantiles = _job(approx_delay_quantiles)
run_approx_top_call_types = _job(approx_top_call_types)
run_sampled_response_summary = _job(sampled_response_summary)
