"""Exact deduplication with frequent texts split off before the shuffle.

Texts are compared by digest. A Misra-Gries summary finds the few digests
that may hold a large share of the rows; their exact counts and winners are
small enough to broadcast, so their copies are decided where they lie. All
other digests are rare by construction and are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.llm.text import ascii_lower, whole_text
from embertide.session import materialize, prepare, read_table

# Digests above 1/1025 of all rows are certain to be found.
SUMMARY_SIZE = 1024


def merge_summaries(a: dict[str, int], b: dict[str, int], capacity: int) -> dict[str, int]:
    """Merge two Misra-Gries summaries into one of at most ``capacity`` counters.

    Every key above ``rows / (capacity + 1)`` survives any order of merges.
    """
    total = Counter(a)
    total.update(b)
    if len(total) <= capacity:
        return dict(total)
    cut = sorted(total.values(), reverse=True)[capacity]
    return {k: n - cut for k, n in total.items() if n > cut}


def frequent_values(df: DataFrame, column: str, capacity: int = SUMMARY_SIZE) -> list[str]:
    """Values that may occur in more than ``1 / (capacity + 1)`` of the rows."""

    def summarize(batches):
        summary: dict[str, int] = {}
        for pdf in batches:
            summary = merge_summaries(summary, pdf[column].value_counts().to_dict(), capacity)
        yield _frame(summary)

    def _frame(summary):
        import pandas as pd

        return pd.DataFrame({"value": list(summary), "n": list(summary.values())}).astype(
            {"value": "object", "n": "int64"}
        )

    parts = df.select(column).mapInPandas(summarize, "value string, n long").rdd
    merged = parts.treeAggregate(
        {},
        lambda acc, row: merge_summaries(acc, {row[0]: row[1]}, capacity),
        lambda a, b: merge_summaries(a, b, capacity),
        depth=3,
    )
    return sorted(merged)


def exact_duplicates(docs: DataFrame, capacity: int = SUMMARY_SIZE) -> DataFrame:
    """One row per input row with the document that represents its text.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the largest ``doc_id`` is kept. Rows repeated under
    one ``doc_id`` share its verdict; a null ``doc_id`` is kept only when no
    equal text has an id. Other columns are ignored. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    digests = materialize(
        docs.select("doc_id", F.sha2(ascii_lower(whole_text("text")), 256).alias("text_sha256")),
        spark,
        "text-digests",
    )
    groups = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    candidates = spark.createDataFrame(
        [(v,) for v in frequent_values(digests, "text_sha256", capacity)], "text_sha256 string"
    )
    winners = materialize(
        digests.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*groups),
        spark,
        "frequent-texts",
    )
    frequent = digests.join(F.broadcast(winners), "text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    rare = rest.join(rest.groupBy("text_sha256").agg(*groups), "text_sha256")
    return frequent.unionByName(rare).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return exact_duplicates(read_table(prepare(spark), tables_dir, "documents"))
