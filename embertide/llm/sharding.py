"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Documents with equal texts form a group that stays in one shard. Small groups
are gathered into parcels by hash, so the packing handles a bounded number of
items however many documents there are; a group too large for that is an item
of its own, and is split only when no shard has room for it. Items are placed,
largest first, where the dot product of their size vector with the shard's
remaining capacity is highest.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from embertide.llm.text import whole_text, word_count
from embertide.session import materialize, prepare, read_table

PARCELS = 4096
ROWS_PER_CELL = 1_000_000
SIZES = ["size", "tokens", "rows"]


def place_items(items: np.ndarray, shards: int, groups: np.ndarray | None = None) -> np.ndarray:
    """The shard of each item; ``items`` holds one size vector per row.

    Sizes are scaled so that a shard's capacity is 1 in every dimension. Among
    the shards an item fits into, the highest dot product wins; when it fits
    nowhere, it goes where it overfills least. Items with the same value in
    ``groups`` are placed as one, unless that fits nowhere.
    """
    scale = np.maximum(items.sum(axis=0), 1) / shards
    need = items / scale
    left = np.ones((shards, items.shape[1]))
    placed = np.zeros(len(items), dtype=np.int64)
    together: dict = {}
    for i in range(len(items)):
        together.setdefault(i if groups is None else groups[i], []).append(i)
    waiting = [(-need[m].sum(axis=0).max(), m[0], m) for m in together.values()]
    heapq.heapify(waiting)
    while waiting:
        _, _, members = heapq.heappop(waiting)
        size = need[members].sum(axis=0)
        after = (left - size).min(axis=1)
        fits = after >= 0
        if len(members) > 1 and not fits.any():
            for i in members:
                heapq.heappush(waiting, (-need[i].max(), i, [i]))
            continue
        best = np.where(fits, left @ size, -np.inf).argmax() if fits.any() else after.argmax()
        placed[members] = best
        left[best] -= size
    return placed


def pack_shards(
    docs: DataFrame, shards: int = 8, parcels: int = PARCELS, keep: list[str] | None = None
) -> DataFrame:
    """The rows with their size, text checksum, ``shard`` and ``slot``.

    Size is the UTF-8 length plus one; a null text counts as empty. Slots run
    from 0 without gaps in each shard; repeated rows take a slot each. ``keep``
    names the columns to return, all by default; those called like an added
    one give way to it. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = whole_text("text")
    keys = {
        "doc_id": F.col("doc_id"),
        "size": F.octet_length(text).cast("long") + 1,
        "text_key": F.xxhash64(text),
    }
    sizes = docs.select(*[c.alias(n) for n, c in keys.items()], word_count(text).alias("tokens"))
    sized = materialize(sizes, spark, "document-sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = sized.agg(*sums).first()

    # At most 64 groups per shard and dimension can pass this share.
    share = F.greatest(*[F.col(c) / max(total[c] or 0, 1) for c in SIZES]) * shards
    large = materialize(
        sized.groupBy("text_key").agg(*sums).withColumn("share", share).where(F.col("share") > 1 / 64)
        .select(
            "text_key",
            F.ceil(F.greatest(F.col("share") * 64, F.col("rows") / ROWS_PER_CELL)).alias("pieces"),
        ),
        spark,
        "large-groups",
    )
    parcels = max(parcels, math.ceil(total["rows"] / ROWS_PER_CELL))

    def with_cell(df: DataFrame) -> DataFrame:
        """The item a row is placed with, and its piece of a large group."""
        is_large = F.col("pieces").isNotNull()
        piece = F.pmod(F.xxhash64("doc_id", "size"), F.col("pieces"))
        return df.join(F.broadcast(large), "text_key", "left").withColumns(
            {
                "item": F.when(is_large, F.col("text_key")).otherwise(F.pmod("text_key", F.lit(parcels))),
                "piece": F.when(is_large, piece).otherwise(F.lit(-1)),
            }
        )

    summary = with_cell(sized).groupBy("item", "piece").agg(*sums).orderBy("item", "piece").toPandas()
    placement = spark.createDataFrame(_place_cells(summary, shards), "item long, piece long, shard int, first long")

    added = ["size", "text_crc32", "shard", "slot"]
    kept = [F.col(c) for c in keep or docs.columns if c not in added]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        *[c.alias(n) for n, c in keys.items()],
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    order = W.partitionBy("item", "piece").orderBy("doc_id", "text_crc32")
    return (
        with_cell(rows)
        .withColumn("nth", F.row_number().over(order))
        .join(F.broadcast(placement), ["item", "piece"])
        .withColumn("slot", F.col("first") + F.col("nth") - 1)
        .select("row.*", *added)
    )


def _place_cells(cells, shards: int):
    """Shard and first slot of every cell; pieces of a large group go together if they can."""
    groups = cells["item"].astype(str) + np.where(cells["piece"] < 0, "p", "")
    placed = place_items(cells[SIZES].to_numpy(dtype=float), shards, groups.to_numpy())
    cells["shard"] = placed.astype("int32")
    cells["first"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    return cells[["item", "piece", "shard", "first"]]


def run_pack_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards over the whole ``documents`` table, their sizes near equal.

    ``grown_shard`` stays null: another number of shards is packed afresh.
    """
    docs = read_table(prepare(spark), tables_dir, "documents")
    return pack_shards(docs, keep=["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
