"""Mixing sources to target weights by pivotal dependent rounding.

Each document of a source should be taken ``target / source size`` times, a
fraction. Rounding documents independently would let a source drift from its
target, so fractions are paired: mass moves at random between two documents
until one of them is whole. Documents meet others of like length, which keeps
the number of words steady as well as the number of copies. Every group leaves
at most one fraction over, and these meet again in the next level of a tree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from embertide.llm.text import word_count
from embertide.session import materialize, prepare, read_table

WEIGHTS = (3, 1, 2)
FAN_IN = 64


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, limit: float = 2.0
) -> DataFrame:
    """Adds ``target`` to a table of ``source, source_size``, one row per source.

    Sources in order of their names, null last, weigh ``weights`` in turn and
    divide ``share`` times all words. No target exceeds ``limit`` times its
    source; the excess goes to the others by weight. With sources ordered by
    limit per unit of weight, that common level is the largest quotient of
    what is left to give and the weight left to share it.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    nth = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    by_room = W.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    full_before = F.coalesce(F.sum("_room").over(by_room.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_room.rowsBetween(0, W.unboundedFollowing))
    return (
        sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth))
        .withColumn("_room", F.col("source_size") * F.lit(limit))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("_level", (F.col("_total") - full_before) / weight_left)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_room"), F.col("_level") * F.col("_weight")))
        .drop("_weight", "_room", "_total", "_level")
    )


def _draw(seed: int, *keys: Column) -> Column:
    """A repeatable random number in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(state: Column, unit: Column, seed: int) -> Column:
    """Pair the open fraction with the next one; one of them becomes 0 or 1.

    The expected value of each fraction stays as it was.
    """
    opened = state["open"]
    a, b = opened["part"], unit["part"]
    both = a + b
    draw = _draw(seed, opened["key"], unit["key"])
    stays = F.when(both < 1, draw * both < a).otherwise(draw * (2 - both) >= 1 - b)
    pick = lambda chosen, part: F.struct(
        *[F.when(chosen, opened[f]).otherwise(unit[f]).alias(f) for f in ("size", "key")],
        part.alias("part"),
        F.when(chosen, opened["doc"]).otherwise(unit["doc"]).alias("doc"),
    )
    whole = F.when(both < 1, 0.0).otherwise(1.0)
    return F.struct(
        pick(stays, both - whole).alias("open"),
        F.concat(state["done"], F.array(pick(~stays, whole))).alias("done"),
    )


def _round_groups(units: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Round the units of each group until one fraction is left open in it."""
    listed = units.groupBy(*keys).agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
    first = F.struct(F.col("units")[0].alias("open"), F.slice("units", 1, 0).alias("done"))
    rest = F.slice("units", 2, F.size("units"))
    return listed.select(*keys, F.aggregate(rest, first, lambda s, u: _meet(s, u, seed)).alias("state")).select(
        *keys, "state.open", "state.done"
    )


def mix_sources(docs: DataFrame, seed: int = 20, **targets) -> DataFrame:
    """How often the mix takes each row, and the words that makes.

    Size is the number of words; null texts have none. Rows repeated with the
    same ``doc_id``, source and size are taken equally often. Sources of size 0
    have nothing to take. Other columns are ignored; an empty table gives an
    empty result. ``targets`` go to ``source_targets``.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.groupBy("doc_id", "source", F.coalesce(word_count(F.col("text")), F.lit(0)).alias("size"))
        .agg(F.count(F.lit(1)).alias("rows")),
        spark,
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    goals = source_targets(sources, **targets).withColumn(
        "times", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size"), 12)).otherwise(0.0)
    )

    # Groups of like length: about an eighth of a doubling, split by hash.
    length = F.floor(F.log2(F.col("size") + 1) * 8)
    keyed = sized.withColumns({"length": length, "key": F.xxhash64("doc_id", "source", "size")})
    counts = keyed.groupBy("source", "length").agg(F.ceil(F.count(F.lit(1)) / FAN_IN).alias("cells"))
    most = counts.agg(F.max("cells")).first()[0] or 1
    units = (
        keyed.alias("k")
        .join(counts.alias("c"), F.expr("k.source <=> c.source AND k.length = c.length"))
        .join(goals.alias("g"), F.expr("k.source <=> g.source"))
        .select(
            "k.source", "k.length", F.pmod("key", "cells").alias("cell"),
            F.struct(
                "k.size", "key", (F.col("times") - F.floor("times")).alias("part"),
                F.struct("doc_id", "rows", "source_size", "target", F.floor("times").alias("base")).alias("doc"),
            ).alias("unit"),
        )
    )
    rounded = []
    for level in range(1 + math.ceil(math.log(most, FAN_IN) + 1e-9)):
        groups = materialize(_round_groups(units, ["source", "length", "cell"], seed + level), spark, "mix-level")
        rounded.append(groups.select("source", F.explode("done").alias("unit")))
        units = groups.select("source", "length", F.floor(F.col("cell") / FAN_IN).alias("cell"), F.col("open").alias("unit"))
    last = _round_groups(units.drop("length", "cell"), ["source"], seed - 1)
    rounded.append(last.select("source", F.explode(F.concat("done", F.array("open"))).alias("unit")))

    whole = rounded[0]
    for more in rounded[1:]:
        whole = whole.unionByName(more)
    unit, doc = F.col("unit"), F.col("unit.doc")
    extra = (_draw(seed, unit["key"]) < unit["part"]).cast("long")
    return whole.select(
        doc["doc_id"].alias("doc_id"),
        "source",
        unit["size"].alias("size"),
        doc["source_size"].alias("source_size"),
        doc["target"].alias("target"),
        (doc["base"] + extra).alias("copies"),
        F.explode(F.sequence(F.lit(1), doc["rows"])).alias("row"),
    ).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies", "source", "row",
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each row as often as it is taken."""
    mix = (
        mix_sources(docs, **options).where("row = 1 AND copies > 0")
        .select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    )
    d, m = docs.alias("d"), mix.alias("m")
    return d.join(
        m,
        F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
        & F.col("d.source").eqNullSafe(F.col("m.source"))
        & (F.coalesce(word_count(F.col("d.text")), F.lit(0)) == F.col("m.size")),
    ).select("d.*")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mix_sources(read_table(prepare(spark), tables_dir, "documents")).drop("row")
