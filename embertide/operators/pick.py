"""Choose one row per key, and keep the k best groups.

``pick_one_per_key`` is an aggregation, not a window: Spark combines rows of a
key map-side before the shuffle, so a key holding a large share of the rows
never lands whole in one task. ``pick_one_per_rarely_repeated_key`` gives the same
rows and moves only those whose key may repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(c: Column) -> list[Column]:
    """Sort-key parts that order ``c`` ascending with nulls after values."""
    return [c.isNull(), c]


def desc_nulls_last_numeric(c: Column) -> list[Column]:
    """Sort-key parts that order a numeric ``c`` descending, nulls last."""
    return [c.isNull(), -c]


def pick_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per ``keys``, the row that is smallest by the ``order`` parts.

    ``order`` is a list of ascending sort-key parts (see ``asc_nulls_last``).
    Ties beyond ``order`` are broken by the remaining columns in order, so the
    result is deterministic.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    value_fields = []
    for i, name in enumerate(columns):
        value_fields += [F.col(name).isNull().alias(f"_n{i}"), F.col(name).alias(f"_v{i}")]
    best = F.min(F.struct(*order_fields, *value_fields)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(f"_best._v{i}").alias(name) for i, name in enumerate(columns)])


# Bits that tell which keys may repeat; 16 MB, however many keys there are.
KEY_BITS = 1 << 27


def pick_one_per_rarely_repeated_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The rows of ``pick_one_per_key``, for a wide table in which few keys repeat.

    Hashes of the keys are counted first, and those met twice are marked in a bitmap.
    Rows that it clears are alone with their key and stay where they are; only the
    others are shuffled. Keys that share a mark by chance do no harm, so many
    repeated keys cost time but never change the result. ``df`` is read three times.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    key = F.xxhash64(*keys)
    mark = F.pmod(key, F.lit(KEY_BITS))
    repeated = df.groupBy(key.alias("_key")).count().where("count > 1")
    marked = repeated.select(F.pmod("_key", F.lit(KEY_BITS)).alias("_mark"))
    bitmaps = marked.groupBy(F.bitmap_bucket_number("_mark").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_mark")).alias("_bits")
    )
    position = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    rows = df.withColumn("_bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(bitmaps), "_bucket", "left")
    alone = rows.where(~is_marked).select(*columns)
    return alone.unionByName(pick_one_per_key(rows.where(is_marked).select(*df.columns), keys, order, columns))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a bounded top-k."""
    return df.orderBy(*order).limit(k)
