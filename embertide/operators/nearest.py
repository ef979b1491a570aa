"""Exact nearest locations on a sphere, without comparing all pairs.

Locations become points on the unit sphere in space, where neither the poles nor
the date line are special. Space is cut into cubes, each into 512 smaller ones, and
so on. All searches start from the cube around the sphere. At each step they go on
to smaller occupied cubes and keep only those that may hold the nearest point: no
farther away than some point that is known to exist. Few cubes are left per search,
however the points are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embertide.session import materialize

EARTH_METRES = 6_371_000.0
SPLIT = 8
# The smallest cubes have edges of 76 cm on earth.
LEVELS = 8
# Steps between two writes, which keep a lost executor from repeating the whole search.
STEPS_PER_WRITE = 4
# What rounding may change in a distance, in units of the radius.
ROUNDING = 1e-14


def on_sphere(lon: Column, lat: Column) -> Column:
    """The location as a point ``x, y, z`` of the unit sphere."""
    lon, lat = F.radians(lon), F.radians(lat)
    return F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def _square_distance(a: Column, b: Column) -> Column:
    return sum((a[i] - b[i]) * (a[i] - b[i]) for i in "xyz")


def _cube(point: Column, level: int) -> Column:
    """The number of the cube that holds a point, one per axis."""
    edge, last = 2.0 / SPLIT**level, SPLIT**level - 1
    return F.struct(*[F.least(F.floor((point[i] + 1.0) / edge).cast("long"), F.lit(last)).alias(i) for i in "xyz"])


def _distance_to_cube(point: Column, cube: Column, level: int) -> Column:
    """Square of the smallest distance from a point to a cube, 0 inside."""
    edge = 2.0 / SPLIT**level
    low = lambda i: cube[i] * F.lit(edge) - 1.0
    gap = lambda i: F.greatest(low(i) - point[i], point[i] - (low(i) + edge), F.lit(0.0))
    return sum(gap(i) * gap(i) for i in "xyz")


def nearest_locations(searches: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct ``lon, lat`` of ``searches``, the nearest of ``places``.

    Gives ``lon, lat, near_lon, near_lat, distance_m``, the great-circle distance
    on a sphere as large as the earth. Of places equally near, the one with the
    smallest ``lon``, then ``lat``, counts. Rows without coordinates are left
    aside. Without places, there are no rows.
    """
    spark = searches.sparkSession
    known = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    located = lambda df: df.where(known).select("lon", "lat").distinct().withColumn("at", on_sphere(F.col("lon"), F.col("lat")))
    points = materialize(located(places), spark, "known-places")
    left = located(searches).select(F.struct("lon", "lat").alias("search"), "at", _cube(F.col("at"), 0).alias("cube"))
    for level in range(1, LEVELS + 1):
        cubes = points.groupBy(_cube(F.col("at"), level).alias("inner")).agg(
            F.min("at").alias("sample")
        )
        outer = F.struct(*[F.floor(F.col("inner")[i] / SPLIT).cast("long").alias(i) for i in "xyz"])
        split = left.join(cubes.withColumn("cube", outer), "cube").select(
            "search", "at", F.col("inner").alias("cube"),
            _distance_to_cube(F.col("at"), F.col("inner"), level).alias("least"),
            _square_distance(F.col("at"), F.col("sample")).alias("most"),
        )
        # A search has at most a few hundred cubes at any step.
        bounded = split.withColumn("bound", F.min("most").over(Window.partitionBy("search")))
        left = bounded.where(F.sqrt("least") <= F.sqrt("bound") + ROUNDING).select("search", "at", "cube")
        if level % STEPS_PER_WRITE == 0:
            left = materialize(left, spark, "nearest-cubes")
    inside = points.select("lon", "lat", F.col("at").alias("place"), _cube(F.col("at"), LEVELS).alias("cube"))
    best = F.min(F.struct(_square_distance(F.col("at"), F.col("place")).alias("square"), "lon", "lat")).alias("best")
    found = left.join(inside, "cube").groupBy("search").agg(best)
    metres = 2 * EARTH_METRES * F.asin(F.least(F.sqrt("best.square") / 2, F.lit(1.0)))
    return found.select(
        "search.lon", "search.lat", F.col("best.lon").alias("near_lon"), F.col("best.lat").alias("near_lat"),
        metres.alias("distance_m"),
    )
