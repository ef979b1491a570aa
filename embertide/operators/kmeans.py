"""k-means clustering run to a fixed point.

Spark's k-means|| gives the starting centres; Lloyd iterations then run as
plain DataFrame passes (assign each point to its nearest centre with a
generated expression, average per cluster) until the centres stop moving, so
every point ends in the cluster of its nearest centre and every centre is the
mean of its members. Only the k centres ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_center(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """0-based index of the nearest centre (squared Euclidean; ties: lowest)."""
    distances = [
        sum(((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)), F.lit(0.0))
        for c in centers
    ]
    arr = F.array(*distances)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def _means(points: DataFrame, features: Sequence[str], cluster: Column) -> dict[int, list[float]]:
    rows = points.groupBy(cluster.alias("_c")).agg(*[F.avg(f).alias(f) for f in features]).collect()
    return {r["_c"]: [r[f] for f in features] for r in rows}


def _initial_centers(points: DataFrame, features: Sequence[str], k: int, seed: int) -> list[list[float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=list(features), outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=0.0).fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    # With few distinct points there are fewer centres; the rest are found empty.
    return centers + [centers[0]] * (k - len(centers))


def _farthest_point(points: DataFrame, features: Sequence[str], centers) -> list[float]:
    cluster = nearest_center(features, centers)
    dist = sum(
        ((F.col(f) - F.element_at(F.array(*[F.lit(float(c[i])) for c in centers]), cluster + 1)) ** 2
         for i, f in enumerate(features)),
        F.lit(0.0),
    )
    row = points.select(*features, dist.alias("_d")).orderBy(F.desc("_d")).first()
    if not row or row["_d"] == 0:
        raise ValueError("there are fewer distinct points than clusters")
    return [row[f] for f in features]


def kmeans_fixed_point(
    points: DataFrame, features: Sequence[str], k: int, seed: int = 7, tol: float = 1e-12
) -> tuple[DataFrame, list[list[float]]]:
    """Cluster ``points`` (rows with non-null ``features``) into ``k`` groups.

    Returns the points with a ``cluster`` column (0 to k-1) and the centres.
    An empty cluster is reseeded with the point farthest from its centre.
    Passes go on until no point changes its cluster or no centre moves by more
    than rounding; each pass lowers the total distance, so that comes.
    """
    data = points.persist(StorageLevel.MEMORY_AND_DISK)
    centers = _initial_centers(data, features, k, seed)
    while True:
        means = _means(data, features, nearest_center(features, centers))
        if len(means) < k:
            missing = [i for i in range(k) if i not in means]
            updated = [means.get(i, centers[i]) for i in range(k)]
            updated[missing[0]] = _farthest_point(data, features, updated)
            centers = updated
            continue
        updated = [means[i] for i in range(k)]
        moved = max(abs(a - b) / (1.0 + abs(b)) for u, c in zip(updated, centers) for a, b in zip(u, c))
        nearest, renewed = nearest_center(features, centers), nearest_center(features, updated)
        centers = updated
        if moved <= tol or data.where(nearest != renewed).isEmpty():
            break
    return data.withColumn("cluster", nearest_center(features, centers)), centers
