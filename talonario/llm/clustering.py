"""Clusters of vectors around moving centroids, exact and without comparing every pair.

Each vector keeps an upper bound on the distance to its own centroid and a lower bound on the distance to
every other one. After the centroids have moved, the vectors of a cluster lie in a known sphere. Seen from
an old centroid, the angle between that sphere and the way the centroid went tells how much nearer it can
have come to any vector in there, which is less than the whole way. Only vectors whose bounds then overlap
are compared with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.llm.tables import read, stored

SLACK = 1e-9  # share by which bounds are widened against rounding
_BOUNDED = "vec_id long, cluster int, vector array<long>, upper double, lower double"
_COUNTED = "vec_id long, cluster int, distance long"


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``vector`` with component x as ``floor(256 * x)``.

    Left out are null ids, vectors of another size, and vectors with a null or non-finite component.
    """
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        f"vec_id is not null and size(v) = {size} and forall(v, x -> x is not null and not isnan(x) "
        "and abs(x) < double('infinity'))") \
        .select("vec_id", F.expr("transform(v, x -> floor(256 * x))").alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid.

    Below 2^22 all sums are whole numbers that a double holds exactly; above, Python integers are used.
    """
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = float if largest < 1 << 22 else object
    x, c = vectors.astype(kind), centroids.astype(kind)
    return (x * x).sum(1)[:, None] + (c * c).sum(1) - 2 * (x @ c.T)


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to one of its vectors.

    The vectors of cluster i lie within ``radius[i]`` of ``old[i]``. For a vector x, a centroid going from
    a to b comes nearer by at most ``|b - a|`` times the cosine of the angle between b - a and x - a. Over
    the sphere that angle is at least the one to its centre less the half-angle under which a sees the
    sphere, or 0 if a lies inside.
    """
    move = new - old
    way = np.sqrt((move ** 2).sum(1))
    to_centre = old[:, None] - old  # from centroid j to the centre of sphere i
    apart = np.sqrt((to_centre ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.clip((to_centre * move).sum(2) / (apart * way), -1, 1)
        half = np.arcsin(np.clip(radius[:, None] / apart, 0, 1))
    angle = np.maximum(np.arccos(cosine) - half, 0)
    nearer = np.where((way > 0) & (radius[:, None] < apart), way * np.cos(angle), way)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(1)


def _assign(centroids: np.ndarray, drift: np.ndarray, nearer: np.ndarray, counted: bool = False):
    """Give every vector its nearest centroid, the smaller number if two are equally near.

    ``drift`` is how far each centroid moved since the stored bounds, ``nearer`` how much nearer others can
    have come. With ``counted`` the exact squared distances are returned in place of the bounds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            cluster = batch["cluster"].to_numpy().copy()
            upper = batch["upper"].to_numpy() + drift[cluster]
            lower = batch["lower"].to_numpy() - nearer[cluster]
            unclear = np.flatnonzero(~(upper * (1 + SLACK) + SLACK < lower * (1 - SLACK)))
            if len(unclear):
                squares = squared_distances(x[unclear], centroids)
                own = squares.argmin(1)
                cluster[unclear] = own
                roots = np.sqrt(squares.astype(float))
                at = np.arange(len(unclear))
                upper[unclear] = roots[at, own]
                roots[at, own] = np.inf
                lower[unclear] = roots.min(1)
            columns = {"vec_id": batch["vec_id"], "cluster": pa.array(cluster, pa.int32())}
            if counted:
                gap = x - centroids[cluster]
                if np.abs(gap).max(initial=0) >= 1 << 28:
                    gap = gap.astype(object)
                columns["distance"] = pa.array((gap * gap).sum(1), pa.int64())
            else:
                columns |= {"vector": batch["vector"], "upper": pa.array(upper), "lower": pa.array(lower)}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64,
             seed: int = 2) -> DataFrame:
    """Cluster vectors by squared distance: ``vec_id, cluster, distance`` and three more columns.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as ``floor(256 * x)``. Vectors of another
    size than ``size``, null ids, and null or non-finite components take no part; other columns are
    ignored. Repeated rows each count. The first centroids are the ``k`` vectors with the smallest
    SHA-256 of ``seed:vec_id``, or all vectors if there are fewer. In each round every vector goes to its
    nearest centroid, the smaller number if equally near, and each centroid that has vectors moves to the
    floor of their mean. A last assignment gives the result.

    ``cluster_inertia`` and ``inertia`` add up ``distance`` over the cluster and over all vectors;
    ``centroid_sha256`` is the digest of the cluster's centroid as decimal numbers joined by commas. An
    empty table has no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    state = stored(whole_vectors(vectors, size).select(
        "vec_id", "vector", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"),
        F.lit(0.0).alias("lower")), "cluster-start")
    first = state.orderBy(digest, "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    drift = nearer = np.zeros(max(len(centroids), 1))
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assign(centroids, drift, nearer), _BOUNDED), "cluster-round")
        sums = [F.sum(F.col("vector")[i]).alias(str(i)) for i in range(size)]
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for row in state.groupBy("cluster").agg(F.count("*"), F.max("upper"), *sums).collect():
            cluster, n, radius[row[0]], *total = row
            moved[cluster] = [s // n for s in total]
        old, new = centroids.astype(float), moved.astype(float)
        drift = np.sqrt(((new - old) ** 2).sum(1))
        nearer = approach(old, new, radius * (1 + SLACK)) if len(centroids) else nearer
        centroids = moved
    found = stored(state.mapInArrow(_assign(centroids, drift, nearer, counted=True), _COUNTED),
                   "cluster-result")
    spark = vectors.sparkSession
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(row.cluster_inertia for row in inertia)
    names = spark.createDataFrame(
        [(row.cluster, row.cluster_inertia, total, ",".join(map(str, centroids[row.cluster])))
         for row in inertia], "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(names), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"))


def run_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the vectors in ``folder``."""
    return clusters(read(spark, folder, "embeddings"))
