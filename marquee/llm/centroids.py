"""Exact k-means over integer vectors, assigned by a tournament of bisectors.

The points nearer to centroid ``b`` than to ``a`` are those on one side of the
plane halfway between them: ``x . normal > threshold`` with ``normal = 2 (b - a)``
and ``threshold = |b|^2 - |a|^2``. Both are computed once for every pair of
centroids. A vector then meets the centroids in order of their number, and each
of the ``k - 1`` sign tests eliminates one of two; only the winner's distance is
computed. All arithmetic is on integers, so results don't depend on the order of
rows or on the machine, and a vector on a plane goes to the smaller number.

Tasks send one sum per cluster and component; the centroids themselves
(``k`` vectors) are all that the driver holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import materialize

#: Steps of the integer grid in one unit of a component.
SCALE = 64
#: Larger grid values are brought to this one, so that squared distances fit 64 bits.
GRID_LIMIT = 2**27


class Bisectors:
    """The planes between every two of ``k`` integer centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each vector; the smaller of equally near ones."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def on_grid(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of integers, ``floor(SCALE * x)`` for each component ``x``."""
    flat = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.clip(np.floor(flat * SCALE), -GRID_LIMIT, GRID_LIMIT).astype(np.int64).reshape(-1, dimensions)


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has exactly so many components, all of them finite numbers."""
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def first_centroids(vectors: DataFrame, k: int, seed: int, dimensions: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes; fewer if there are not so many.

    Rows with a null id come last; rows with one id are ordered by their components.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").toArrow()
    return on_grid(first["vector"].combine_chunks(), dimensions)


def _sums(vectors: DataFrame, bisectors: Bisectors) -> np.ndarray:
    """Component sums of each cluster, with the number of its vectors as last column."""
    k, dimensions = bisectors.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            points = on_grid(batch["vector"], dimensions)
            nearest = bisectors.nearest(points)
            for cluster in np.unique(nearest):
                members = points[nearest == cluster]
                totals[cluster] += np.append(members.sum(axis=0), len(members))
        cluster, position = np.indices(totals.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel()), pa.array(position.ravel()), pa.array(totals.ravel())],
                                         ["cluster", "position", "total"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, position int, total bigint")
    summed = parts.groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    out = np.zeros((k, dimensions + 1), object)
    for row in summed.collect():  # one row for each component of each centroid
        out[row["cluster"], row["position"]] = int(row["total"])
    return out


def fit_centroids(vectors: DataFrame, k: int, rounds: int, seed: int, dimensions: int) -> np.ndarray:
    """``k`` integer centroids of ``(id, vector)`` rows after ``rounds`` rounds.

    Each round replaces every centroid by the rounded-down mean of the vectors
    nearest to it; one without vectors stays.
    """
    centroids = first_centroids(vectors, k, seed, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        sums = _sums(vectors, Bisectors(centroids))
        filled = sums[:, -1] > 0
        centroids[filled] = (sums[filled, :-1] // sums[filled, -1:]).astype(np.int64)
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(id, cluster, distance)`` of every ``(id, vector)`` row; the distance is squared."""
    bisectors = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = on_grid(batch["vector"], centroids.shape[1])
            nearest = bisectors.nearest(points)
            distance = ((points - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(assign, f"id {id_type}, cluster int, distance bigint")


def embedding_clusters(spark: SparkSession, table_dir: str, k: int = 16, rounds: int = 3, seed: int = 1,
                       dimensions: int = 64) -> DataFrame:
    """Cluster the embeddings; every vector with its cluster, its distance and digests of the result.

    Vectors that are null, of another length or hold a component that is no
    finite number are left out; repeated rows each count. An empty table gives
    no rows.
    """
    table = spark.read.parquet(f"{table_dir}/embeddings.parquet")
    vectors = table.where(usable("embedding", dimensions)).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    centroids = fit_centroids(vectors, k, rounds, seed, dimensions)
    assigned = materialize(assign_clusters(vectors, centroids), "clusters")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for i, centroid in enumerate(centroids.tolist()) if i in inertia]
    of_cluster = spark.createDataFrame(
        summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(  # one row for each cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
