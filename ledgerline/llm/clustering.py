"""Exact k-means over whole-number vectors, with a pivot table that spares distances.

The distance of every vector to a few fixed pivots is computed once and stored beside
it. In each round the centroids are measured against the same pivots: by the triangle
inequality, the largest difference between a vector's and a centroid's pivot distances
is a lower bound for their own distance. Only centroids whose bound does not exceed
the best distance found so far are measured exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import Workspace

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
PIVOTS = 8
LARGEST = 1 << 27    # of a component; squared distances then fit 64 bits
ROWS = 4096          # measured at once


class Clustering(NamedTuple):
    assigned: DataFrame      # vec_id, cluster, distance
    centroids: np.ndarray    # one row of whole numbers for each cluster
    inertia: dict[int, int]  # summed distance of each cluster


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """vec_id and x, the components times 256 rounded down, of the vectors that can be used.

    Vectors that are null, of another length, or hold a null or non-finite component are
    left out, as are those with components beyond half a million, whose squared
    distances could exceed 64 bits. Rows that repeat an id or have none all take part.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)) & ~F.isnan(x))
    return (vectors.where((F.size("embedding") == dimensions) & fits)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("x")))


def matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """Lists of equal length as rows."""
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to ``y``, in whole numbers."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller of equals, and its squared distance."""
    centroid_pivots = np.sqrt(np.stack([squared(centroids, p) for p in pivots], axis=1).astype(float))
    least = np.zeros((len(x), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, pivot, None] - centroid_pivots[:, pivot]), out=least)
    # Stay below the true distance whatever the square roots were rounded to.
    least = np.maximum(least * (1 - 1e-9) - 1e-3, 0) ** 2
    cluster = least.argmin(1)
    best = squared(x, centroids[cluster])
    for k in range(len(centroids)):
        rows = np.flatnonzero(least[:, k] <= best)
        found = squared(x[rows], centroids[k])
        closer = (found < best[rows]) | ((found == best[rows]) & (k < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = found[closer], k
    return cluster, best


def with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with their distances to the pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"])
            far = np.sqrt(np.stack([squared(x, p) for p in pivots], axis=1).astype(float)) if len(x) else np.empty((0, 1))
            yield batch.append_column("to_pivots", pa.array(list(far), pa.list_(pa.float64())))

    return vectors.mapInArrow(run, "vec_id long, x array<int>, to_pivots array<double>")


def centroid_sums(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact sum of the vectors nearest to each centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                x = matrix(part["x"])
                cluster, _ = nearest(x, matrix(part["to_pivots"], float), centroids, pivots)
                np.add.at(total, cluster, np.c_[np.ones(len(x), np.int64), x])
        rows, columns = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (rows, columns, total)], ["cluster", "place", "total"])

    sums = [[0] * (1 + centroids.shape[1]) for _ in centroids]
    # As many rows as the centroids have numbers.
    for row in (table.mapInArrow(run, "cluster long, place long, total long").groupBy("cluster", "place")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()):
        sums[row["cluster"]][row["place"]] = int(row["total"])
    return sums


def cluster(vectors: DataFrame, first: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> Clustering:
    """Clusters of the ``whole_vectors``, starting from those that come first by ``first``.

    In each round every vector goes to its nearest centroid, the one of smaller number
    if two are equally near, and each centroid moves to the mean of its vectors, rounded
    down; a centroid without vectors stays. Fewer vectors than ``clusters`` give as many
    clusters as there are vectors, and none give none.
    """
    space = Workspace(vectors.sparkSession, "clustering")
    start = vectors.orderBy(first.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in start], np.int64)
    if not start:
        return Clustering(vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids, {})
    pivots = centroids[:PIVOTS].copy()
    table = space.keep(with_pivots(vectors, pivots))
    for _ in range(rounds):
        for k, (count, *total) in enumerate(centroid_sums(table, centroids, pivots)):
            if count:
                centroids[k] = [s // count for s in total]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                found, far = nearest(matrix(part["x"]), matrix(part["to_pivots"], float), centroids, pivots)
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(found, pa.int32()), pa.array(far)], ["vec_id", "cluster", "distance"])

    assigned = space.keep(table.mapInArrow(run, "vec_id long, cluster int, distance long"))
    space.drop(table)
    inertia = {r["cluster"]: int(r["inertia"]) for r in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    return Clustering(assigned, centroids, inertia)


def digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
