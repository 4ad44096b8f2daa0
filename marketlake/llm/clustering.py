"""Centroid clustering on whole numbers, with most centroids ruled out by a simplex.

A few pivots, among the first centroids, span a simplex. The distances of a vector to
them fix the apex that it would add: its place in the span of the pivots and its height
above it. Apexes are made once and stored with the vectors. Between a vector and a
centroid, the distance lies between that of their apexes with heights on the same side
and that with heights on opposite sides. Only centroids whose lower bound is not above
the least upper bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.work import stored

#: Steps in which a component is counted, and the bound under which squared distances fit 64 bits.
SCALE, BOUND = 256, 1 << 19
#: Most pivots, and how flat a simplex may get against its longest edge.
PIVOTS, FLAT = 8, 1e-2
#: Room for rounding in squared bounds, as a share of the squared distances to the first pivot.
_SLACK = 1e-6


def _squares(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows to a point."""
    apart = rows.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


class Simplex:
    """Apex coordinates over pivots, from distances alone."""

    def __init__(self, points: np.ndarray):
        self.pivots, self._base = points[:1], np.zeros((0, 0))
        while len(self.pivots) < min(PIVOTS, len(points)):
            heights = self.apexes(points)[:, -1]
            farthest = int(heights.argmax())
            own = self.apexes(points[farthest : farthest + 1])[0]
            if heights[farthest] <= FLAT * np.sqrt((own**2).sum()):  # the others lie in the span, or nearly
                break
            size = len(own)
            base = np.zeros((size, size))
            base[:-1, :-1], base[-1] = self._base, own
            self._base, self.pivots = base, np.vstack([self.pivots, points[farthest]])

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """A row of coordinates in the span of the pivots, then the height, for each row."""
        squares = np.stack([_squares(rows, p) for p in self.pivots], axis=1).astype(np.float64)
        lengths = (self._base**2).sum(axis=1)
        within = np.linalg.solve(self._base, ((squares[:, :1] - squares[:, 1:] + lengths) / 2).T).T
        height = np.sqrt(np.maximum(0, squares[:, 0] - (within**2).sum(axis=1)))
        return np.column_stack([within, height])


def nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (the smaller of equals), and the squared distance."""
    reach = (apexes**2).sum(axis=1)[:, None] + (tops**2).sum(axis=1)
    within, heights = 2 * apexes[:, :-1] @ tops[:, :-1].T, 2 * np.outer(apexes[:, -1], tops[:, -1])
    slack = _SLACK * reach
    least_upper = (reach - within + heights + slack).min(axis=1)
    close = reach - within - heights - slack <= least_upper[:, None]
    best, distance = np.zeros(len(rows), np.int32), np.full(len(rows), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        asked = np.flatnonzero(close[:, number])
        exact = _squares(rows[asked], centroid)
        nearer = exact < distance[asked]
        best[asked[nearer]], distance[asked[nearer]] = number, exact[nearer]
    return best, distance


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def cluster(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64, k: int = 40, rounds: int = 5, seed: int = 2
) -> DataFrame:
    """Assign each vector to one of ``k`` centroids after ``rounds`` of moving them.

    Components count as ``floor(256 * x)``. The first centroids are the vectors whose ids
    have the smallest SHA-256 of ``seed:id``; fewer vectors make fewer centroids. A round
    assigns all vectors and moves each centroid to the floor of its vectors' mean; one
    without vectors stays. All distances are exact.

    Returns id_col, cluster, distance (squared), cluster_inertia and inertia (distance
    summed over the cluster and over all) and centroid (its components). Vectors of
    another length, with a null or a value that is not finite, or with one of 2^19 or
    more, are left out. Equal vectors count one by one; one without an id is assigned but
    is no first centroid while others are left. Other columns are not returned.
    """
    spark = vectors.sparkSession
    fits = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < BOUND))
    kept = vectors.where((F.size(vector_col) == dims) & fits)
    kept = kept.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(chance.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dims)
    kind = kept.schema["id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    simplex = Simplex(centroids)
    width = len(simplex.pivots)

    def with_apexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, dims)
            apexes = simplex.apexes(rows)
            packed = ([r.tobytes() for r in part] for part in (rows, apexes))
            yield pa.record_batch([batch.column(0), *(pa.array(p, pa.binary()) for p in packed)], names=["id", "vector", "apex"])

    cached = stored(kept.mapInArrow(with_apexes, f"id {kind}, vector binary, apex binary"), "apexes")

    def assign(batch: pa.RecordBatch, to: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _matrix(batch.column("vector"), np.int32, dims)
        return rows, *nearest(rows, _matrix(batch.column("apex"), np.float64, width), to, tops)

    for _ in range(rounds):
        to, tops = centroids.copy(), simplex.apexes(centroids)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # One row for each centroid and component, and one more with the number of vectors.
            total = np.zeros((len(to), dims + 1), np.int64)
            for batch in batches:
                rows, own, _ = assign(batch, to, tops)
                np.add.at(total, own, np.column_stack([rows, np.ones(len(rows), np.int64)]))
            number, at = np.indices(total.shape, np.int32)
            yield pa.record_batch([pa.array(x.ravel()) for x in (number, at, total)], names=["cluster", "at", "total"])

        parts = cached.select("vector", "apex").mapInArrow(sums, "cluster int, at int, total long")
        found = parts.groupBy("cluster", "at").agg(F.sum("total").alias("total")).toPandas()
        total = np.zeros((len(to), dims + 1), np.int64)
        total[found["cluster"], found["at"]] = found["total"]
        some = total[:, -1] > 0
        centroids[some] = total[some, :-1] // total[some, -1:]

    tops = simplex.apexes(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, own, distance = assign(batch, centroids, tops)
            yield pa.record_batch([batch.column(0), pa.array(own), pa.array(distance)], names=["id", "cluster", "distance"])

    result = stored(cached.mapInArrow(assigned, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).toPandas()
    of_cluster = spark.createDataFrame(
        pd.DataFrame(
            {
                "cluster": inertia["cluster"],
                "cluster_inertia": inertia["inertia"],
                "inertia": inertia["inertia"].sum(),
                "centroid": [centroids[c].tolist() for c in inertia["cluster"]],
            }
        ),
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    joined = result.join(F.broadcast(of_cluster), "cluster")  # at most k rows
    return joined.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
