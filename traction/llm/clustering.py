"""Exact k-means over integer vectors, with most centroids ruled out by simplex projection.

A few pivots span a simplex. The distances from a vector to the pivots, measured
once and stored, place the vector as the apex over that simplex: one coordinate
per pivot, the last one its height. For two such apexes the straight distance is
never above the true distance, and the distance with one of them mirrored below
the simplex never below it. So every round compares short apexes, drops the
centroids whose lower bound exceeds the smallest upper bound, and computes exact
integer distances to the few that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from traction.llm.vectors import lists, matrix, scaled, schema_with, squared_distances
from traction.operators.common import stored

MOST_PIVOTS = 8
# Pivots lower than this share of the first edge over the others would blur the projection.
LEAST_HEIGHT = 0.05
# Share of a squared distance by which rounding may move a bound.
ROUNDING = 1e-7


class Simplex:
    """Places points by their squared distances to the pivots."""

    def __init__(self, candidates: np.ndarray, most: int = MOST_PIVOTS):
        self.pivots = candidates[spread_rows(candidates, most)]
        to_first = squared_distances(self.pivots, self.pivots)
        gram = (to_first[1:, :1] + to_first[:1, 1:] - to_first[1:, 1:]) / 2
        self.edges = (to_first[0, 1:], np.linalg.inv(np.linalg.cholesky(gram)) if len(gram) else gram)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """A row per point: its place in the pivots' plane, then its height above it."""
        squared = squared_distances(points, self.pivots)
        lengths, solve = self.edges
        flat = (squared[:, :1] + lengths - squared[:, 1:]) / 2 @ solve.T
        height = np.sqrt(np.maximum(squared[:, 0] - (flat * flat).sum(axis=1), 0))
        return np.column_stack([flat, height])


def spread_rows(points: np.ndarray, most: int) -> list[int]:
    """Rows that span the widest simplex, each the highest above those before it."""
    chosen, rest = [0], (points - points[0]).astype(float)
    first = None
    while len(chosen) < most:
        heights = np.sqrt((rest * rest).sum(axis=1))
        top = int(heights.argmax())
        first = first or heights[top]
        if heights[top] <= LEAST_HEIGHT * first:
            break
        chosen.append(top)
        axis = rest[top] / heights[top]
        rest = rest - np.outer(rest @ axis, axis)
    return chosen


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, their: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid (ties: the smaller) and the exact squared distance, per point."""
    flat = squared_distances(apexes[:, :-1], their[:, :-1])
    low = flat + (apexes[:, -1:] - their[:, -1]) ** 2
    high = flat + (apexes[:, -1:] + their[:, -1]) ** 2
    slack = ROUNDING * ((apexes**2).sum(axis=1) + (their**2).sum(axis=1).max() + 1)
    row, column = (low <= (high.min(axis=1) + slack)[:, None]).nonzero()
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[row, column] = ((points[row] - centroids[column]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(points)), best]


def _assigned(batches, centroids: np.ndarray, simplex: Simplex) -> Iterator[tuple]:
    their = simplex.apexes(centroids)
    for batch in batches:
        if batch.num_rows:
            points = matrix(batch["point"])
            yield batch, points, *nearest(points, matrix(batch["apex"], float), centroids, their)


def _moved(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: floored means, and the old place where no vector is nearest."""
    k, size = centroids.shape

    def sums(batches):
        # One column more than components: it counts the vectors.
        totals = np.zeros((k, size + 1), np.int64)
        for _, points, best, _ in _assigned(batches, centroids, simplex):
            np.add.at(totals, best, np.column_stack([points, np.ones(len(points), np.int64)]))
        cluster, component = totals.nonzero()
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "component": component, "total": totals[cluster, component]})

    partial = placed.mapInArrow(sums, "cluster long, component long, total long")
    totals = np.zeros((k, size + 1), np.int64)
    for row in partial.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():  # k * (size + 1) rows at most
        totals[row.cluster, row.component] = row.total
    count = totals[:, -1:]
    return np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)


def cluster(vectors: DataFrame, size: int = 64, scale: int = 64, k: int = 16, rounds: int = 3) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``) and report each one's place.

    Rows take part if their vector has exactly ``size`` components, all finite;
    component x counts as the integer floor(``scale`` * x). The first centroids are
    the ``k`` vectors whose ids hash lowest, fewer if the table is smaller. After
    ``rounds`` rounds every vector is assigned once more. Returned are ``vec_id``,
    ``cluster``, the squared ``distance`` to its centroid, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256``. Rows with the same id are clustered each for itself; rows
    without one are too, but start no cluster while others can. An empty table
    gives no rows. Besides the vectors' own partitions, only ``k`` centroids travel.
    """
    spark = vectors.sparkSession
    points = vectors.where(F.size("embedding") == size).select("vec_id", scaled(F.col("embedding"), scale).alias("point"))
    points = points.where("point IS NOT NULL")
    rank = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = points.orderBy(rank.asc_nulls_last(), "point").limit(k).collect()
    if not starts:
        return spark.createDataFrame([], RESULT.replace("vec_id long", f"vec_id {points.schema['vec_id'].dataType.simpleString()}"))
    centroids = np.array([row.point for row in starts], np.int64)
    simplex = Simplex(centroids)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                apexes = lists(simplex.apexes(matrix(batch["point"])), pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.columns, apexes], [*batch.schema.names, "apex"])

    placed = stored(points.mapInArrow(place, schema_with(points, "apex", ArrayType(DoubleType()))), "apexes")
    for _ in range(rounds):
        centroids = _moved(placed, centroids, simplex)

    def assign(batches):
        for batch, _, best, distance in _assigned(batches, centroids, simplex):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = placed.mapInArrow(assign, placed.select("vec_id").schema.add("cluster", "integer").add("distance", "long"))
    assigned = stored(assigned, "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # k rows at most
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
