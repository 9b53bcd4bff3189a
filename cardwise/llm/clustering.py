"""Clustering vectors around centroids (k-means), exact in integers.

Every vector remembers its nearest and its second-nearest centroid, with an upper
bound for the first distance and a lower bound for all others. Centroids that move
loosen the bounds; where they still part, nothing is computed. Otherwise the search
starts from the closer of the two remembered centroids and visits its neighbours
from near to far. A centroid can only be among the two nearest while its distance
from the start is at most the vector's distance from the start plus that from its
second-nearest, so this ball shrinks with every find. What lies inside is compared
in integers.

Each round reads and writes the vectors once, next to their bounds, and shuffles
only sums: one row per task and cluster. No cluster is ever gathered in one task.

Defined results: vectors that are null, of another length than ``dimension``, or
that hold null or non-finite components take no part; repeated rows count each;
with fewer vectors than ``clusters`` every vector starts one; an empty table gives
no rows; other columns are not read. Scaled components beyond 2^27 count as 2^27, so
that distances fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.tables import read_table, stored

LARGEST = 1 << 27
SLACK = 1 + 1e-9  # bounds are floating-point numbers; this keeps them on the safe side


def whole_vectors(vectors: DataFrame, dimension: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id, v``: usable vectors with every component x as the integer floor(scale * x)."""
    v = F.col(vector_col).cast("array<double>")
    usable = (F.size(v) == dimension) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(usable).select(F.col(id_col).alias("id"), whole.alias("v"))


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimension)


def squared_distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    apart = x - y
    return np.einsum("...i,...i->...", apart, apart)


class Centroids:
    """Centroids in integers, each with all of them sorted by distance from it."""

    def __init__(self, points: np.ndarray):
        self.points = points
        gaps = np.sqrt([squared_distance(points, p) for p in points])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        # A vector nearer than this to its centroid has no other one as near.
        self.safe = self.gaps[:, 1] / 2 / SLACK if len(points) > 1 else np.full(1, np.inf)

    def two_nearest(self, x: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of each vector and both squared distances.

        ``first`` and ``second`` are two different centroids to begin with. Of equally
        near centroids the one with the smaller number is nearest.
        """
        d1, d2 = squared_distance(x, self.points[first]), squared_distance(x, self.points[second])
        turned = (d2 < d1) | (d2 == d1) & (second < first)
        start, other = np.where(turned, second, first), np.where(turned, first, second)
        d1, d2 = np.where(turned, d2, d1), np.where(turned, d1, d2)
        first, second, reach = start.copy(), other.copy(), np.sqrt(d1)
        inside = np.arange(len(x))
        for step in range(len(self.points)):
            inside = inside[self.gaps[start[inside], step] <= (reach[inside] + np.sqrt(d2[inside])) * SLACK]
            if not len(inside):
                break
            met = self.order[start[inside], step]
            new = (met != start[inside]) & (met != other[inside])
            at, met = inside[new], met[new]
            d = squared_distance(x[at], self.points[met])
            nearest = (d < d1[at]) | (d == d1[at]) & (met < first[at])
            next_nearest = ~nearest & (d < d2[at])
            won, met_won = at[nearest], met[nearest]
            second[won], d2[won] = first[won], d1[won]
            first[won], d1[won] = met_won, d[nearest]
            second[at[next_nearest]], d2[at[next_nearest]] = met[next_nearest], d[next_nearest]
        return first, second, d1, d2


class Bounded:
    """Vectors of one batch with the centroids and bounds they remember."""

    def __init__(self, x: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.x, self.first, self.second, self.upper, self.lower = x, first, second, upper, lower

    def follow(self, now: Centroids, before: Centroids | None) -> None:
        """Assign to the centroids of ``now``; ``before`` are those that the bounds belong to."""
        if len(now.points) == 1:
            return
        if before is not None:
            moved = np.sqrt(squared_distance(now.points, before.points)) * SLACK
            farthest = np.argsort(moved)[-2:]
            others = np.full(len(moved), moved[farthest[1]])
            others[farthest[1]] = moved[farthest[0]]
            self.upper = (self.upper + moved[self.first]) * SLACK
            self.lower = (self.lower - others[self.first]) / SLACK
        unsure = np.flatnonzero(self.upper >= np.maximum(self.lower, now.safe[self.first]))
        if before is not None and len(unsure):
            self.upper[unsure] = np.sqrt(squared_distance(self.x[unsure], now.points[self.first[unsure]])) * SLACK
            unsure = unsure[self.upper[unsure] >= np.maximum(self.lower[unsure], now.safe[self.first[unsure]])]
        first, second, d1, d2 = now.two_nearest(self.x[unsure], self.first[unsure], self.second[unsure])
        self.first[unsure], self.second[unsure] = first, second
        self.upper[unsure], self.lower[unsure] = np.sqrt(d1) * SLACK, np.sqrt(d2) / SLACK


def _bounded(batch: pa.RecordBatch, dimension: int) -> Bounded:
    x, n = matrix(batch.column(1), dimension), batch.num_rows
    if batch.num_columns == 2:  # nothing remembered yet
        return Bounded(x, np.zeros(n, np.int64), np.ones(n, np.int64), np.full(n, np.inf), np.zeros(n))
    first, second, upper, lower = (batch.column(k).to_numpy() for k in range(2, 6))
    return Bounded(x, first.astype(np.int64), second.astype(np.int64), upper.copy(), lower.copy())


def _assigned(rows: DataFrame, now: Centroids, before: Centroids | None) -> DataFrame:
    """``rows`` with new bounds; each task adds a row per cluster with the ``count`` and component ``sums`` of its vectors."""
    k, dimension = now.points.shape
    schema = f"id {rows.schema['id'].dataType.simpleString()}, v array<int>, first int, second int, upper double, lower double, count long, sums array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimension), np.int64)
        ids = None
        for batch in batches:
            own, ids = _bounded(batch, dimension), batch.column(0)
            own.follow(now, before)
            order = np.argsort(own.first, kind="stable")
            there, starts = np.unique(own.first[order], return_index=True)
            if len(there):
                sums[there] += np.add.reduceat(own.x[order], starts, axis=0)
                counts += np.bincount(own.first, minlength=k)
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column(1), pa.array(own.first.astype(np.int32)), pa.array(own.second.astype(np.int32)), pa.array(own.upper), pa.array(own.lower),
                 pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.list_(pa.int64()))], names)
        used = np.flatnonzero(counts)
        if len(used):
            nothing = [pa.nulls(len(used), t) for t in (ids.type, pa.list_(pa.int32()), pa.int32(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([nothing[0], nothing[1], pa.array(used.astype(np.int32)), *nothing[2:], pa.array(counts[used]),
                                              pa.array(list(sums[used]), pa.list_(pa.int64()))], names)

    names = ["id", "v", "first", "second", "upper", "lower", "count", "sums"]
    return rows.mapInArrow(run, schema)


def _moved(assigned: DataFrame, now: Centroids) -> Centroids:
    """Centroids at the floor of the exact mean of their vectors; those without vectors stay."""
    parts = assigned.where("count is not null").select("first", "count", F.posexplode("sums").alias("at", "sum"))
    points = now.points.copy()
    exact = "decimal(38,0)"
    for row in parts.groupBy("first", "at").agg(F.sum(F.col("sum").cast(exact)).alias("sum"), F.sum(F.col("count").cast(exact)).alias("count")).collect():
        points[row.first, row.at] = int(row.sum) // int(row["count"])
    return Centroids(points)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimension: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``clusters`` centroids; returns ``id_col, cluster, distance`` and the centroids.

    The first centroids are the vectors whose ids have the smallest hashes. Each round
    assigns all vectors, then moves every centroid to the mean of its vectors; a last
    assignment follows. ``distance`` is squared. The centroids, ``clusters`` times
    ``dimension`` integers, are all that the driver holds.
    """
    rows = whole_vectors(vectors, dimension, scale, id_col, vector_col)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(hashed, "v").limit(clusters).collect()
    kind = rows.schema["id"].dataType.simpleString()
    out = f"{id_col} {kind}, cluster int, distance long"
    if not first:
        return vectors.sparkSession.createDataFrame([], out), np.empty((0, dimension), np.int64)
    now, before = Centroids(np.array([r.v for r in first], np.int64)), None
    for _ in range(rounds):
        assigned = stored(_assigned(rows, now, before), "assigned")
        now, before = _moved(assigned, now), now
        rows = assigned.where("count is null").drop("count", "sums")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _bounded(batch, dimension)
            own.follow(now, before)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.first.astype(np.int32)), pa.array(squared_distance(own.x, now.points[own.first]))],
                                             [id_col, "cluster", "distance"])

    return rows.mapInArrow(measured, out), now.points


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in 40 clusters, with the spread of each cluster and of all, and a digest of each centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = stored(assigned, "clusters")
    digests = spark.createDataFrame([(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())],
                                    "cluster int, centroid_sha256 string")
    spreads = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # Both have one row per cluster at most.
    of_cluster = spreads.join(F.broadcast(digests), "cluster").crossJoin(F.broadcast(spreads.agg(F.sum("cluster_inertia").alias("inertia"))))
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
