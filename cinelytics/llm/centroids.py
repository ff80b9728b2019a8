"""Cluster vectors around centroids, finding the nearest one by Orchard's search.

Every centroid has a list of the others, nearest first. A vector starts at some
centroid and walks down its list. As soon as it meets a closer centroid it goes
on with that one's list, skipping what it has already seen. By the triangle
inequality no centroid that is more than twice as far from the current one as
the vector itself can be closer, so the walk ends at the first such entry; an
entry at exactly twice the distance may still tie and is looked at.

Components are whole numbers, so distances, ties and means are exact and the
result does not depend on how the vectors are split between tasks. Tasks walk
with all vectors of a batch at once. Centroids and their lists are the only
things sent to tasks; what comes back of a round is one sum per task and
centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.tables import stored

# Components of larger size would make squared distances overflow 64 bits.
MOST_COMPONENT = 1 << 27
SLICE_ROWS = 8192


class Centroids:
    """Centroids with their neighbour lists. ``far[i, k]`` is the squared distance from i to its k-th neighbour."""

    def __init__(self, points: np.ndarray):
        self.points = points
        between = np.array([((points - p) ** 2).sum(1) for p in points]).reshape(len(points), len(points))
        self.lists = np.argsort(between, axis=1, kind="stable")
        self.far = np.take_along_axis(between, self.lists, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
        n, k = len(vectors), len(self.points)
        at = np.zeros(n, np.int64)
        distance = ((vectors - self.points[0]) ** 2).sum(1)
        seen = np.zeros((n, k), bool)
        seen[:, 0] = True
        place = np.zeros(n, np.int64)
        walking = np.arange(n)
        while len(walking):
            here, where = at[walking], place[walking]
            on = where < k
            # Strictly beyond twice the distance: four times its square.
            on[on] = self.far[here[on], where[on]] <= 4 * distance[walking[on]]
            walking, here, where = walking[on], here[on], where[on]
            other = self.lists[here, where]
            place[walking] += 1
            new = ~seen[walking, other]
            walker, other = walking[new], other[new]
            seen[walker, other] = True
            found = ((vectors[walker] - self.points[other]) ** 2).sum(1)
            closer = (found < distance[walker]) | ((found == distance[walker]) & (other < at[walker]))
            walker = walker[closer]
            at[walker], distance[walker], place[walker] = other[closer], found[closer], 0
        return at, distance


def whole_vectors(rows: DataFrame, vector: str, length: int, scale: int) -> DataFrame:
    """Rows with a vector of ``length`` finite components, which become floor(scale * x) in column ``point``."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < MOST_COMPONENT))
    return rows.where((F.size(vector) == length) & sound).withColumn("point", scaled.cast("array<int>"))


def points_of(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("point")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)


def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(i, SLICE_ROWS)


def moved(points: DataFrame, centroids: Centroids) -> np.ndarray:
    """Every centroid moved to the mean of its vectors, rounded down; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids.points)
        sums, sizes = np.zeros(centroids.points.shape, np.int64), np.zeros(k, np.int64)
        for batch in batches_of(batches):
            vectors = points_of(batch)
            cluster, _ = centroids.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            members = np.bincount(cluster, minlength=k)
            full = np.flatnonzero(members)
            sums[full] += np.add.reduceat(vectors[order], (np.cumsum(members) - members)[full])
            sizes += members
        full = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(sizes[full]), pa.array(sums[full].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "size", "sums"])

    sums = points.select("point").mapInArrow(add_up, "cluster long, size long, sums array<long>")
    means = (sums.select("cluster", "size", F.posexplode("sums").alias("i", "x")).groupBy("cluster", "i")
             .agg(F.sum("x").alias("x"), F.sum("size").alias("size")))
    new = centroids.points.copy()
    for r in means.collect():  # one row for each component of each centroid
        new[r["cluster"], r["i"]] = r["x"] // r["size"]
    return new


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, scale: int = 64,
                    seed: int = 1, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every usable vector.

    Components are taken as whole numbers floor(scale * x). The first centroids
    are the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each round
    assigns all vectors to their nearest centroid (the smaller number where two
    are equally near) and moves it to their mean, rounded down. ``distance`` is
    squared; the inertias are its sums over the cluster and over all vectors;
    ``centroid`` holds the final centroid's components.

    Vectors that are null or have another length are left out, as are those with
    a component that is null, not finite, or beyond 2^27 once scaled. Repeated
    rows count as often as they occur. With fewer vectors than clusters each
    starts a cluster of its own; without any the result is empty.
    """
    points = stored(whole_vectors(rows.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")), "vector", length, scale)
                    .select("id", "point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "point").limit(clusters).select("point").collect()
    centroids = Centroids(np.array([r["point"] for r in first], np.int64).reshape(-1, length))
    if first:
        for _ in range(rounds):
            centroids = Centroids(moved(points, centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            cluster, distance = centroids.nearest(points_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    id_type = points.schema["id"].dataType.simpleString()
    assigned = stored(points.mapInArrow(assign, f"id {id_type}, cluster int, distance long"))
    # One row a cluster, so it is sent to every task.
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = rows.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids.points[c].tolist()) for c in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
