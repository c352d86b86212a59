"""Clustering of vectors around centroids, with Orchard's search for the nearest.

Every centroid has a list of all others, the closest first.  A vector walks the
list of the nearest centroid known so far and changes to a nearer one's list as
soon as it meets it.  Once the next centroid of a list lies more than twice as
far from the list's owner as the vector does, the triangle inequality rules out
all that follow.  Vectors and centroids are whole numbers, so distances are exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import map_batches, materialize

WIDTH = 64
CLUSTERS = 40
ROUNDS = 5
#: Units of a component; components are whole numbers of them.
STEPS = 256
#: Largest component, so that four times a squared distance fits a 64-bit integer at any usual width.
LIMIT = 1 << 26


class Orchard:
    """Centroids with their sorted neighbour lists."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.gaps = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
        self.lists = np.argsort(self.gaps, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid and squared distance of every point; the smaller number wins a tie."""
        best, place = np.zeros((2, len(points)), np.int64)
        distance = ((points - self.centroids[0]) ** 2).sum(1)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, 0] = True
        walking = np.arange(len(points))
        while len(walking):
            owner = best[walking]
            other = self.lists[owner, place[walking]]
            near = self.gaps[owner, other] <= 4 * distance[walking]  # squares: up to twice the distance, ties included
            walking, other = walking[near], other[near]
            place[walking] += 1
            new = ~visited[walking, other]
            rows, other = walking[new], other[new]
            visited[rows, other] = True
            found = ((points[rows] - self.centroids[other]) ** 2).sum(1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
            walking = walking[place[walking] < len(self.centroids)]
        return best, distance


def whole_points(vectors: DataFrame, id_col: str, vector_col: str, width: int) -> DataFrame:
    """Vectors of the given width without missing or infinite components, in whole steps."""
    value = F.col(vector_col).cast("array<double>")
    usable = (F.size(value) == width) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = lambda x: F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), F.floor(x * STEPS).cast("double"))).cast("int")
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), F.transform(value, step).alias("point"))


def _matrix(column, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _moved(points: DataFrame, orchard: Orchard, width: int) -> np.ndarray:
    """Centroids after one round: the floor of the mean of each one's vectors, or itself without any."""
    count = len(orchard.centroids)
    shared = points.sparkSession.sparkContext.broadcast(orchard)

    def add_up(batches):
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            found = _matrix(batch.column(0), width)
            nearest = shared.value.nearest(found)[0]
            order = np.argsort(nearest, kind="stable")
            here, first = np.unique(nearest[order], return_index=True)
            if len(here):
                sums[here] += np.add.reduceat(found[order], first)
                sizes += np.bincount(nearest, minlength=count)
        here = np.flatnonzero(sizes)
        yield {"cluster": here, "size": sizes[here], "sums": sums[here].tolist()}

    parts = map_batches(points.select("point"), add_up, {"cluster": "long", "size": "long", "sums": "array<long>"})
    after = orchard.centroids.copy()
    for cluster, size, *sums in parts.groupBy("cluster").agg(F.sum("size"), *[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).collect():
        after[cluster] = [total // size for total in sums]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return ``vec_id``, ``cluster``, ``distance`` and the cluster's figures for every usable vector.

    The first centroids are the vectors whose hashed ids come first for the
    ``seed``.  ``distance`` is squared and in whole steps; ``cluster_inertia``
    and ``inertia`` are its sums over the cluster and over all vectors, and
    ``centroid_sha256`` is the hash of the final centroid's components.

    Vectors that are null, of another width, or with a missing or infinite
    component are left out, and components beyond ``LIMIT`` steps count as
    ``LIMIT``.  Repeated rows count each; a null id is clustered but is a first
    centroid only if ids run short.  With fewer vectors than clusters each
    vector is a first centroid; an empty table gives an empty result.  Other
    columns are not read.
    """
    spark = vectors.sparkSession
    points = materialize(whole_points(vectors, id_col, vector_col, width), "cluster-points")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "vec_id", "point").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    orchard = Orchard(np.array([row.point for row in first], np.int64))
    for _ in range(rounds):
        orchard = Orchard(_moved(points, orchard, width))
    shared = spark.sparkContext.broadcast(orchard)

    def assign(batches):
        for batch in batches:
            nearest, distance = shared.value.nearest(_matrix(batch.column("point"), width))
            yield {"vec_id": batch.column("vec_id"), "cluster": nearest.astype(np.int32), "distance": distance}

    assigned = materialize(map_batches(points, assign, {"vec_id": "long", "cluster": "int", "distance": "long"}), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in orchard.centroids.tolist()]
    figures = spark.createDataFrame([(c, n, sum(inertia.values()), hashes[c]) for c, n in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
