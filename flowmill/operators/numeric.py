"""Numeric operators on vector columns: matrix projection, nearest center and Lloyd's k-means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(vec: Column, matrix: list[list[float]]) -> Column:
    """``matrix @ vec`` for every row: one dot product per matrix row.

    The matrix is a small parameter inlined as literals and the products run
    in JVM higher-order functions, so no row leaves the JVM.  A null vector
    or element gives a null result.
    """
    rows = [F.array(*[F.lit(float(x)) for x in r]) for r in matrix]
    dots = [F.aggregate(F.zip_with(vec, r, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
            for r in rows]
    width = len(matrix[0]) if matrix else 0
    ok = vec.isNotNull() & (F.size(vec) == F.lit(width)) & ~F.exists(vec, lambda x: x.isNull())
    return F.when(ok, F.array(*dots))


def squared_distances(point: Column, centers: list[list[float]]) -> Column:
    """Array of squared Euclidean distances from ``point`` to each center.

    Centers are a small, bounded list inlined as literals; the arithmetic runs
    in JVM higher-order functions.
    """
    lits = [F.array(*[F.lit(float(x)) for x in c]) for c in centers]
    return F.array(*[F.aggregate(F.zip_with(point, c, lambda a, b: (a - b) * (a - b)),
                                 F.lit(0.0), lambda acc, x: acc + x) for c in lits])


def nearest_center(point: Column, centers: list[list[float]], ids: list[int]) -> Column:
    """Id of the closest center; the first (lowest id) wins a tie."""
    d = squared_distances(point, centers)
    pos = F.array_position(d, F.array_min(d))
    return F.element_at(F.array(*[F.lit(i) for i in ids]), pos.cast("int"))


def kmeans(points: DataFrame, centers: list[list[float]], iterations: int = 10,
           id_col: str = "vec_id", vec_col: str = "vec") -> tuple[DataFrame, list[tuple[int, list[float]]]]:
    """Lloyd's k-means from fixed initial centers (ids 1..k in list order).

    Each round assigns points with JVM expressions and averages vectors per
    center with a partial (map-side) aggregate, then brings the k new centers
    (a bounded value) back to the driver.  A center without points disappears.
    Returns the final assignment ``(id, center_id)`` and the final centers.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    current = [(i + 1, list(map(float, c))) for i, c in enumerate(centers)]
    pts = points.select(id_col, vec_col)
    for _ in range(iterations):
        ids = [cid for cid, _ in current]
        assigned = pts.select(nearest_center(F.col(vec_col), [c for _, c in current], ids).alias("cid"),
                              array_to_vector(vec_col).alias("_vec"))
        means = (assigned.groupBy("cid").agg(Summarizer.mean(F.col("_vec")).alias("_m"))
                 .select("cid", vector_to_array("_m").alias("_m")).collect())
        current = sorted((r["cid"], list(r["_m"])) for r in means)
    ids = [cid for cid, _ in current]
    final = pts.select(id_col, nearest_center(F.col(vec_col), [c for _, c in current], ids)
                       .cast("int").alias("center_id"))
    return final, current
