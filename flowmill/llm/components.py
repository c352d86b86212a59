"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import materialize


def _hook(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest id around it.

    ``edges`` has ``a`` > ``b``.  The large form moves the greater neighbours
    of every node, the small form the smaller ones and the node itself.  The
    smallest neighbour comes from an aggregate and a join, so a node with many
    neighbours is never gathered into one row.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame, first: str, second: str, name: str = "components") -> DataFrame:
    """Return ``node`` and ``root`` (its component's smallest id) of linked nodes.

    Nodes without an edge to another node are absent.  Each round is written to
    the shared checkpoint folder; the rounds end when every node links to its
    root directly, after about the logarithm of the longest path.
    """
    now = materialize(edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                      .where("a > b").distinct(), name)
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        now = materialize(_hook(_hook(now, large=True), large=False), name)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
