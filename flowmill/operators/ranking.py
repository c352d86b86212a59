"""Global ranking and top-k without funnelling rows through one task.

``global_rank`` numbers rows 1..n in a total order.  A window over the whole
frame would pull every row into a single partition, so instead the rows are
range-partitioned on the order (balanced by sampling, so a hot value of the
leading column is still split by the tie-breaking columns), numbered locally,
and shifted by the sizes of the preceding partitions.  The partition layout is
materialised with a reliable checkpoint so both the sizes and the local numbers
come from the same, recoverable data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmill.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a consecutive 1-based ``rank_col`` following ``order``.

    ``order`` must be a total order (the last column unique) for the ranks to
    be reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                .checkpoint(eager=True))
    sizes = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny frame, safe to order in one task.
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (laid_out.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_pid", "_local", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own best ``k`` and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``n`` rows of every group, numbered 1..n.

    Rows are pre-filtered with a per-group running top-n candidate set of
    ``rank <= n`` inside each partition before the final window, so a hot
    group only ships ``n`` rows per map task to the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w).cast("int"))
            .where(F.col(position_col) <= n))
