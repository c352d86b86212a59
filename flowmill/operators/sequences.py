"""Ordered per-key scans that stay balanced when one key is huge.

A plain window ``partitionBy(key).orderBy(ts)`` sends every row of a key to
one task.  ``keyed_scan`` instead range-partitions the rows on ``(key,
order)``: the partition bounds come from a sample, so a key holding a large
share of the rows is cut into many contiguous chunks of similar size, while
small keys share chunks.  Every (key, chunk) is scanned with ordinary window
functions, and the chunks are stitched together from a small per-chunk
summary table:

* prefix sums and row numbers get the totals of the key's earlier chunks;
* ``lag`` values of a chunk's first row come from the previous chunk's last row.

The chunk layout is materialised with a reliable checkpoint, so the chunk
numbers, the summaries and the local scans all come from the same data even
when tasks are retried.  Only the first key of a chunk can have rows in earlier
chunks, so what is carried over is at most one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmill.session import checkpoint_root

UNBOUNDED = Window.unboundedPreceding


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column] | None = None,
               lags: dict[str, Column] | None = None, number_col: str | None = "_n",
               maxes: dict[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Add running values in the order ``keys, order`` (ascending, nulls first).

    For each ``name: expr`` of ``sums`` the inclusive running sum is added as
    ``name``; for each ``name: expr`` of ``lags`` the value of the previous row
    of the key as ``name`` (null on a key's first row); for each ``name: expr``
    of ``maxes`` the running maximum so far (nulls skipped; structs compare
    field by field); ``number_col`` is the 1-based position within the key.
    ``partitions`` is the number of chunks (default: the shuffle partitions).
    """
    sums = sums or {}
    lags = lags or {}
    maxes = maxes or {}
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df
    for name, expr in sums.items():
        base = base.withColumn(f"_v_{name}", expr)
    for name, expr in lags.items():
        base = base.withColumn(f"_g_{name}", expr)
    for name, expr in maxes.items():
        base = base.withColumn(f"_m_{name}", expr)
    base = (base.repartitionByRange(n, *[F.col(c) for c in [*keys, *order]])
            .withColumn("_bkt", F.spark_partition_id())
            .checkpoint(eager=True))

    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    running = w.rowsBetween(UNBOUNDED, Window.currentRow)
    local = base
    for name in sums:
        local = local.withColumn(f"_s_{name}", F.sum(f"_v_{name}").over(running))
    for name in maxes:
        local = local.withColumn(f"_x_{name}", F.max(f"_m_{name}").over(running))
    local = local.withColumn("_rn", F.row_number().over(w))
    for name in lags:
        local = local.withColumn(f"_l_{name}", F.lag(f"_g_{name}").over(w))

    agg = [F.count(F.lit(1)).alias("_bn")] + [F.sum(f"_v_{name}").alias(f"_bt_{name}") for name in sums]
    agg += [F.max(f"_m_{name}").alias(f"_bm_{name}") for name in maxes]
    if lags:
        agg.append(F.max_by(F.struct(*[F.col(f"_g_{n}").alias(n) for n in lags]),
                            F.struct(*order)).alias("_last"))
    summary = base.groupBy(*keys, "_bkt").agg(*agg)
    wb = Window.partitionBy(*keys).orderBy("_bkt")
    before = wb.rowsBetween(UNBOUNDED, -1)
    carry = [F.sum("_bn").over(before).alias("_n_off")]
    carry += [F.sum(f"_bt_{n}").over(before).alias(f"_off_{n}") for n in sums]
    carry += [F.max(f"_bm_{n}").over(before).alias(f"_mx_{n}") for n in maxes]
    if lags:
        carry.append(F.lag("_last").over(wb).alias("_prev"))
    summary = summary.select(*keys, "_bkt", *carry, F.lag("_bkt").over(wb).alias("_earlier")).where("_earlier is not null").drop("_earlier")

    # Null keys are a key of their own: match them null-safely.
    summary = summary.select(*[F.col(k).alias(f"_sk_{k}") for k in keys], F.col("_bkt").alias("_sbkt"),
                             *[c for c in summary.columns if c not in (*keys, "_bkt")])
    cond = F.col("_bkt") == F.col("_sbkt")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_sk_{k}"))
    out = local.join(F.broadcast(summary), cond, "left").drop(*[f"_sk_{k}" for k in keys], "_sbkt")
    for name in sums:
        here, earlier = F.col(f"_s_{name}"), F.col(f"_off_{name}")  # null until a first value was seen
        out = out.withColumn(name, F.coalesce(here + earlier, here, earlier))
    if number_col:
        out = out.withColumn(number_col, F.col("_rn") + F.coalesce("_n_off", F.lit(0)))
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col(f"_x_{name}"), F.col(f"_mx_{name}")))
    for name in lags:
        out = out.withColumn(name, F.when(F.col("_rn") == 1, F.col("_prev")[name])
                             .otherwise(F.col(f"_l_{name}")))
    drop = [c for c in out.columns
            if c.startswith(("_v_", "_g_", "_s_", "_l_", "_bt_", "_off_", "_m_", "_x_", "_bm_", "_mx_"))]
    return out.drop(*drop, "_bkt", "_rn", "_n_off", "_prev")
