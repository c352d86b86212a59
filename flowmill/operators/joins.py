"""Join operators: as-of (temporal) join, lookups and co-located joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.operators.sequences import keyed_scan


def asof_join(facts: DataFrame, versions: DataFrame, key: str, fact_ts: str,
              version_eff: Column, version_value: Column, value_name: str = "_version") -> DataFrame:
    """Attach to every fact the greatest ``version_value`` among versions of
    the same key whose ``version_eff <= fact_ts``.

    ``version_value`` is a struct whose leading fields define "greatest"
    (for example ``(valid_from, published_at, rate)``).  Facts and versions
    are unioned and scanned per key in time order with a running maximum;
    versions sort before facts at equal times.  The scan is split into
    row-balanced chunks (:func:`keyed_scan`), so a key holding a large share
    of the facts is spread over many tasks.  Facts with no visible version get a null value column.
    """
    fact_cols = facts.columns
    f = facts.select(F.col(key).alias("_k"), F.col(fact_ts).alias("_t"), F.lit(1).alias("_kind"),
                     F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"),
                     F.lit(None).cast(versions.select(version_value).schema[0].dataType).alias("_ver"))
    v = versions.select(F.col(key).alias("_k"), version_eff.alias("_t"), F.lit(0).alias("_kind"),
                        F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"),
                        version_value.alias("_ver"))
    scanned = keyed_scan(f.unionByName(v), ["_k"], ["_t", "_kind"],
                         maxes={value_name: F.col("_ver")}, number_col=None)
    return scanned.where(F.col("_kind") == 1).select("_fact.*", value_name)


def lookup(df: DataFrame, dim: DataFrame, on: str | list[str], default: dict | None = None) -> DataFrame:
    """Left join to a dimension, filling misses with ``default`` values.

    A null of a matched dimension row stays null.

    No broadcast is forced: adaptive execution broadcasts the dimension when
    its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a sort-merge join when it is not.
    """
    out = df.join(dim.withColumn("_matched", F.lit(True)), on, "left")
    for col, value in (default or {}).items():
        out = out.withColumn(col, F.when(F.col("_matched"), F.col(col)).otherwise(F.lit(value)))
    return out.drop("_matched")


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str | None = None) -> None:
    """Store ``df`` as a table bucketed and sorted by ``key``."""
    writer = df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def join_colocated(spark: SparkSession, left_table: str, right_table: str, key: str,
                   how: str = "inner") -> DataFrame:
    """Join two tables stored with the same bucketing on ``key``.

    Both scans report their bucket partitioning, so the sort-merge join reads
    matching buckets side by side with no exchange of rows.
    """
    return spark.table(left_table).join(spark.table(right_table), key, how)
