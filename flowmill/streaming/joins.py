"""Join of two growing logs within windows.

Every micro-batch stores its rows by day.  New rows of each side then meet the
stored and the new rows of the other, so a pair appears once, whichever side
comes first and however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmill.streaming.runner import run_available, stored_rows


def window_join_stream(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, out: str,
                       checkpoint: str, size: str = "1 day") -> None:
    """Pairs of rows with equal ``keys`` whose times fall in the same tumbling window, below ``{out}/pairs``.

    Rows with a null key or time join nothing.  The two sides must differ in
    all other column names.
    """
    spark = left.sparkSession

    def side(df: DataFrame, time: str, name: str) -> DataFrame:
        rest = F.struct(*[c for c in df.columns if c not in keys]).alias(name)
        return df.dropna(subset=[*keys, time]).select(F.window(time, size).start.alias("window_start"), *keys, rest)

    one, other = side(left, left_time, "one"), side(right, right_time, "other")
    rows = one.unionByName(other, allowMissingColumns=True)
    schema = T.StructType([*rows.schema, T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())])
    windows = ["window_start", *keys]

    def pair(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("day", F.to_date("window_start")).write.mode("overwrite").partitionBy("day")
         .parquet(f"{out}/rows/batch_id={batch_id}"))
        stored = stored_rows(spark, f"{out}/rows", schema)
        new = stored.where(F.col("batch_id") == batch_id)
        days = [r.day for r in new.select("day").distinct().collect()]  # days of one micro-batch
        known = stored.where((F.col("batch_id") <= batch_id) & F.col("day").isin(days))
        of = lambda df, name: df.where(F.col(name).isNotNull()).select(*windows, name, F.col("batch_id").alias(f"{name}_batch"))
        found = of(new, "one").join(of(known, "other"), windows).unionByName(
            of(known.where(F.col("batch_id") < batch_id), "one").join(of(new, "other"), windows))
        found.select("window_start", *keys, "one.*", "other.*").write.mode("overwrite").parquet(f"{out}/pairs/batch_id={batch_id}")

    run_available(rows.writeStream.foreachBatch(pair).option("checkpointLocation", checkpoint))
