"""Keyed scans stay exact when one key spans many chunks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from flowmill.operators.sequences import keyed_scan


def test_hot_key_split_across_chunks(spark):
    rng = np.random.default_rng(3)
    n = 3000
    key = np.where(np.arange(n) % 3 == 0, "hot", rng.choice(["a", "b", "c", "d", None], n))
    ts = rng.integers(0, 50, n)  # few distinct times: many ties broken by the id
    val = rng.integers(-5, 10, n).astype(float)
    val[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"k": key, "ts": ts, "id": np.arange(n), "v": val})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    got = keyed_scan(df, ["k"], ["ts", "id"], sums={"run": F.col("v")}, lags={"prev": F.col("id")},
                     maxes={"top": F.col("v")}, number_col="pos", partitions=11).toPandas()
    chunks = df.repartitionByRange(11, "k", "ts", "id").withColumn("p", F.spark_partition_id())
    hot_chunks = chunks.where(F.col("k") == "hot").select("p").distinct().count()
    assert hot_chunks > 2

    exp = pdf.sort_values(["ts", "id"]).copy()
    exp["kk"] = exp.k.fillna("\0")
    g = exp.groupby("kk", sort=False)
    exp["run"] = g.v.transform(lambda s: s.fillna(0).cumsum().where(s.notna().cumsum() > 0))
    exp["prev"] = g.id.shift(1)
    exp["top"] = g.v.cummax()
    exp["top"] = g.top.ffill()
    exp["pos"] = g.cumcount() + 1
    got = got.set_index("id").sort_index()
    exp = exp.set_index("id").sort_index()
    assert (got.pos.values == exp.pos.values).all()
    assert np.allclose(got.run.astype(float).values, exp.run.values, equal_nan=True)
    assert np.allclose(got.prev.astype(float).values, exp.prev.values, equal_nan=True)
    assert np.allclose(got.top.astype(float).values, exp.top.values, equal_nan=True)


def test_running_sum_carries_over_null_values(spark):
    rows = [(1, i, None if i < 5 or 20 <= i < 70 else 1) for i in range(100)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {r.t: r.s for r in keyed_scan(df, ["k"], ["t"], sums={"s": F.col("v")}, partitions=8).collect()}
    assert [got[i] for i in (0, 4, 5, 19, 20, 69, 70, 99)] == [None, None, 1, 15, 15, 15, 16, 45]
