"""Record-shaping functions against plain Python."""

from __future__ import annotations

import os
import ipaddress

import pytest
from pyspark.sql import functions as F

from flowmill.functions.records import feature_arrays, format_ipv4, merge_structs
from flowmill.session import scratch_path
from tests.conftest import data_root


def test_format_ipv4(spark):
    values = [0, 1, 3232235777, 4294967295, -1, -1062731519, 2130706433, None]
    df = spark.createDataFrame([(v,) for v in values], "ip long")
    got = [r.t for r in df.select(format_ipv4(F.col("ip")).alias("t")).collect()]
    want = [None if v is None else str(ipaddress.IPv4Address(v & 0xFFFFFFFF)) for v in values]
    assert got == want


def test_merge_structs(spark):
    df = spark.createDataFrame([((1, "a"), (2.5, None)), (None, (1.0, "z"))],
                               "a struct<x:int,y:string>, b struct<u:double,v:string>")
    got = df.select(merge_structs(df, "a", "b").alias("m"))
    assert [f.name for f in got.schema["m"].dataType.fields] == ["f0", "f1", "f2", "f3"]
    assert [tuple(r.m) for r in got.collect()] == [(1, "a", 2.5, None), (None, None, 1.0, "z")]
    with pytest.raises(TypeError):
        merge_structs(df.withColumn("n", F.lit(1)), "a", "n")


def test_feature_arrays_round_trip(spark):
    emb = spark.read.parquet(os.path.join(data_root(), "odd", "embeddings.parquet")).where(
        F.col("embedding").isNotNull() & F.col("label").isNotNull())
    ints = emb.select("label", F.transform("embedding", lambda x: F.round(x * 1000).cast("int")).alias("v"))
    width = ints.select(F.max(F.size("v"))).first()[0]
    path = scratch_path(spark, "features")
    ints.select("label", *[F.col("v")[i].alias(f"x{i}") for i in range(width)]) \
        .repartition(3).write.option("header", "true").csv(path)
    got = sorted((r.label, tuple(r.features)) for r in feature_arrays(spark, path).collect())
    want = sorted((r.label, tuple(r.v)) for r in ints.collect())
    assert got == want


def test_daily_bars_merge_partial_results(spark, sf_small):
    """No aggregate needs all rates of a currency's day in one Python array."""
    from flowmill.plans.accounts import currency_daily_bars

    plan = currency_daily_bars(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan and "latest_value" not in plan
