"""Python-side operators checked on small frames built here."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmill.operators.udf import copy_files, enrich_async, list_files, pipe_external
from flowmill.session import scratch_path


def test_pipe_external_failure_fails_the_job(spark):
    df = spark.createDataFrame([("a", "x")], "key string, line string")
    with pytest.raises(Exception):
        pipe_external(df, "key", "line", ["false"]).collect()


def _tier(k):
    time.sleep(0.001)
    return None if k is None else f"t{k % 3}"


@pytest.mark.parametrize("ordered", [True, False])
def test_enrich_async_adds_every_row(spark, ordered):
    df = spark.range(0, 500).select(F.col("id").alias("k")).union(spark.createDataFrame([(None,)], "k long"))
    got = enrich_async(df.repartition(4), "k", _tier, T.StringType(), "tier", capacity=8, ordered=ordered)
    assert sorted(((r.k is None, r.k or 0, r.tier) for r in got.collect())) == \
        sorted(((k is None, k or 0, _tier(k)) for k in list(range(500)) + [None]))


def test_enrich_async_timeout_fails(spark):
    def slow(k):
        time.sleep(2)
        return "x"
    df = spark.range(0, 4).select(F.col("id").alias("k")).coalesce(1)
    with pytest.raises(Exception):
        enrich_async(df, "k", slow, T.StringType(), capacity=1, timeout_s=0.5).collect()


def test_copy_files_round_trip(spark):
    base = scratch_path(spark, "copy-test")
    src = f"{base}/src"
    df = spark.createDataFrame([("x", "1", "alpha"), ("x", "2", "beta"), ("y", "1", "gamma")],
                               "d string, f string, line string")
    df.write.partitionBy("d", "f").text(src)
    before = {(r.rel_path, r.bytes) for r in list_files(spark, src).collect()}
    copied = {(r.rel_path, r.bytes) for r in copy_files(spark, src, f"{base}/dst", parallelism=3).collect()}
    after = {(r.rel_path, r.bytes) for r in list_files(spark, f"{base}/dst").collect()}
    assert before == copied == after
    assert sum(b for _, b in after) == sum(len(r.line) + 1 for r in df.collect())


def test_enrich_async_limits_each_call(spark):
    def slow(k):
        time.sleep(0.05)
        return "x"
    df = spark.range(0, 60).select(F.col("id").alias("k")).coalesce(1)
    assert enrich_async(df, "k", slow, T.StringType(), capacity=2, timeout_s=1.0).count() == 60


def test_pipe_external_keeps_line_breaks(spark):
    rows = [("a", "two\nlines\r\\n"), ("b", "back\\slash")]
    got = pipe_external(spark.createDataFrame(rows, "key string, line string"), "key", "line", ["cat"]).collect()
    assert sorted(map(tuple, got)) == rows


def test_a_call_that_never_returns_fails_in_time(spark):
    def stuck(k):
        time.sleep(60)
    start = time.monotonic()
    with pytest.raises(Exception, match="exceeded"):
        enrich_async(spark.range(1).withColumnRenamed("id", "k").coalesce(1), "k", stuck, T.StringType(), timeout_s=0.5).collect()
    assert time.monotonic() - start < 30


def test_pipe_external_leaves_out_nulls(spark):
    rows = [("a", None), (None, "x"), ("b", "None")]
    got = pipe_external(spark.createDataFrame(rows, "key string, line string"), "key", "line", ["cat"]).collect()
    assert list(map(tuple, got)) == [("b", "None")]
