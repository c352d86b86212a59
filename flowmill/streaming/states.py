"""Where every address of the state-machine topic stands, kept up to date by a stream.

A stretch of an address's events is summed up by what it does from each possible
state: the state it ends in, and how many ends and invalid events it meets.  Such
summaries add up, so an address with many events is cut over tasks, and the
stored standing of an address is a summary like any other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.functions import sql
from flowmill.plans.messages import STATES, TRANSITIONS
from flowmill.streaming.runner import path_exists, run_available

SUMMARY = "address int, part int, ends array<int>, completed array<long>, alerts array<long>, events long, last_ts timestamp"


def _summaries():
    moves = {(at, symbol): (0, 1) if after == "Terminal" else (STATES.index(after), 0)
             for at, state in enumerate(STATES) for symbol, after in TRANSITIONS[state].items()}
    starts, columns = range(len(STATES)), [field.split()[0] for field in SUMMARY.split(", ")]

    def run(batches):
        held = None
        for pdf in batches:
            out = []
            for part, address, symbol, ts in zip(pdf["part"], pdf["address"], pdf["symbol"], pdf["event_ts"]):
                if held is None or held[0] != address:
                    out += [held] if held else []
                    held = [address, part, [*starts], [0] * len(starts), [0] * len(starts), 0, ts]
                _, _, ends, completed, alerts, _, _ = held
                for start in starts:
                    if move := moves.get((ends[start], symbol)):
                        ends[start] = move[0]
                        completed[start] += move[1]
                    else:
                        alerts[start] += 1
                held[5:] = held[5] + 1, ts
            yield pd.DataFrame(out, columns=columns)
        if held:
            yield pd.DataFrame([held], columns=columns)

    return run


def advance(events: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``address, state, completed, alerts, events, last_ts`` after ``events``; ``before`` is an earlier result."""
    order = ["address", "event_ts", "kpartition", "msg_offset"]
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (events.repartitionByRange(parts, *order).sortWithinPartitions(*order)
             .select(F.spark_partition_id().alias("part"), "address", "symbol", "event_ts").mapInPandas(_summaries(), SUMMARY))
    if before is not None:
        same = lambda c: F.array_repeat(F.col(c), len(STATES)).alias(c)
        found = found.unionByName(before.join(found.select("address").distinct(), "address", "left_semi").select(
            "address", F.lit(-1).alias("part"), F.array_repeat("state", len(STATES)).alias("ends"), same("completed"), same("alerts"),
            "events", "last_ts"))
    whole = F.aggregate(
        F.sort_array(F.collect_list(F.struct("part", "ends", "completed", "alerts"))),
        F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("completed"), F.lit(0).cast("long").alias("alerts")),
        lambda s, x: F.struct(F.get(x["ends"], s["state"]).alias("state"),
                              (s["completed"] + F.get(x["completed"], s["state"])).alias("completed"),
                              (s["alerts"] + F.get(x["alerts"], s["state"])).alias("alerts")))
    return found.groupBy("address").agg(whole.alias("s"), F.sum("events").alias("events"), F.max("last_ts").alias("last_ts")).select(
        "address", "s.*", "events", "last_ts")


def _stored(spark: SparkSession, out: str, before_batch: int | None = None) -> DataFrame | None:
    """The last standing of every address, as of a micro-batch if one is given."""
    if not path_exists(spark, out):
        return None
    rows = spark.read.schema("address int, state int, completed long, alerts long, events long, last_ts timestamp, batch_id long").parquet(out)
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    return rows.groupBy("address").agg(F.max_by(F.struct("state", "completed", "alerts", "events", "last_ts"), "batch_id").alias("s")).select(
        "address", "s.*")


def address_state_stream(events: DataFrame, out: str, checkpoint: str) -> None:
    """Store the standing of the addresses that each micro-batch touches; a repeated micro-batch replaces its own folder."""
    spark = events.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        advance(batch, _stored(spark, out, batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_available(events.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))


def address_states(spark: SparkSession, out: str) -> DataFrame:
    """The stored standings, addresses and states as text."""
    sql.register(spark)
    rows = _stored(spark, out)
    if rows is None:
        rows = spark.createDataFrame([], "address int, state int, completed long, alerts long, events long, last_ts timestamp")
    return rows.select(F.expr("dotted_quad(address)").alias("address"), F.get(F.array(*map(F.lit, STATES)), F.col("state")).alias("state"),
                       F.col("last_ts").alias("last_event_ts"), "events", "completed", "alerts")
