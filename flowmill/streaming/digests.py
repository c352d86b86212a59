"""Digests of a team's new scores, sent after so many events or so long a wait.

Each micro-batch takes a team's events in the order of their arrival, after the
digest that the last one left open.  A team's events pass through one task as a
stream of batches, of which only the open digest is remembered.
"""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.plans.game import parse_game_log
from flowmill.streaming.runner import run_available, stored_rows

_ORDER = ["received_at", "event_ts", "user", "score"]
DIGESTS = "team string, digest_no long, opened_at timestamp, sent_at timestamp, reason string, events long, total_score long"


def _digests(count: int, wait: timedelta):
    columns = [field.split()[0] for field in DIGESTS.split(", ")]

    def run(batches):
        team, number, opened, events, total = None, 0, None, 0, 0
        for pdf in batches:
            out = []
            for name, stored, at, opened_at, held, score in zip(*(pdf[c] for c in ("team", "digest_no", "received_at", "opened_at", "events", "score"))):
                if name != team:
                    if team is not None:
                        out.append((team, number, opened, None, None, events, total))
                    team, number, opened, events, total = name, 0, None, 0, 0
                if stored >= 0:  # what the last micro-batch left open
                    number, opened, events, total = stored, opened_at, held, score
                    continue
                if events and at >= opened + wait:
                    out.append((team, number, opened, opened + wait, "wait", events, total))
                    events = 0
                if not events:
                    number, opened, total = number + 1, at, 0
                events, total = events + 1, total + score
                if events == count:
                    out.append((team, number, opened, at, "count", events, total))
                    events = 0
            yield pd.DataFrame(out, columns=columns)
        if team is not None:
            yield pd.DataFrame([(team, number, opened, None, None, events, total)], columns=columns)

    return run


def _stored(spark: SparkSession, out: str) -> DataFrame:
    return stored_rows(spark, f"{out}/digests", DIGESTS + ", batch_id long")


def _open(digests: DataFrame) -> DataFrame:
    """The last open digest of each team; ``events`` is 0 right after one was sent."""
    last = F.max_by(F.struct("digest_no", "opened_at", "events", "total_score"), "batch_id").alias("d")
    return digests.where("reason is null").groupBy("team").agg(last).select("team", "d.*")


def score_digest_stream(log: DataFrame, out: str, checkpoint: str, count: int = 20, wait: timedelta = timedelta(minutes=30)) -> None:
    """Store every digest that is full or whose wait has ended, and those still open."""
    spark = log.sparkSession

    def digest(batch: DataFrame, batch_id: int) -> None:
        before = _open(_stored(spark, out).where(F.col("batch_id") < batch_id))
        new = batch.select("team", F.lit(-1).cast("long").alias("digest_no"), *_ORDER[:3], F.col("score").cast("long").alias("score"),
                           F.lit(None).cast("timestamp").alias("opened_at"), F.lit(0).cast("long").alias("events"))
        left = before.join(batch.select("team").distinct(), "team", "left_semi").withColumnRenamed("total_score", "score")
        rows = new.unionByName(left, allowMissingColumns=True)
        (rows.repartition("team").sortWithinPartitions("team", F.desc("digest_no"), *_ORDER).mapInPandas(_digests(count, wait), DIGESTS)
         .write.mode("overwrite").parquet(f"{out}/digests/batch_id={batch_id}"))

    run_available(parse_game_log(log).where("_good").writeStream.foreachBatch(digest).option("checkpointLocation", checkpoint))


def score_digests(spark: SparkSession, out: str, wait: timedelta = timedelta(minutes=30)) -> DataFrame:
    """All digests so far; those still open are sent when their wait ends."""
    every = _stored(spark, out)
    columns = [field.split()[0] for field in DIGESTS.split(", ")]
    last = _open(every).where("events > 0").withColumns({"sent_at": F.col("opened_at") + F.lit(wait), "reason": F.lit("wait")})
    return every.where("reason is not null").select(columns).unionByName(last.select(columns))
