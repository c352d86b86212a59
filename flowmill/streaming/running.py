"""Running totals of busy logs, right however late an event arrives.

Events are stored by day, with the sums of every key and day beside them.  A
micro-batch recomputes a key only from the first day on that it touches; what
lies before enters as one sum.  The scan splits busy keys over tasks.  Only the
rows of the running total that a job asks for are published, and readers take
each day of a key as it was last computed.  Tables with a row per key are joined
by sorting, as their size grows with the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.operators.sequences import keyed_scan
from flowmill.plans.game import EVENT_ORDER, parse_game_log
from flowmill.streaming.runner import run_available, stored_rows

ROWS = "key string, day date, event_ts timestamp, score long, n long, total long, batch_id long"


def running_rows_stream(log: DataFrame, key: str, pick: str, out: str, checkpoint: str) -> None:
    """Publish the events of each key at which the SQL condition ``pick`` holds, with their number ``n`` and running ``total``."""
    spark = log.sparkSession
    events = parse_game_log(log).where("_good").select(
        F.col(key).alias("key"), F.to_date("event_ts").alias("day"), *EVENT_ORDER[:2], F.col("score").cast("long").alias("score"))

    def scan(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{out}/events/batch_id={batch_id}")
        stored = stored_rows(spark, f"{out}/events", "key string, event_ts timestamp, received_at timestamp, score long, batch_id long, day date")
        new = stored.where(F.col("batch_id") == batch_id)
        new.groupBy("key", "day").agg(F.count("*").alias("events"), F.sum("score").alias("score")).write.mode("overwrite").parquet(
            f"{out}/sums/batch_id={batch_id}")
        sums = (stored_rows(spark, f"{out}/sums", "key string, day date, events long, score long, batch_id long")
                .where(F.col("batch_id") <= batch_id))
        since = (sums.where(F.col("batch_id") == batch_id).groupBy("key").agg(F.min("day").alias("since")))
        days = sums.join(since.hint("merge"), "key")
        days.where("day >= since").select("key", "day").distinct().write.mode("overwrite").parquet(f"{out}/computed/batch_id={batch_id}")
        before = days.where("day < since").groupBy("key").agg(F.sum("events").alias("n0"), F.sum("score").alias("total0"))
        first = since.agg(F.min("since")).first()[0]
        again = stored.where((F.col("batch_id") <= batch_id) & (F.col("day") >= F.lit(first))).join(since.hint("merge"), "key").where("day >= since")
        scanned = keyed_scan(again.drop("since", "batch_id"), ["key"], EVENT_ORDER, sums={"total": F.col("score")}, number_col="n")
        (scanned.join(before.hint("merge"), "key", "left").withColumns({"n": F.col("n") + F.coalesce("n0", F.lit(0)),
                                                          "total": F.col("total") + F.coalesce("total0", F.lit(0))})
         .where(pick).select("key", "day", "event_ts", "score", "n", "total").write.mode("overwrite").parquet(f"{out}/found/batch_id={batch_id}"))

    run_available(events.writeStream.foreachBatch(scan).option("checkpointLocation", checkpoint))


def running_rows(spark: SparkSession, out: str) -> DataFrame:
    """The published rows of every key and day as last computed."""
    last = stored_rows(spark, f"{out}/computed", "key string, day date, batch_id long").groupBy("key", "day").agg(
        F.max("batch_id").alias("batch_id"))
    return stored_rows(spark, f"{out}/found", ROWS).join(last.hint("merge"), ["key", "day", "batch_id"], "left_semi")


def passes(step: int = 5000) -> str:
    """True at events that take the total past another multiple of ``step``."""
    return f"floor(total / {step}) > floor((total - score) / {step})"


def milestones(spark: SparkSession, out: str) -> DataFrame:
    return running_rows(spark, out).select(F.col("key").alias("team"), "event_ts", "total")


def window_ends(size: int = 250, slide: int = 150) -> str:
    """True at every ``slide``-th event and at the events just before the windows that end there."""
    return f"n % {slide} = 0 OR (n + {size}) % {slide} = 0"


def count_windows(spark: SparkSession, out: str, size: int = 250, slide: int = 150) -> DataFrame:
    """Score of the last ``size`` events at every ``slide``-th event of a user: the difference of two running totals."""
    rows = running_rows(spark, out)
    before = rows.select("key", (F.col("n") + size).alias("n"), F.col("total").alias("before"))
    return rows.where(F.col("n") % slide == 0).join(before.hint("merge"), ["key", "n"], "left").select(
        F.col("key").alias("user"), "n", (F.col("total") - F.coalesce("before", F.lit(0))).alias("window_sum"))


def count_groups(spark: SparkSession, out: str, size: int = 100) -> DataFrame:
    """Score of every whole group of ``size`` events of a user."""
    rows = running_rows(spark, out).where(F.col("n") % size == 0)
    before = rows.select("key", (F.col("n") + size).alias("n"), F.col("total").alias("before"))
    return rows.join(before.hint("merge"), ["key", "n"], "left").select(
        F.col("key").alias("user"), F.expr(f"n div {size}").alias("group_no"), F.col("event_ts").alias("last_event_ts"),
        (F.col("total") - F.coalesce("before", F.lit(0))).alias("group_score"))
