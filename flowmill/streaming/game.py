"""Streaming forms of the game-log jobs.

Each job reads the raw log as a file stream with a declared schema, parses it
with the same expressions as the batch jobs, and publishes the totals of every
micro-batch.  The function beside it adds the published parts up, so every event
counts however late it arrives, and no state grows with the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.plans import game
from flowmill.plans.game import EVENT_COLUMNS, parse_game_log
from flowmill.sources.tables import GAME_LOG_SCHEMA, table_path
from flowmill.streaming.runner import add_up, append_files, publish_parts, read_stream


def game_log_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(root, "game_log"), GAME_LOG_SCHEMA, max_files_per_trigger)


def ingest_stream(log: DataFrame, out: str, checkpoint: str) -> None:
    """Typed events appended to a table partitioned by event date; bad lines
    to their own folder.  Both sinks are exactly-once file sinks."""
    parsed = parse_game_log(log)
    good = parsed.where("_good").select(*EVENT_COLUMNS, F.to_date("event_ts").alias("event_date"))
    bad = parsed.where(~F.col("_good")).select("line", "received_at")
    append_files(good, f"{out}/events", f"{checkpoint}/events", ["event_date"])
    append_files(bad, f"{out}/rejected", f"{checkpoint}/rejected")


def _parts(log: DataFrame, totals, out: str, checkpoint: str) -> None:
    publish_parts(parse_game_log(log).where("_good"), totals, out, checkpoint)


def leaderboard_stream(log: DataFrame, out: str, checkpoint: str) -> None:
    """All-time score total and event count per user."""
    _parts(log, game.leaderboard_totals_of, out, checkpoint)


def leaderboard(published: DataFrame) -> DataFrame:
    return add_up(published, ["user"], ["total_score", "events"])


def team_panes_stream(log: DataFrame, out: str, checkpoint: str, size_minutes: int = 60,
                      lateness_minutes: int = 120) -> None:
    """Accumulating hourly team panes.

    Arrival time is the clock: a row counts while it arrives before the
    window end plus the allowed lateness, and every other row is counted as
    dropped, however late it is.
    """
    end = F.col("w.end")
    counted = F.col("received_at") < end + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    score = F.col("score").cast("long")

    def totals(events: DataFrame) -> DataFrame:
        return (events.withColumn("w", F.window("event_ts", f"{size_minutes} minutes")).groupBy("w", "team").agg(
            F.sum(F.when(counted, score)).alias("total_score"),
            F.sum(F.when(counted & (F.col("received_at") < end), score)).alias("on_time_score"),
            F.count_if(counted).alias("counted_rows"), F.count_if(~counted).alias("dropped_rows"),
            F.max(F.when(counted, F.col("received_at"))).alias("last_arrival"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "team", "total_score",
                    "on_time_score", "counted_rows", "dropped_rows", "last_arrival"))

    _parts(log, totals, out, checkpoint)


def team_panes(published: DataFrame) -> DataFrame:
    """Panes so far, each ``late`` once it holds a late row, else ``early`` until arrivals pass its window's end, then ``on_time``."""
    panes = add_up(published, ["window_start", "window_end", "team"],
                   ["total_score", "on_time_score", "counted_rows", "dropped_rows"], most=("last_arrival",))
    on_time, now = F.coalesce("on_time_score", F.lit(0)), published.agg(F.max("last_arrival")).scalar()
    return (panes.where(F.col("counted_rows") > 0)
            .withColumns({"on_time_score": on_time, "late_score": F.col("total_score") - on_time})
            .withColumn("timing", F.when(F.col("last_arrival") >= F.col("window_end"), "late")
                        .when(now < F.col("window_end"), "early").otherwise("on_time")))


def tumbling_stats_stream(log: DataFrame, out: str, checkpoint: str, size: str = "5 minutes") -> None:
    """Events and score per window, team and user, so that distinct users can be counted on reading."""
    _parts(log, lambda events: events.groupBy(F.window("event_ts", size).alias("w"), "team", "user").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("score").cast("long")).alias("total_score"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "team", "user", "events",
                "total_score"), out, checkpoint)


def tumbling_stats(published: DataFrame) -> DataFrame:
    return published.groupBy("window_start", "window_end", "team").agg(
        F.sum("events").alias("events"), F.sum("total_score").alias("total_score"),
        F.countDistinct("user").alias("distinct_users"))


def sliding_totals_stream(log: DataFrame, out: str, checkpoint: str) -> None:
    """Score per team and pane; the overlapping windows are made up on reading."""
    _parts(log, game.pane_totals, out, checkpoint)


def sliding_totals(published: DataFrame) -> DataFrame:
    tasks = game.tasks_for(published)
    return game.windows_of_panes(add_up(published.repartition(tasks, "team", "pane"), ["team", "pane"], ["score"]), partitions=tasks)


def sessions_stream(log: DataFrame, out: str, checkpoint: str) -> None:
    """Activity of each user, from which sessions are joined on reading."""
    _parts(log, game.activity_cells, out, checkpoint)


def sessions(published: DataFrame) -> DataFrame:
    """Every session so far, open ones included; a late event lengthens or joins sessions."""
    return game.user_sessions_of(add_up(published, ["user", "cell"], ["events", "total_score"], ("first",), ("last",)))


def spam_filter_stream(log: DataFrame, out: str, checkpoint: str) -> None:
    """Score per hour, team and user; who counts as a spammer is decided on reading."""
    _parts(log, game.window_user_totals, out, checkpoint)


def spam_filtered_scores(published: DataFrame) -> DataFrame:
    return game.spam_filtered_scores_of(add_up(published, ["window_start", "team", "user"], ["score"]))[0]
