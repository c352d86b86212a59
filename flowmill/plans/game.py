"""Game-log analytics: ingest, totals, windows, sessions and ordered per-key jobs.

All jobs start from :func:`game_events`, which parses the raw log lines with
JVM expressions.  Aggregates rely on partial aggregation, so the user who
holds a large share of the log is combined map-side before any shuffle; the
ordered per-key jobs use :func:`flowmill.operators.sequences.keyed_scan`,
which splits a hot key into row-balanced chunks.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmill.functions.parse import parse_game_lines
from flowmill.operators.sequences import keyed_scan
from flowmill.sources.tables import load

EVENT_COLUMNS = ["user", "team", "score", "event_ts", "received_at"]
EVENT_ORDER = ["event_ts", "received_at", "score"]


def parse_game_log(log: DataFrame) -> DataFrame:
    """The log with parsed columns and the ``_good`` flag (stream or batch)."""
    return parse_game_lines(log, "line")


def good_events(log: DataFrame) -> DataFrame:
    """Typed events of the good lines: user, team, score, event_ts, received_at."""
    return parse_game_log(log).where("_good").select(*EVENT_COLUMNS)


def rejected_lines(log: DataFrame) -> DataFrame:
    """Lines that fail parsing, unchanged, with their arrival time."""
    return parse_game_log(log).where(~F.col("_good")).select("line", "received_at")


def game_events(spark: SparkSession, root: str) -> DataFrame:
    return good_events(load(spark, root, "game_log"))


GAME_EVENTS_CTE = r"""
WITH gl AS (SELECT string_split(line, ',') AS f, received_at, line FROM game_log),
gp AS (SELECT len(f) AS nf,
  regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "user",
  regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team,
  regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s3,
  regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s4, received_at, line FROM gl),
gt AS (SELECT "user", team, nf,
  CASE WHEN regexp_full_match(s3, '[+-]?[0-9]+') THEN TRY_CAST(s3 AS INTEGER) END AS score,
  CASE WHEN regexp_full_match(s4, '[+-]?[0-9]+') THEN TRY_CAST(s4 AS BIGINT) END AS ts_ms,
  received_at, line FROM gp),
events AS (SELECT "user", team, score, make_timestamp(ts_ms * 1000) AS event_ts, received_at, line
  FROM gt WHERE nf >= 4 AND score IS NOT NULL AND ts_ms IS NOT NULL)
"""


def game_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Good events of the whole log, repeats kept."""
    return game_events(spark, root)


GAME_EVENT_INGEST_SQL = GAME_EVENTS_CTE + "SELECT * EXCLUDE (line) FROM events"


def ingest_with_rejects(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, rejected)`` from one parse of the log."""
    parsed = parse_game_log(log)
    return (parsed.where("_good").select(*EVENT_COLUMNS),
            parsed.where(~F.col("_good")).select("line", "received_at"))


# --------------------------------------------------------------------------- totals

def score_totals(events: DataFrame, by: str) -> DataFrame:
    """Total score per ``by`` ('user' or 'team'), summed as 64-bit integers."""
    return events.groupBy(by).agg(F.sum(F.col("score").cast("long")).alias("total_score"))


def user_score_totals(spark: SparkSession, root: str) -> DataFrame:
    return score_totals(game_events(spark, root), "user")


def team_score_totals(spark: SparkSession, root: str) -> DataFrame:
    return score_totals(game_events(spark, root), "team")


USER_SCORE_TOTALS_SQL = GAME_EVENTS_CTE + \
    'SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY "user"'
TEAM_SCORE_TOTALS_SQL = GAME_EVENTS_CTE + \
    "SELECT team, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY team"

HOURLY_START = datetime(2026, 3, 5, 0, 0, 0)
HOURLY_STOP = datetime(2026, 3, 25, 0, 0, 0)


def hourly_team_scores_of(events: DataFrame, start: datetime, stop: datetime,
                          size: str = "60 minutes") -> DataFrame:
    """Team totals per tumbling window for events strictly inside (start, stop)."""
    inside = events.where((F.col("event_ts") > F.lit(start)) & (F.col("event_ts") < F.lit(stop)))
    return (inside.groupBy(F.window("event_ts", size).alias("w"), "team")
            .agg(F.sum(F.col("score").cast("long")).alias("total_score"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "team", "total_score"))


def hourly_team_scores(spark: SparkSession, root: str) -> DataFrame:
    return hourly_team_scores_of(game_events(spark, root), HOURLY_START, HOURLY_STOP)


HOURLY_TEAM_SCORES_SQL = GAME_EVENTS_CTE + """
SELECT time_bucket(INTERVAL 60 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 60 MINUTE, event_ts) + INTERVAL 60 MINUTE AS window_end,
       team, CAST(sum(score) AS BIGINT) AS total_score
FROM events WHERE event_ts > TIMESTAMP '2026-03-05 00:00:00' AND event_ts < TIMESTAMP '2026-03-25 00:00:00'
GROUP BY ALL
"""


def outlier_keys(totals: DataFrame, key: str, value: str, factor: float) -> DataFrame:
    """Keys whose ``value`` is strictly above ``factor`` times the mean of all values.

    The mean is a scalar subquery: computed once, never a join of all pairs.
    """
    mean = totals.agg(F.avg(value)).scalar()
    return (totals.where(F.col(value) > F.lit(factor) * mean)
            .select(key, value, mean.alias("mean_total")))


def outlier_users(spark: SparkSession, root: str, factor: float = 2.5) -> DataFrame:
    totals = score_totals(game_events(spark, root), "user")
    return outlier_keys(totals, "user", "total_score", factor)


OUTLIER_USERS_SQL = GAME_EVENTS_CTE + """,
t AS (SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY "user")
SELECT "user", total_score, (SELECT avg(total_score) FROM t) AS mean_total FROM t
WHERE total_score > 2.5 * (SELECT avg(total_score) FROM t)
"""


def top_users_per_team(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` best users of every team by total score, then user name."""
    totals = (game_events(spark, root).groupBy("team", "user")
              .agg(F.sum(F.col("score").cast("long")).alias("total_score")))
    w = Window.partitionBy("team").orderBy(F.col("total_score").desc(), F.col("user"))
    return (totals.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n)
            .select("team", "position", "user", "total_score"))


TOP_USERS_PER_TEAM_SQL = GAME_EVENTS_CTE + """,
t AS (SELECT team, "user", CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY team, "user"),
r AS (SELECT team, CAST(row_number() OVER (PARTITION BY team ORDER BY total_score DESC, "user") AS INTEGER) AS position,
      "user", total_score FROM t)
SELECT * FROM r WHERE position <= 2
"""


def user_event_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of users and the mean, minimum and maximum events per user."""
    per_user = game_events(spark, root).groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("n").alias("mean_events"),
                        F.min("n").alias("min_events"), F.max("n").alias("max_events"))


USER_EVENT_FREQUENCY_SQL = GAME_EVENTS_CTE + """
SELECT count(*) AS users, avg(n) AS mean_events, min(n) AS min_events, max(n) AS max_events
FROM (SELECT "user", count(*) AS n FROM events GROUP BY "user")
"""


def team_integer_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Events and the truncated integer mean score per team."""
    agg = (game_events(spark, root).groupBy("team")
           .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("score").cast("long")).alias("_s")))
    # ``div`` truncates toward zero, like integer division in Java.
    return agg.select("team", "events", F.expr("_s div events").alias("mean_score"))


TEAM_INTEGER_MEAN_SCORE_SQL = GAME_EVENTS_CTE + """
SELECT team, count(*) AS events, CAST(sum(score) AS BIGINT) // count(*) AS mean_score FROM events GROUP BY team
"""


def team_score_quantiles(spark: SparkSession, root: str, n: int = 5,
                         accuracy: int = 10000) -> DataFrame:
    """``n`` evenly spaced quantiles of scores per team; ends are the exact min and max.

    Inner quantiles come from Spark's mergeable quantile sketch, so each team
    is summarised map-side and no team's scores are gathered in one place.
    """
    probs = [i / (n - 1) for i in range(1, n - 1)]
    agg = game_events(spark, root).groupBy("team").agg(
        F.min("score").alias("_lo"), F.max("score").alias("_hi"),
        F.percentile_approx("score", probs, accuracy).alias("_mid"))
    values = F.concat(F.array("_lo"), F.col("_mid"), F.array("_hi"))
    return agg.select("team", F.posexplode(values).alias("quantile_index", "score")) \
        .select("team", F.col("quantile_index").cast("int"), F.col("score").cast("int"))


# --------------------------------------------------------------------------- windows

def team_tumbling_stats_of(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    return (events.groupBy(F.window("event_ts", size).alias("w"), "team")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.col("score").cast("long")).alias("total_score"),
                 F.count_distinct("user").alias("distinct_users"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "team", "events", "total_score", "distinct_users"))


def team_tumbling_stats(spark: SparkSession, root: str) -> DataFrame:
    return team_tumbling_stats_of(game_events(spark, root))


TEAM_TUMBLING_STATS_SQL = GAME_EVENTS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE AS window_end, team,
       count(*) AS events, CAST(sum(score) AS BIGINT) AS total_score, count(DISTINCT "user") AS distinct_users
FROM events GROUP BY ALL
"""


#: Rows of a log that one task adds up or sorts, so that its memory does not grow with the log.
TASK_ROWS = 100_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks share ``rows``, a stored table, whose files know their number of rows."""
    return rows.count() // TASK_ROWS + 1


def pane_totals(events: DataFrame, slide_ms: int = 500, partitions: int | None = None) -> DataFrame:
    """Score sums per team and pane of ``slide_ms``, panes numbered from the epoch."""
    pane = F.floor(F.unix_micros("event_ts") / F.lit(slide_ms * 1000))
    scores = events.select("team", pane.alias("pane"), F.col("score").cast("long").alias("score"))
    if partitions:
        scores = scores.repartition(partitions, "team", "pane")
    return scores.groupBy("team", "pane").agg(F.sum("score").alias("score"))


def windows_of_panes(panes: DataFrame, size_ms: int = 2500, slide_ms: int = 500, span: int = 4096,
                     partitions: int | None = None) -> DataFrame:
    """Team score sums in windows of ``size_ms``, a multiple of ``slide_ms``, from :func:`pane_totals`.

    A pane raises the sum of the windows from the first that holds it to the
    last, so it enters as two changes, however many windows overlap.  The sum
    is carried along the window starts of a team, in stretches of ``span``
    starts that are worked out apart, and holds until the next change.
    ``partitions`` is the number of tasks that share the stretches (default:
    Spark's choice, by which a task's memory grows with the panes).
    """
    first = F.col("pane") - (size_ms // slide_ms - 1)
    stretch_end = (F.col("stretch") + 1) * span
    parts = panes.select("team", "pane", "score", first.alias("first"), F.explode(F.sequence(F.floor(first / span), F.floor(F.col("pane") / span))).alias("stretch"))
    changes = parts.select("team", "stretch", F.inline(F.array(
        F.struct(F.greatest("first", F.col("stretch") * span).alias("start"), F.col("score").alias("change"), F.lit(1).alias("panes")),
        F.struct((F.col("pane") + 1).alias("start"), (-F.col("score")).alias("change"), F.lit(-1).alias("panes")))))
    changes = changes.where(F.col("start") < stretch_end)
    if partitions:
        changes = changes.repartition(partitions, "team", "stretch")
    order = Window.partitionBy("team", "stretch").orderBy("start")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "team", "start", F.coalesce(F.lead("start").over(order), stretch_end).alias("until"), F.sum("change").over(so_far).alias("total_score"),
        F.sum("panes").over(so_far).alias("panes"))
    return (totals.where("panes > 0 and until > start").select("team", "total_score", F.explode(F.sequence(F.col("start"), F.col("until") - 1)).alias("start"))
            .select(F.timestamp_micros(F.col("start") * (slide_ms * 1000)).alias("window_start"), "team", "total_score"))


def team_sliding_totals_of(events: DataFrame, size_ms: int = 2500, slide_ms: int = 500, partitions: int | None = None) -> DataFrame:
    """Team score sums in ``size_ms`` windows starting at every multiple of ``slide_ms``."""
    if size_ms % slide_ms:
        return (events.groupBy(F.window("event_ts", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
                               .alias("w"), "team")
                .agg(F.sum(F.col("score").cast("long")).alias("total_score"))
                .select(F.col("w.start").alias("window_start"), "team", "total_score"))
    return windows_of_panes(pane_totals(events, slide_ms, partitions), size_ms, slide_ms, partitions=partitions)


def team_sliding_totals(spark: SparkSession, root: str) -> DataFrame:
    log = load(spark, root, "game_log")
    return team_sliding_totals_of(good_events(log), partitions=tasks_for(log))


TEAM_SLIDING_TOTALS_SQL = GAME_EVENTS_CTE + """,
starts AS (SELECT e.team, e.score,
  make_timestamp((epoch_us(e.event_ts) // 500000 - k) * 500000) AS window_start
  FROM events e, range(0, 5) AS r(k))
SELECT window_start, team, CAST(sum(score) AS BIGINT) AS total_score FROM starts GROUP BY ALL
"""


def leaderboard_totals_of(events: DataFrame) -> DataFrame:
    """All-time score total and event count per user."""
    return events.groupBy("user").agg(F.sum(F.col("score").cast("long")).alias("total_score"),
                                      F.count(F.lit(1)).alias("events"))


def leaderboard_user_totals(spark: SparkSession, root: str) -> DataFrame:
    return leaderboard_totals_of(game_events(spark, root))


LEADERBOARD_USER_TOTALS_SQL = GAME_EVENTS_CTE + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events FROM events GROUP BY "user"
"""


def team_panes_final(events: DataFrame, size_minutes: int = 60, lateness_minutes: int = 120) -> DataFrame:
    """Final pane values per window and team, with arrival time as the clock.

    A row counts while ``received_at < window_end + lateness``; of those, the
    ones that arrived before ``window_end`` are on time.
    """
    w = F.window("event_ts", f"{size_minutes} minutes")
    e = events.withColumn("w", w)
    end = F.col("w.end")
    counted = F.col("received_at") < end + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    on_time = F.col("received_at") < end
    score = F.col("score").cast("long")
    agg = e.groupBy("w", "team").agg(
        F.sum(F.when(counted, score)).alias("total_score"),
        F.sum(F.when(counted & on_time, score)).alias("on_time_score"),
        F.count_if(counted).alias("_counted"),
        F.count_if(~counted).alias("dropped_rows"))
    return (agg.where(F.col("_counted") > 0)
            .select(F.col("w.start").alias("window_start"), "team", "total_score",
                    F.coalesce("on_time_score", F.lit(0)).alias("on_time_score"),
                    (F.col("total_score") - F.coalesce("on_time_score", F.lit(0))).alias("late_score"),
                    "dropped_rows"))


def leaderboard_team_panes(spark: SparkSession, root: str) -> DataFrame:
    return team_panes_final(game_events(spark, root))


LEADERBOARD_TEAM_PANES_SQL = GAME_EVENTS_CTE + """,
e AS (SELECT team, score, received_at, time_bucket(INTERVAL 60 MINUTE, event_ts) AS ws FROM events),
a AS (SELECT ws, team,
  CAST(sum(score) FILTER (WHERE received_at < ws + INTERVAL 180 MINUTE) AS BIGINT) AS total_score,
  CAST(coalesce(sum(score) FILTER (WHERE received_at < ws + INTERVAL 60 MINUTE), 0) AS BIGINT) AS on_time_score,
  count(*) FILTER (WHERE received_at < ws + INTERVAL 180 MINUTE) AS counted,
  count(*) FILTER (WHERE received_at >= ws + INTERVAL 180 MINUTE) AS dropped_rows
  FROM e GROUP BY ws, team)
SELECT ws AS window_start, team, total_score, on_time_score, total_score - on_time_score AS late_score,
       dropped_rows FROM a WHERE counted > 0
"""


def window_user_totals(events: DataFrame, size: str = "60 minutes") -> DataFrame:
    """Score per tumbling window, team and user; totals of parts of a log add up."""
    return (events.groupBy(F.window("event_ts", size).start.alias("window_start"), "team", "user")
            .agg(F.sum(F.col("score").cast("long")).alias("score")))


def spam_filtered_scores_of(totals: DataFrame, factor: float = 2.5) -> tuple[DataFrame, DataFrame]:
    """``(team totals without spammers, spammers)`` per window, from :func:`window_user_totals`.

    A spammer's total in a window exceeds ``factor`` times that window's mean
    user total.  The per-window means form a table of one row per window.
    """
    user_totals = totals.groupBy("window_start", "user").agg(F.sum("score").alias("user_total"))
    means = user_totals.groupBy("window_start").agg(F.avg("user_total").alias("mean_total"))
    spammers = (user_totals.join(means, "window_start")
                .where(F.col("user_total") > F.lit(factor) * F.col("mean_total"))
                .select("window_start", "user", "user_total", "mean_total"))
    kept = totals.join(spammers.select("window_start", "user"), ["window_start", "user"], "left_anti")
    return kept.groupBy("window_start", "team").agg(F.sum("score").alias("total_score")), spammers


def spam_filtered_team_scores(spark: SparkSession, root: str) -> DataFrame:
    return spam_filtered_scores_of(window_user_totals(game_events(spark, root)))[0]


SPAM_FILTERED_TEAM_SCORES_SQL = GAME_EVENTS_CTE + """,
e AS (SELECT *, time_bucket(INTERVAL 60 MINUTE, event_ts) AS window_start FROM events),
u AS (SELECT window_start, "user", sum(score) AS t FROM e GROUP BY ALL),
m AS (SELECT window_start, avg(t) AS mean_t FROM u GROUP BY ALL),
s AS (SELECT u.window_start, u."user" FROM u JOIN m USING (window_start) WHERE u.t > 2.5 * m.mean_t)
SELECT window_start, team, CAST(sum(score) AS BIGINT) AS total_score FROM e
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.window_start = e.window_start AND s."user" = e."user")
GROUP BY ALL
"""


# --------------------------------------------------------------------------- sessions

def activity_cells(events: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """First and last event, count and score of each user in cells as long as the gap.

    Events in one cell are less than the gap apart, so they always share a
    session.  A busy user has no more cells than the log's time span holds, and
    cells of parts of a log can be merged.
    """
    cell = F.floor(F.unix_micros("event_ts") / F.lit(gap_seconds * 1_000_000))
    return events.groupBy("user", cell.alias("cell")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.sum(F.col("score").cast("long")).alias("total_score"))


def user_sessions_of(cells: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Per user and session: start, end (last event plus the gap), events, total, from merged :func:`activity_cells`.

    Events less than the gap apart share a session.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    w = Window.partitionBy("user").orderBy("cell")
    before = F.lag("last").over(w)
    opened = cells.withColumn("_open", F.when(before.isNull() | (F.col("first") >= before + gap), F.col("first")))
    return (opened.withColumn("session_start", F.last("_open", ignorenulls=True).over(w)).groupBy("user", "session_start")
            .agg((F.max("last") + gap).alias("session_end"), F.sum("events").alias("events"),
                 F.sum("total_score").alias("total_score")))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return user_sessions_of(activity_cells(game_events(spark, root)))


_SESSIONS_SQL = GAME_EVENTS_CTE + """,
o AS (SELECT "user", event_ts, score, row_number() OVER w AS rn,
  CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w >= INTERVAL 5 MINUTE
       THEN 1 ELSE 0 END AS new_session FROM events WINDOW w AS (PARTITION BY "user" ORDER BY event_ts)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY "user" ORDER BY rn
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
sessions AS (SELECT "user", min(event_ts) AS session_start, max(event_ts) + INTERVAL 5 MINUTE AS session_end,
  count(*) AS events, CAST(sum(score) AS BIGINT) AS total_score FROM n GROUP BY "user", sid)
"""

USER_SESSIONS_SQL = _SESSIONS_SQL + "SELECT * FROM sessions"


def session_lengths_of(sessions: DataFrame, report: str = "30 minutes") -> DataFrame:
    """Mean whole-minute session length per report window holding each session's end."""
    minutes = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000))
    last_instant = F.col("session_end") - F.expr("INTERVAL 1 MILLISECOND")
    return (sessions.select(F.window(last_instant, report).start.alias("window_start"),
                            minutes.alias("minutes"))
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("minutes").alias("mean_minutes")))


def user_session_lengths(spark: SparkSession, root: str) -> DataFrame:
    return session_lengths_of(user_sessions_of(activity_cells(game_events(spark, root))))


USER_SESSION_LENGTHS_SQL = _SESSIONS_SQL + """
SELECT time_bucket(INTERVAL 30 MINUTE, session_end - INTERVAL 1 MILLISECOND) AS window_start,
       count(*) AS sessions,
       avg(floor((epoch_us(session_end) - epoch_us(session_start)) / 60000000)) AS mean_minutes
FROM sessions GROUP BY 1
"""


# --------------------------------------------------------------------------- ordered per key

def user_running_scores_of(events: DataFrame) -> DataFrame:
    scanned = keyed_scan(events, ["user"], EVENT_ORDER,
                         sums={"running_total": F.col("score").cast("long")}, number_col=None)
    return scanned.select(*EVENT_COLUMNS, "running_total")


def user_running_scores(spark: SparkSession, root: str) -> DataFrame:
    return user_running_scores_of(game_events(spark, root))


USER_RUNNING_SCORES_SQL = GAME_EVENTS_CTE + """
SELECT "user", team, score, event_ts, received_at,
  CAST(sum(score) OVER (PARTITION BY "user" ORDER BY event_ts, received_at, score
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM events
"""


def count_windows_of(events: DataFrame, key: str, size: int = 250, slide: int = 150) -> DataFrame:
    """On every ``slide``-th event of a key, the score sum of its last ``size`` events.

    The sum is a difference of two prefix sums, so no window of ``size`` rows
    is ever materialised.
    """
    scanned = keyed_scan(events, [key], EVENT_ORDER,
                         sums={"_cum": F.col("score").cast("long")}, number_col="n")
    fires = scanned.where(F.col("n") % slide == 0).select(key, "n", "_cum")
    before = (scanned.where((F.col("n") + size) % slide == 0)
              .select(key, (F.col("n") + size).alias("n"), F.col("_cum").alias("_before")))
    return (fires.join(before, [key, "n"], "left")
            .select(key, F.col("n").cast("long"),
                    (F.col("_cum") - F.coalesce("_before", F.lit(0))).alias("window_sum")))


def user_count_windows(spark: SparkSession, root: str) -> DataFrame:
    return count_windows_of(game_events(spark, root), "user")


USER_COUNT_WINDOWS_SQL = GAME_EVENTS_CTE + """,
o AS (SELECT "user", row_number() OVER w AS n,
  sum(score) OVER (w ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS window_sum
  FROM events WINDOW w AS (PARTITION BY "user" ORDER BY event_ts, received_at, score))
SELECT "user", n, CAST(window_sum AS BIGINT) AS window_sum FROM o WHERE n % 150 = 0
"""


def count_trigger_of(events: DataFrame, key: str, n: int = 100) -> DataFrame:
    """Per key, one row per complete group of ``n`` consecutive events."""
    scanned = keyed_scan(events, [key], EVENT_ORDER, number_col="_n")
    grouped = scanned.withColumn("group_no", F.expr(f"(_n - 1) div {n} + 1"))
    return (grouped.groupBy(key, "group_no").agg(
        F.count(F.lit(1)).alias("_size"), F.max_by("event_ts", "_n").alias("last_event_ts"),
        F.sum(F.col("score").cast("long")).alias("group_score"))
        .where(F.col("_size") == n).drop("_size"))


def user_count_trigger(spark: SparkSession, root: str) -> DataFrame:
    return count_trigger_of(game_events(spark, root), "user")


USER_COUNT_TRIGGER_SQL = GAME_EVENTS_CTE + """,
o AS (SELECT "user", event_ts, score,
  row_number() OVER (PARTITION BY "user" ORDER BY event_ts, received_at, score) AS n FROM events),
g AS (SELECT "user", (n - 1) // 100 + 1 AS group_no, count(*) AS c, max(event_ts) AS last_event_ts,
  CAST(sum(score) AS BIGINT) AS group_score FROM o GROUP BY ALL)
SELECT "user", group_no, last_event_ts, group_score FROM g WHERE c = 100
"""


def event_batches_of(events: DataFrame, key: str, size: int = 1000) -> DataFrame:
    """Consecutive batches of at most ``size`` events per key."""
    scanned = keyed_scan(events, [key], ["event_ts", "received_at", "user", "score"],
                         number_col="_n")
    return (scanned.withColumn("batch_no", F.expr(f"(_n - 1) div {size} + 1"))
            .groupBy(key, "batch_no").agg(
                F.count(F.lit(1)).alias("events"),
                F.min_by("event_ts", "_n").alias("first_ts"),
                F.max_by("event_ts", "_n").alias("last_ts"),
                F.sum(F.col("score").cast("long")).alias("total_score")))


def team_event_batches(spark: SparkSession, root: str) -> DataFrame:
    return event_batches_of(game_events(spark, root), "team")


TEAM_EVENT_BATCHES_SQL = GAME_EVENTS_CTE + """,
o AS (SELECT team, event_ts, score,
  row_number() OVER (PARTITION BY team ORDER BY event_ts, received_at, "user", score) AS n FROM events)
SELECT team, (n - 1) // 1000 + 1 AS batch_no, count(*) AS events, min(event_ts) AS first_ts,
  max(event_ts) AS last_ts, CAST(sum(score) AS BIGINT) AS total_score FROM o GROUP BY ALL
"""


def milestones_of(events: DataFrame, key: str, step: int = 5000) -> DataFrame:
    """Running total per key, emitted whenever ``total div step`` rises (floored)."""
    scanned = keyed_scan(events, [key], EVENT_ORDER,
                         sums={"total": F.col("score").cast("long")}, number_col=None)
    old = F.col("total") - F.col("score")
    return (scanned.where(F.floor(F.col("total") / step) > F.floor(old / step))
            .select(key, "event_ts", "total"))


def team_score_milestones(spark: SparkSession, root: str) -> DataFrame:
    return milestones_of(game_events(spark, root), "team")


TEAM_SCORE_MILESTONES_SQL = GAME_EVENTS_CTE + """,
o AS (SELECT team, event_ts, score, CAST(sum(score) OVER (PARTITION BY team ORDER BY event_ts, received_at, score
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM events)
SELECT team, event_ts, total FROM o WHERE floor(total / 5000) > floor((total - score) / 5000)
"""


# --------------------------------------------------------------------------- CLI

# --------------------------------------------------------------------------- retention, lateness, keyed load

def user_retention_of(events: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """Share of the users who began on a day that came back on each later day, by the dates of a time zone."""
    day = F.to_date(F.from_utc_timestamp("event_ts", zone))
    days = events.select("user", day.alias("day")).where("day is not null").distinct()
    active = (days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user")))
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count("*").alias("active_users")))
    users = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "day_number", users.alias("cohort_users"), "active_users",
                         (F.col("active_users") / users).alias("retention"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return user_retention_of(game_events(spark, root))


USER_RETENTION_SQL = GAME_EVENTS_CTE + """,
d AS (SELECT DISTINCT "user", CAST((event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE) AS day FROM events),
c AS (SELECT *, min(day) OVER (PARTITION BY "user") AS cohort_day FROM d),
s AS (SELECT cohort_day, count(DISTINCT "user") AS cohort_users FROM c GROUP BY ALL)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, cohort_users, count(*) AS active_users,
  count(*) / cohort_users AS retention FROM c JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""


def lateness_of(events: DataFrame, allowed_minutes: int = 120, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Exact percentiles of the delay between event and arrival, by date of the event.

    Equal delays are counted first; an ordered scan that splits busy dates then
    finds the delay at which each share of the date's events is reached.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("event_ts")
    counts = (events.groupBy(F.to_date("event_ts").alias("event_date"), F.floor(delay / 1000).cast("long").alias("delay_ms"))
              .agg(F.count("*").alias("n"), F.count(F.when(delay > allowed_minutes * 60_000_000, 1)).alias("late")))
    known = F.when(F.col("delay_ms").isNotNull(), F.col("n")).otherwise(0)
    totals = counts.groupBy(F.col("event_date").alias("_date")).agg(
        F.sum("n").alias("events"), F.sum(known).alias("_known"), F.max("delay_ms").alias("max_ms"), F.sum("late").alias("over_two_hours"))
    scanned = keyed_scan(counts, ["event_date"], ["delay_ms"], sums={"upto": known}, number_col=None)
    reached = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("_known") * p, F.col("delay_ms"))).alias(f"p{p}_ms")
    return (scanned.join(totals, F.col("event_date").eqNullSafe(F.col("_date")))
            .groupBy("event_date", "events", "max_ms", "over_two_hours").agg(*[reached(p) for p in percents])
            .select("event_date", "events", *[f"p{p}_ms" for p in percents], "max_ms", "over_two_hours"))


def event_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    return lateness_of(game_events(spark, root))


EVENT_LATENESS_REPORT_SQL = GAME_EVENTS_CTE + """,
d AS (SELECT CAST(event_ts AS DATE) AS event_date, epoch_us(received_at) - epoch_us(event_ts) AS us FROM events),
r AS (SELECT event_date, us, CAST(floor(us / 1000.0) AS BIGINT) AS ms, row_number() OVER (PARTITION BY event_date ORDER BY us) AS i,
  count(*) OVER (PARTITION BY event_date) AS n FROM d)
SELECT event_date, count(*) AS events, min(CASE WHEN i * 100 >= 50 * n THEN ms END) AS p50_ms,
  min(CASE WHEN i * 100 >= 95 * n THEN ms END) AS p95_ms, min(CASE WHEN i * 100 >= 99 * n THEN ms END) AS p99_ms,
  max(ms) AS max_ms, count(CASE WHEN us > 7200000000 THEN 1 END) AS over_two_hours FROM r GROUP BY event_date
"""


def load_new_keys(log: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(added, refused, rejected)`` for log lines loaded into a table keyed by user and event time.

    The first line of a key, by arrival and then by its text, is added unless
    ``stored`` has the key already.  All other good lines are refused; lines
    that cannot be parsed are rejected unchanged.
    """
    key = ["user", "event_ts"]
    good = parse_game_log(log).where("_good")
    columns = ["team", "score", "received_at"]
    own = [f"_{c}" for c in key]
    first = (good.groupBy(*[F.col(c).alias(o) for c, o in zip(key, own)])
             .agg(F.min(F.struct("received_at", "line")).alias("r")).select(*own, "r.*"))
    # only the line is shuffled; team and score are read again from those that are first
    first = parse_game_log(first).select(*[F.col(o).alias(c) for c, o in zip(key, own)], *columns, "line")
    added = first if stored is None else first.join(stored.select(*key), key, "left_anti")
    kept = added.select(*key, "received_at", "line", F.lit(1).alias("_kept"))
    again = good.groupBy(*key, "received_at", "line").agg(F.count("*").alias("copies")).join(
        kept, [*key, "received_at", "line"], "left").withColumn("copies", F.col("copies") - F.coalesce("_kept", F.lit(0)))
    return added.select(*key, *columns), again.where("copies > 0").select("line", "received_at", "copies"), rejected_lines(log)


def game_event_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    return load_new_keys(load(spark, root, "game_log"))[0]


GAME_EVENT_KEYED_LOAD_SQL = GAME_EVENTS_CTE + """
SELECT DISTINCT ON ("user", event_ts) "user", event_ts, team, score, received_at FROM events
ORDER BY "user", event_ts, received_at, line
"""


def _main(argv: list[str] | None = None) -> None:
    from flowmill.session import build_session
    from flowmill.sources.files import read_text, write_formatted
    parser = argparse.ArgumentParser(description="Total game scores from raw log files.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--by", choices=["user", "team"], default="user")
    args = parser.parse_args(argv)
    spark = build_session()
    log = read_text(spark, args.input).withColumn("received_at", F.current_timestamp())
    parsed = parse_game_log(log)
    obs_rejects = parsed.where(~F.col("_good")).count()
    totals = score_totals(parsed.where("_good").select(*EVENT_COLUMNS), args.by)
    write_formatted(totals, args.output, "%s: %d", [args.by, "total_score"])
    print(f"rejected lines: {obs_rejects}")


if __name__ == "__main__":
    _main()
