"""Streaming jobs run over a table folder until all available input is processed.

Each function runs its stream with a fresh checkpoint and results folder below
the session's checkpoint root, then returns the published result read back
as a batch frame; the results equal the batch jobs of the same name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowmill.plans.cars import FIRE_SCHEMA
from flowmill.plans.game import GAME_EVENTS_CTE, session_lengths_of
from flowmill.plans.messages import CLASS_SCORE_TOTALS_STREAM_BATCH_SQL, decode_notices
from flowmill.session import scratch_path
from flowmill.sources.tables import EXAM_SCORES_SCHEMA, MESSAGE_LOG_SCHEMA, load, table_path
from flowmill.streaming import alerts as alert_streams
from flowmill.streaming import digests as digest_streams
from flowmill.streaming import game as game_streams
from flowmill.streaming import joins as join_streams
from flowmill.streaming import loans as loan_streams
from flowmill.streaming import notices as notice_streams
from flowmill.streaming import running as running_streams
from flowmill.streaming import states as state_streams
from flowmill.streaming import words as word_streams
from flowmill.streaming.runner import read_stream, replay_bounds, replay_topic, stored_rows


def _published(spark: SparkSession, name: str, job, source: DataFrame) -> DataFrame:
    """Run a job to the end of its input and read what it published."""
    base = scratch_path(spark, name)
    job(source, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def leaderboard_user_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    return game_streams.leaderboard(_published(
        spark, "leaderboard", game_streams.leaderboard_stream, game_streams.game_log_stream(spark, root)))


def leaderboard_team_panes_stream(spark: SparkSession, root: str) -> DataFrame:
    panes = game_streams.team_panes(_published(
        spark, "team-panes", game_streams.team_panes_stream, game_streams.game_log_stream(spark, root)))
    return panes.select("window_start", "team", "total_score", "on_time_score", "late_score", "dropped_rows")


def team_tumbling_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    return game_streams.tumbling_stats(_published(
        spark, "tumbling", game_streams.tumbling_stats_stream, game_streams.game_log_stream(spark, root)))


def team_sliding_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    return game_streams.sliding_totals(_published(
        spark, "sliding", game_streams.sliding_totals_stream, game_streams.game_log_stream(spark, root)))


def user_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of the live game log, those still open at its end included."""
    return game_streams.sessions(_published(
        spark, "sessions", game_streams.sessions_stream, game_streams.game_log_stream(spark, root)))


def user_session_lengths_stream(spark: SparkSession, root: str) -> DataFrame:
    """Mean session length per half hour, from the sessions of the live game log."""
    return session_lengths_of(user_sessions_stream(spark, root))


def spam_filtered_team_scores_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly team totals without spammers, from the live game log."""
    return game_streams.spam_filtered_scores(_published(
        spark, "spam-filter", game_streams.spam_filter_stream, game_streams.game_log_stream(spark, root)))


def game_log_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw log into a date-partitioned event table; return that table."""
    base = scratch_path(spark, "ingest")
    game_streams.ingest_stream(game_streams.game_log_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out/events").select(
        "user", "team", "score", "event_ts", "received_at", "event_date")


# The ingested table holds exactly the good events of the batch parse, dated.
GAME_LOG_STREAM_INGEST_SQL = GAME_EVENTS_CTE + \
    'SELECT "user", team, score, event_ts, received_at, CAST(event_ts AS DATE) AS event_date FROM events'


def windowed_word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    return word_streams.windowed_word_count(_published(
        spark, "window-words", word_streams.windowed_word_count_stream, word_streams.message_stream(spark, root)))


def message_discarding_panes_stream(spark: SparkSession, root: str) -> DataFrame:
    return word_streams.discarding_panes(_published(
        spark, "discarding", word_streams.discarding_panes_stream, word_streams.message_stream(spark, root)))


def fraud_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Fraud alerts from the transaction stream, read back from the alert sink."""
    base = scratch_path(spark, "fraud")
    alert_streams.fraud_alert_stream(alert_streams.txn_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    return alert_streams.fraud_alerts_so_far(spark, f"{base}/out")


def car_top_speed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Top-speed firings from the car files read as a stream, read back from the sink."""
    base = scratch_path(spark, "cars")
    alert_streams.car_top_speed_stream(spark, root, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(FIRE_SCHEMA).parquet(f"{base}/out")


def class_score_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Class and school score totals of the noticed classes, from the notice stream."""
    base = scratch_path(spark, "notices")
    exam = load(spark, root, "exam_scores")
    notice_streams.class_score_totals_stream(notice_streams.notice_stream(spark, root), exam,
                                             f"{base}/out", f"{base}/checkpoint")
    return notice_streams.final_totals(spark, f"{base}/out", exam)


# The stream publishes exactly the totals of the batch job over the whole log.
CLASS_SCORE_TOTALS_STREAM_SQL = CLASS_SCORE_TOTALS_STREAM_BATCH_SQL


def fsm_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """State-machine alerts from the ``fsm-events`` stream, read back from the alert sink."""
    from flowmill.plans.messages import ALERT_SCHEMA as FSM_ALERTS
    base = scratch_path(spark, "fsm")
    alert_streams.fsm_alert_stream(alert_streams.fsm_events_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(FSM_ALERTS).parquet(f"{base}/out")


def fsm_address_states_stream(spark: SparkSession, root: str) -> DataFrame:
    """State, last event and alerts of every address of the ``fsm-events`` stream."""
    base = scratch_path(spark, "fsm-states")
    state_streams.address_state_stream(alert_streams.fsm_events_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    return state_streams.address_states(spark, f"{base}/out")


def fx_stream_conversion_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rate-converted transactions from the transaction and rate streams."""
    base = scratch_path(spark, "fx")
    alert_streams.fx_conversion_stream(spark, root, f"{base}/out", f"{base}/checkpoint")
    return alert_streams.fx_conversions_so_far(spark, f"{base}/out")


def team_score_milestones_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running team totals at each new multiple of 5,000 points, from the live game log."""
    base = scratch_path(spark, "milestones")
    running_streams.running_rows_stream(game_streams.game_log_stream(spark, root), "team", running_streams.passes(), base, f"{base}/checkpoint")
    return running_streams.milestones(spark, base)


def user_count_windows_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score of each user's last 250 events at every 150th, from the live game log."""
    base = scratch_path(spark, "count-windows")
    running_streams.running_rows_stream(game_streams.game_log_stream(spark, root), "user", running_streams.window_ends(), base, f"{base}/checkpoint")
    return running_streams.count_windows(spark, base)


def user_count_trigger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score of every hundred events of a user, from the live game log."""
    base = scratch_path(spark, "count-trigger")
    running_streams.running_rows_stream(game_streams.game_log_stream(spark, root), "user", "n % 100 = 0", base, f"{base}/checkpoint")
    return running_streams.count_groups(spark, base)


def notice_score_pairs(notices: DataFrame, scores: DataFrame, out: str, checkpoint: str) -> None:
    """Pair class notices and scores of the same class and day, both read as streams."""
    keys = ["school_code", "class_code"]
    decoded = decode_notices(notices).where("_good").select(*keys, "msg_ts", "kpartition", "msg_offset")
    join_streams.window_join_stream(decoded, scores.select(*keys, "event_ts", "data_id", "score"), keys, "msg_ts", "event_ts", out, checkpoint)


def notice_score_window_join_stream(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of class notices and scores from both live logs."""
    base = scratch_path(spark, "window-join")
    scores = read_stream(spark, table_path(root, "exam_scores"), EXAM_SCORES_SCHEMA)
    notice_score_pairs(notice_streams.notice_stream(spark, root), scores, base, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/pairs").select(
        "window_start", "school_code", "class_code", "kpartition", "msg_offset", "data_id", "score")


def account_loan_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Number and sum of each account's live loans, kept from the change feed."""
    base = scratch_path(spark, "loan-totals")
    loan_streams.loan_totals_stream(loan_streams.loan_change_stream(spark, root), base, f"{base}/checkpoint")
    return loan_streams.loan_totals(spark, base)


def top_loans_per_account_stream(spark: SparkSession, root: str) -> DataFrame:
    """The two largest live loans of each account, replayed from the published changelog."""
    base = scratch_path(spark, "top-loans")
    loan_streams.top_loans_stream(loan_streams.loan_change_stream(spark, root), base, f"{base}/checkpoint")
    return loan_streams.top_loans(spark, base)


def large_loan_watch_stream(spark: SparkSession, root: str) -> DataFrame:
    """Large loans of a snapshot, then each later change that makes a loan large."""
    base = scratch_path(spark, "loan-watch")
    loan_streams.loan_watch_stream(loan_streams.loan_change_stream(spark, root), base, f"{base}/checkpoint")
    return loan_streams.loan_watch(spark, base)


def team_score_digests(spark: SparkSession, root: str) -> DataFrame:
    """A digest of each team's new scores after twenty events or half an hour, from the live game log."""
    base = scratch_path(spark, "digests")
    digest_streams.score_digest_stream(game_streams.game_log_stream(spark, root), base, f"{base}/checkpoint")
    return digest_streams.score_digests(spark, base)


REPLAY_FROM, REPLAY_TO = datetime(2026, 3, 8, 15), datetime(2026, 3, 12, 16)


def topic_replay(spark: SparkSession, root: str, topic: str = "fsm-events", start: datetime = REPLAY_FROM, end: datetime = REPLAY_TO) -> DataFrame:
    """The messages of a topic that arrived between two moments, once more."""
    base = scratch_path(spark, "replay")
    replay_topic(spark, root, topic, replay_bounds(load(spark, root, "message_log"), topic, start, end), base, f"{base}/checkpoint")
    return stored_rows(spark, f"{base}/messages", MESSAGE_LOG_SCHEMA).drop("topic")


TOPIC_REPLAY_SQL = """
WITH m AS (SELECT * FROM message_log WHERE topic = 'fsm-events'),
b AS (SELECT kpartition, min(msg_offset) FILTER (WHERE msg_ts >= TIMESTAMP '2026-03-08 15:00:00') AS a,
  min(msg_offset) FILTER (WHERE msg_ts >= TIMESTAMP '2026-03-12 16:00:00') AS z FROM m GROUP BY kpartition)
SELECT kpartition, msg_offset, msg_key, msg_value, msg_ts FROM m JOIN b USING (kpartition)
WHERE msg_offset >= a AND (z IS NULL OR msg_offset < z)
"""
