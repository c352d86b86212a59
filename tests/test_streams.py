"""Streaming jobs: their final results equal the batch jobs, and a stopped
and restarted ingest neither loses nor repeats rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowmill.plans import game, messages, streams
from flowmill.session import scratch_path
from flowmill.sources.tables import GAME_LOG_SCHEMA, load
from flowmill.streaming import game as game_streams
from flowmill.streaming.runner import read_stream
from tests.conftest import data_root


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("stream_fn,batch_fn,cols", [
    (streams.leaderboard_user_totals_stream, game.leaderboard_user_totals, ["user", "total_score", "events"]),
    (streams.team_tumbling_stats_stream, game.team_tumbling_stats,
     ["window_start", "team", "events", "total_score", "distinct_users"]),
    (streams.team_sliding_totals_stream, game.team_sliding_totals, ["window_start", "team", "total_score"]),
    (streams.windowed_word_count_stream, messages.windowed_word_count, ["window_start", "word", "count"]),
    (streams.message_discarding_panes_stream, messages.message_discarding_panes, ["fire_ts", "messages", "chars"]),
    (streams.user_sessions_stream, game.user_sessions, ["user", "session_start", "session_end", "events", "total_score"]),
    (streams.user_session_lengths_stream, game.user_session_lengths, ["window_start", "sessions", "mean_minutes"]),
    (streams.spam_filtered_team_scores_stream, game.spam_filtered_team_scores, ["window_start", "team", "total_score"]),
])
def test_stream_equals_batch(spark, folder, stream_fn, batch_fn, cols):
    root = os.path.join(data_root(), folder)
    assert _rows(stream_fn(spark, root), cols) == _rows(batch_fn(spark, root), cols)


def test_ingest_survives_restart(spark):
    root = os.path.join(data_root(), "odd")
    log = load(spark, root, "game_log")
    cut = log.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    base = scratch_path(spark, "ingest-test")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/checkpoint"
    log.where(F.col("received_at") <= cut).write.parquet(src)

    def run_once():
        game_streams.ingest_stream(read_stream(spark, src, GAME_LOG_SCHEMA), out, ck)

    run_once()
    first = spark.read.parquet(f"{out}/events").count()
    # Later lines (and lines with no arrival time) arrive after the stop.
    log.where(~(F.col("received_at") <= cut) | F.col("received_at").isNull()).write.mode("append").parquet(src)
    run_once()
    run_once()
    cols = ["user", "team", "score", "event_ts", "received_at"]
    got = spark.read.parquet(f"{out}/events")
    expected, rejected = game.ingest_with_rejects(log)
    assert 0 < first < got.count()
    assert _rows(got, cols) == _rows(expected, cols)
    assert spark.read.parquet(f"{out}/rejected").count() == rejected.count()
    bad_dates = got.where(F.col("event_date") != F.to_date("event_ts")).count()
    assert bad_dates == 0


def _split_by_time(spark, df, ts_col, path, parts=3):
    """Write ``df`` as ``parts`` files in event-time order, one after another."""
    cuts = df.approxQuantile(ts_col, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    lo = None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(ts_col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(ts_col) <= F.lit(hi))
        yield lambda c=cond: df.where(c).coalesce(1).write.mode("append").parquet(path)
        lo = hi


def test_notice_stream_batches_restart_and_latest(spark):
    from flowmill.plans import messages
    from flowmill.streaming import notices

    root = os.path.join(data_root(), "odd")
    log = load(spark, root, "message_log").where(F.col("msg_ts").isNotNull())
    exam = load(spark, root, "exam_scores")
    base = scratch_path(spark, "notice-test")
    live = f"{base}/tables"
    writes = list(_split_by_time(spark, log.withColumn("_us", F.unix_micros("msg_ts")), "_us",
                                 f"{live}/message_log.parquet"))
    cols = ["window_start", "level", "school_code", "class_code", "subject", "total_score", "scores"]

    def expected(msgs):
        good = messages.decode_notices(msgs.where(F.col("topic") == "school-class")).where("_good")
        return messages.class_score_totals_of(good, exam)

    def run(name, stream):
        notices.class_score_totals_stream(stream, exam, f"{base}/{name}", f"{base}/{name}-ck")
        return notices.final_totals(spark, f"{base}/{name}", exam)

    writes[0]()
    writes[1]()
    early = load(spark, live, "message_log").drop("_us")
    ends = early.where(F.col("topic") == "school-class").groupBy("kpartition").agg(F.max("msg_offset").alias("_end"))
    latest = notices.notice_stream(spark, live, "latest", max_files_per_trigger=1)
    run("all", notices.notice_stream(spark, live, "earliest", max_files_per_trigger=1))
    writes[2]()
    run("all", notices.notice_stream(spark, live, "earliest", max_files_per_trigger=1))
    got = run("all", notices.notice_stream(spark, live, "earliest", max_files_per_trigger=1))
    assert _rows(got, cols) == _rows(expected(log), cols)

    fresh = (log.join(ends, "kpartition", "left")
             .where(F.col("_end").isNull() | (F.col("msg_offset") > F.col("_end"))).drop("_end"))
    assert _rows(run("latest", latest), cols) == _rows(expected(fresh), cols)
    rejected = spark.read.parquet(f"{base}/all/rejected").count()
    assert rejected == messages.notice_rejects(log.where(F.col("topic") == "school-class")).count()


def test_panes_with_late_rows_are_late_whatever_their_score(spark):
    """Made-up lines: a late row with a negative score, a pane without late rows and one still open."""
    base, hour = scratch_path(spark, "panes-test"), 1_772_323_200
    lines = [("a", 5, hour, hour + 9), ("a", -2, hour + 60, hour + 3700), ("b", 1, hour, hour + 5), ("c", 1, hour + 3700, hour + 3705)]
    log = spark.createDataFrame([(f"u_{t},{t},{s},{at * 1000},x", got) for t, s, at, got in lines], "line string, got long")
    log.select("line", F.timestamp_seconds("got").alias("received_at")).coalesce(1).write.parquet(f"{base}/log")
    game_streams.team_panes_stream(read_stream(spark, f"{base}/log", GAME_LOG_SCHEMA), f"{base}/out", f"{base}/checkpoint")
    panes = game_streams.team_panes(spark.read.parquet(f"{base}/out"))
    assert {r.team: r.timing for r in panes.collect()} == {"a": "late", "b": "on_time", "c": "early"}


def test_late_lines_count_after_a_restart(spark):
    """Three made-up deliveries, the last one with events a month old; the job stops in between."""
    base = scratch_path(spark, "late-test")
    at = lambda day, s: f"{1_772_323_200_000 + day * 86_400_000 + s * 1000}"
    deliveries = [[f"u{i % 3}_a,a,{i},{at(31, 40 * i)},x" for i in range(20)], [f"u1_a,a,7,{at(33, 0)},x"],
                  [f"u{i % 3}_a,a,{i},{at(1, 40 * i)},x" for i in range(9)] + [f"u1_a,a,5,{at(31, 900)},x"]]
    jobs = [(game_streams.leaderboard_stream, game_streams.leaderboard, game.leaderboard_totals_of),
            (game_streams.tumbling_stats_stream, game_streams.tumbling_stats, game.team_tumbling_stats_of),
            (game_streams.sliding_totals_stream, game_streams.sliding_totals, game.team_sliding_totals_of),
            (game_streams.sessions_stream, game_streams.sessions, lambda e: game.user_sessions_of(game.activity_cells(e))),
            (game_streams.spam_filter_stream, game_streams.spam_filtered_scores,
             lambda e: game.spam_filtered_scores_of(game.window_user_totals(e))[0])]
    for lines in deliveries:
        rows = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("received_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(f"{base}/log")
        for n, (stream, _, _) in enumerate(jobs):
            stream(read_stream(spark, f"{base}/log", GAME_LOG_SCHEMA), f"{base}/out{n}", f"{base}/checkpoint{n}")
    events = game.parse_game_log(spark.read.parquet(f"{base}/log")).where("_good")
    for n, (_, result, batch) in enumerate(jobs):
        want = batch(events)
        assert _rows(result(spark.read.parquet(f"{base}/out{n}")), want.columns) == _rows(want, want.columns)


def test_latest_finds_what_arrived_during_a_stop(spark):
    from flowmill.streaming import words

    base = scratch_path(spark, "latest-test")
    schema = "topic string, kpartition int, msg_offset long, msg_key binary, msg_value binary, msg_ts timestamp"

    def deliver(offset, text):
        row = spark.createDataFrame([("words", 0, offset, None, text.encode(), None)], schema)
        row.withColumn("msg_ts", F.timestamp_seconds(F.lit(1_772_323_200))).coalesce(1).write.mode("append").parquet(
            f"{base}/message_log.parquet")
        msgs = words.message_stream(spark, base, start="latest", offsets=f"{base}/offsets")
        if text != "stopped":
            words.windowed_word_count_stream(msgs, f"{base}/out", f"{base}/checkpoint")

    for offset, text in enumerate(["old", "new", "stopped", "again"]):
        deliver(offset, text)
    got = words.windowed_word_count(spark.read.parquet(f"{base}/out")).select("word").collect()
    assert sorted(r.word for r in got) == ["again", "new", "stopped"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_address_states_over_batches_match_a_plain_walk(spark, folder):
    from flowmill.streaming import states

    events = messages.fsm_event_decode(spark, os.path.join(data_root(), folder)).dropna().cache()
    rows = sorted(events.collect(), key=lambda r: (r.event_ts, r.kpartition, r.msg_offset))
    want = {}
    for r in rows:
        state, done, alerts, n, _ = want.get(r.address, ("Initial", 0, 0, 0, None))
        after = messages.TRANSITIONS[state].get(r.symbol)
        end = after == "Terminal"
        want[r.address] = "Initial" if end else after or state, done + end, alerts + (after is None), n + 1, r.event_ts
    cut, found = rows[len(rows) // 2].event_ts, {}
    first = states.advance(events.where(F.col("event_ts") < cut))
    for part in (first, states.advance(events.where(F.col("event_ts") >= cut), first)):  # later standings replace earlier ones
        found |= {r.address: (messages.STATES[r.state], r.completed, r.alerts, r.events, r.last_ts) for r in part.collect()}
    assert found == want
