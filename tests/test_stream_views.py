"""Stream jobs over several deliveries, with late rows and a restart, against the batch jobs."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from flowmill.operators.aggregates import Aggregate, aggregate_by
from flowmill.plans import game, loans, messages, streams
from flowmill.session import scratch_path
from flowmill.sources.tables import EXAM_SCORES_SCHEMA, GAME_LOG_SCHEMA, LOAN_CHANGES_SCHEMA, MESSAGE_LOG_SCHEMA, load
from flowmill.streaming import loans as loan_streams
from flowmill.streaming import digests, running
from flowmill.streaming.runner import read_stream, replay_bounds, replay_topic
from tests.conftest import data_root

LOAN_VIEWS = [
    (loan_streams.loan_totals_stream, loan_streams.loan_totals, loans.account_loan_totals),
    (loan_streams.top_loans_stream, loan_streams.top_loans, loans.top_loans_per_account),
    (loan_streams.loan_watch_stream, loan_streams.loan_watch, loans.large_loan_watch),
]
COUNTS = [
    ("team", running.passes(), running.milestones, game.team_score_milestones),
    ("user", running.window_ends(20, 15), lambda s, o: running.count_windows(s, o, 20, 15),
     lambda s, r: game.count_windows_of(game.game_events(s, r), "user", 20, 15)),
    ("user", "n % 10 = 0", lambda s, o: running.count_groups(s, o, 10), lambda s, r: game.count_trigger_of(game.game_events(s, r), "user", 10)),
]


def rows(df, columns):
    return Counter(tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.select(columns).collect())


def deliver(spark, table, path, parts, run):
    """Write a table's rows in random order as several files, running the job after every other one and twice at the end."""
    dealt = table.withColumn("_part", F.pmod(F.xxhash64(*table.columns), F.lit(parts)))
    for part in range(parts):
        dealt.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(path)
        if part % 2:
            run()
    run()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("stream,result,batch", LOAN_VIEWS)
def test_loan_views_follow_shuffled_changes(spark, folder, stream, result, batch):
    root, base = os.path.join(data_root(), folder), scratch_path(spark, "loan-views")
    deliver(spark, load(spark, root, "loan_changes"), f"{base}/changes", 5, lambda: stream(
        read_stream(spark, f"{base}/changes", LOAN_CHANGES_SCHEMA, 1), f"{base}/out", f"{base}/checkpoint"))
    want = batch(spark, root)
    assert rows(result(spark, f"{base}/out"), want.columns) == rows(want, want.columns)


def test_top_changelog_takes_back_what_it_gave(spark):
    """Made-up changes: a loan leaves the top list and returns."""
    base, at = scratch_path(spark, "top-loans"), F.timestamp_seconds(F.lit(1_772_323_200))
    steps = [[("+I", 1, 10.0), ("+I", 2, 20.0), ("+I", 3, 5.0)], [("+U", 3, 30.0)], [("-D", 2, 20.0)], [("-D", 3, 30.0), ("-D", 1, 10.0)]]
    held, seen, seq = {}, [], 0
    for batch in steps:
        made = []
        for op, loan, amount in batch:
            seq += 1
            made.append((loan, op, seq, None, 7, amount, None, 0.1, 30))
        spark.createDataFrame(made, LOAN_CHANGES_SCHEMA).withColumn("changed_at", at).coalesce(1).write.mode("append").parquet(f"{base}/changes")
        loan_streams.top_loans_stream(read_stream(spark, f"{base}/changes", LOAN_CHANGES_SCHEMA), f"{base}/out", f"{base}/checkpoint")
    for r in sorted(spark.read.parquet(f"{base}/out/changelog").collect(), key=lambda r: (r.batch_id, r.op[0] == "+")):
        place, loan = (r.account_id, r.position), (r.loan_id, r.amount)
        if r.op[0] == "-":
            assert held.pop(place) == loan
        else:
            assert place not in held
            held[place] = loan
        seen.append(r.op)
    assert held == {} and set(seen) == {"+I", "-U", "+U", "-D"} and loan_streams.top_loans(spark, f"{base}/out").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("key,pick,result,batch", COUNTS)
def test_running_totals_follow_late_events(spark, folder, key, pick, result, batch):
    root, base = os.path.join(data_root(), folder), scratch_path(spark, "running")
    deliver(spark, load(spark, root, "game_log"), f"{base}/log", 3, lambda: running.running_rows_stream(
        read_stream(spark, f"{base}/log", GAME_LOG_SCHEMA, 1), key, pick, f"{base}/out", f"{base}/checkpoint"))
    want = batch(spark, root)
    assert rows(result(spark, f"{base}/out"), want.columns) == rows(want, want.columns)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_join_pairs_each_row_once(spark, folder):
    root, base = os.path.join(data_root(), folder), scratch_path(spark, "window-join")
    scores, notices = load(spark, root, "exam_scores"), load(spark, root, "message_log").where(F.col("topic") == "school-class")
    early = F.xxhash64("data_id") % 3 == 0
    scores.where(early).coalesce(1).write.parquet(f"{base}/scores")

    def run():
        streams.notice_score_pairs(read_stream(spark, f"{base}/notices", MESSAGE_LOG_SCHEMA, 1), read_stream(spark, f"{base}/scores", EXAM_SCORES_SCHEMA, 1),
                                   f"{base}/out", f"{base}/checkpoint")

    deliver(spark, notices, f"{base}/notices", 4, run)
    scores.where(~early | early.isNull()).coalesce(1).write.mode("append").parquet(f"{base}/scores")
    run()
    want = messages.notice_score_window_join(spark, root)
    assert want.count() > 0 and rows(spark.read.parquet(f"{base}/out/pairs"), want.columns) == rows(want, want.columns)


def plain_digests(rows, count, wait):
    found, open_, numbers = [], {}, Counter()
    for r in rows:
        d = open_.get(r.team)
        if d and r.received_at >= d[2] + wait:
            found.append((*open_.pop(r.team)[:3], d[2] + wait, "wait", *d[3:]))
            d = None
        if not d:
            numbers[r.team] += 1
            d = open_[r.team] = [r.team, numbers[r.team], r.received_at, 0, 0]
        d[3] += 1
        d[4] += r.score
        if d[3] == count:
            found.append((*open_.pop(r.team)[:3], r.received_at, "count", *d[3:]))
    return Counter(found + [(*d[:3], d[2] + wait, "wait", *d[3:]) for d in open_.values()])


def test_digests_stay_open_over_a_restart(spark):
    base, root = scratch_path(spark, "digests"), os.path.join(data_root(), "odd")
    log, count, wait = load(spark, root, "game_log"), 7, timedelta(minutes=20)
    cuts = log.withColumn("us", F.unix_micros("received_at")).approxQuantile("us", [0.3, 0.6], 0.0)
    for low, high in zip([0, *cuts], [*cuts, 1e18]):
        at = F.unix_micros("received_at")
        log.where((at > low) & (at <= high)).coalesce(1).write.mode("append").parquet(f"{base}/log")
        digests.score_digest_stream(read_stream(spark, f"{base}/log", GAME_LOG_SCHEMA), f"{base}/out", f"{base}/checkpoint", count, wait)
    rows = game.game_events(spark, root).where("received_at is not null").orderBy("received_at", "event_ts", "user", "score").collect()
    assert Counter(map(tuple, digests.score_digests(spark, f"{base}/out", wait).collect())) == plain_digests(rows, count, wait)


def test_a_replay_goes_on_where_it_stopped(spark):
    base, root = scratch_path(spark, "replay"), os.path.join(data_root(), "sf0.001")
    log = load(spark, root, "message_log")
    bounds = replay_bounds(log, "fsm-events", streams.REPLAY_FROM, streams.REPLAY_TO)
    deliver(spark, log, f"{base}/message_log.parquet", 3, lambda: replay_topic(spark, base, "fsm-events", bounds, f"{base}/out", f"{base}/checkpoint"))
    want = streams.topic_replay(spark, root)
    assert want.count() > 0 and rows(spark.read.parquet(f"{base}/out/messages"), want.columns) == rows(want, want.columns)


def test_a_mergeable_aggregate_sums_up_in_many_tasks(spark):
    tasks = spark.sparkContext.accumulator(0)

    def create():
        tasks.add(1)
        return (0,)

    total = Aggregate(create, lambda s, rows: (s[0] + int(rows["v"].sum()),), lambda a, b: (a[0] + b[0],), lambda s: (s[0],), "part long", "total long")
    frame = spark.range(4000).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("k"), F.col("id").alias("v")).repartition(6)
    got = aggregate_by(frame, ["k"], total).collect()
    assert {r.k: r.total for r in got} == {"hot": sum(i for i in range(4000) if i % 3), None: sum(range(0, 4000, 3))} and tasks.value >= 12
