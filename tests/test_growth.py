"""Jobs whose intermediate data must not outgrow their input, against plain computations."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from flowmill.plans import game, messages
from flowmill.session import scratch_path
from flowmill.streaming import game as game_streams
from flowmill.streaming import running
from flowmill.streaming.runner import read_stream
from flowmill.sources.tables import GAME_LOG_SCHEMA


@pytest.fixture(scope="module")
def log(spark):
    """A made-up game log: one busy user and many others."""
    rng, path, begin = random.Random(5), scratch_path(spark, "growth-log"), 1_772_323_200_000
    lines = [(f"{'u0' if i % 3 else f'u{rng.randrange(90)}'},t{i % 2},{rng.randrange(20)},{begin + rng.randrange(90_000)},x", i) for i in range(900)]
    spark.createDataFrame(lines, "line string, at long").select("line", F.timestamp_seconds(F.col("at") + begin // 1000).alias("received_at")).write.parquet(path)
    return path


@pytest.mark.parametrize("pick,view", [("n % 100 = 0", running.count_groups), (running.window_ends(), running.count_windows)])
def test_tables_with_a_row_per_user_are_not_broadcast(spark, log, capsys, pick, view):
    out = scratch_path(spark, "growth-running")
    running.running_rows_stream(read_stream(spark, log, GAME_LOG_SCHEMA), "user", pick, out, f"{out}/checkpoint")
    found = view(spark, out)
    assert found.count() > 0
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_state_machine_sums_up_two_addresses_a_chunk(spark):
    rng = random.Random(4)
    rows = [(0 if i % 2 else rng.randrange(40), i % 3, i, i // 5, rng.choice("abcdeg")) for i in range(2000)]
    chunk = pd.DataFrame([(7, *r) for r in sorted(rows)], columns=["chunk", "address", "kpartition", "msg_offset", "ts", "symbol"])
    summaries = pd.concat(messages._edge_summaries(iter([chunk[:700], chunk[700:]])))
    assert summaries.address.tolist() == [0, 39]
    want, states = [], {}
    for address, kpartition, offset, _, symbol in sorted(rows, key=lambda r: (r[0], r[3], r[1], r[2])):
        at = states.get(address, "Initial")
        states[address] = messages.step(at, symbol) or at
        if messages.step(at, symbol) is None:
            want.append((address, kpartition, offset, at, symbol))
    events = spark.createDataFrame(rows, "address int, kpartition int, msg_offset long, ts long, symbol string").withColumn("event_ts", F.timestamp_seconds("ts"))
    got = messages.fsm_alerts_of(events, partitions=9).select("address", "kpartition", "msg_offset", "state", "symbol").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_sliding_windows_store_one_row_a_pane(spark, log):
    out = scratch_path(spark, "growth-sliding")
    events = game.parse_game_log(spark.read.parquet(log)).where("_good")
    game_streams.sliding_totals_stream(read_stream(spark, log, GAME_LOG_SCHEMA), out, f"{out}-checkpoint")
    stored = spark.read.parquet(out)
    assert stored.count() == events.select("team", F.floor(F.unix_millis("event_ts") / 500)).distinct().count()
    plain = events.groupBy(F.window("event_ts", "2500 milliseconds", "500 milliseconds").start.alias("window_start"), "team").agg(F.sum("score").alias("total_score"))
    want = sorted(map(tuple, plain.collect()))
    for got in (game_streams.sliding_totals(stored), game.windows_of_panes(game.pane_totals(events), span=3)):
        assert sorted(map(tuple, got.collect())) == want


def test_sliding_windows_spread_over_more_tasks_as_the_log_grows(spark, log, monkeypatch):
    root = scratch_path(spark, "growth-tasks")
    spark.read.parquet(log).write.parquet(f"{root}/game_log.parquet")
    want = sorted(map(tuple, game.team_sliding_totals(spark, root).collect()))
    monkeypatch.setattr(game, "TASK_ROWS", 10)
    for got in (game.team_sliding_totals(spark, root), game_streams.sliding_totals(game.pane_totals(game.game_events(spark, root)))):
        assert got.rdd.getNumPartitions() > 20  # more than the session's shuffle partitions
        assert sorted(map(tuple, got.collect())) == want


def test_keyed_load_shuffles_a_line_once(spark, capsys):
    """The first line of a key is found by arrival and text; team and score are read from it afterwards."""
    lines = [("u,a,1,1000", 5), ("u, b,2,1000", 5), (" u ,c,3,1000", 9), ("u,a,1,1000", 5), (",,4,2000", 1),
             ("v,e,6,3000", 0), ("v,d,5,3000", None), ("v,f,x,3000", 0), (None, 0), ("", None)]
    log = spark.createDataFrame(lines, "line string, at long").select("line", F.timestamp_seconds("at").alias("received_at"))
    added = game.load_new_keys(log)[0]
    assert added.columns == ["user", "event_ts", "team", "score", "received_at"]
    found = added.select("user", F.unix_seconds("event_ts"), "team", "score", F.unix_seconds("received_at")).collect()
    assert sorted(map(tuple, found)) == [("", 2, "", 4, 1), ("u", 1, "b", 2, 5), ("v", 3, "d", 5, None)]
    capsys.readouterr()
    added.explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "partial_" in line]
    assert shuffled and not any("team" in line or "score" in line for line in shuffled)
