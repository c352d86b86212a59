"""Jobs without a SQL statement, checked against plain Python versions."""

from __future__ import annotations

import json
import os
import struct

import numpy as np
import pandas as pd
import pytest

from flowmill.plans import exams, loans, messages, web
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def _pq(folder, name):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


def _fsm_expected(folder):
    m = _pq(folder, "message_log")
    m = m[m.topic == "fsm-events"]
    rows = []
    for r in m.itertuples(index=False):
        v = r.msg_value
        if v is None or len(v) != 8:
            continue
        addr, ordinal = struct.unpack("<ii", v)
        if not 0 <= ordinal <= 6:
            continue
        rows.append((r.kpartition, r.msg_offset, addr, "abcdefg"[ordinal], r.msg_ts, v))
    return pd.DataFrame(rows, columns=["kpartition", "msg_offset", "address", "symbol", "event_ts", "raw"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_fsm_decode_and_round_trip(spark, folder):
    root = os.path.join(data_root(), folder)
    exp = _fsm_expected(folder)
    got = messages.fsm_event_decode(spark, root)
    g = got.toPandas()
    assert sorted(zip(g.kpartition, g.msg_offset, g.address, g.symbol)) == \
        sorted(zip(exp.kpartition, exp.msg_offset, exp.address, exp.symbol))
    back = messages.encode_fsm(got).select("kpartition", "msg_offset", "msg_value").toPandas()
    raw = {(k, o): bytes(v) for k, o, v in zip(exp.kpartition, exp.msg_offset, exp.raw)}
    assert all(bytes(v) == raw[(k, o)] for k, o, v in zip(back.kpartition, back.msg_offset, back.msg_value))


@pytest.mark.parametrize("folder", FOLDERS)
def test_fsm_alerts_match_sequential_machine(spark, folder):
    root = os.path.join(data_root(), folder)
    exp = _fsm_expected(folder).sort_values(["address", "event_ts", "kpartition", "msg_offset"])
    alerts = []
    for addr, g in exp.groupby("address"):
        s = "Initial"
        for r in g.itertuples(index=False):
            nxt = messages.step(s, r.symbol)
            if nxt is None:
                alerts.append((r.kpartition, r.msg_offset, s, r.symbol))
            else:
                s = nxt
    got = messages.fsm_alerts(spark, root).toPandas()
    assert sorted(zip(got.kpartition, got.msg_offset, got.state, got.symbol)) == sorted(alerts)


def test_fsm_alert_example(spark):
    rows = [(1, 0, i, pd.Timestamp("2026-03-01") + pd.Timedelta(seconds=i), s)
            for i, s in enumerate(["a", "g", "b", "e", "g"])]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["address", "kpartition", "msg_offset", "event_ts", "symbol"]))
    df = df.selectExpr("cast(address as int) address", "cast(kpartition as int) kpartition", "msg_offset",
                       "cast(event_ts as timestamp) event_ts", "symbol")
    got = messages.fsm_alerts_of(df).collect()
    assert [(r.state, r.symbol) for r in got] == [("W", "g")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_compare_and_set_matches_sequential(spark, folder):
    root = os.path.join(data_root(), folder)
    ch = _pq(folder, "loan_changes").drop_duplicates(subset=["seq"]).sort_values("seq")
    img_cols = loans.IMAGE
    state, expected = {}, {}

    def img(r):
        return tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in img_cols)

    for r in ch.itertuples(index=False):
        cur = state.get(r.loan_id)
        if r.op == "+I":
            if cur is None:
                state[r.loan_id] = img(r)
        elif r.op == "-U":
            expected[r.loan_id] = img(r)
        elif r.op == "+U":
            exp_img = expected.pop(r.loan_id, None)
            if exp_img is not None and cur is not None and cur == exp_img:
                state[r.loan_id] = img(r)
        elif r.op == "-D":
            if cur is not None and cur == img(r):
                del state[r.loan_id]
    got = loans.loan_compare_and_set(spark, root).toPandas()
    got_map = {r.loan_id: img(r) for r in got.itertuples(index=False)}
    assert got_map == state


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_portfolio_risk_against_monte_carlo(spark, folder):
    root = os.path.join(data_root(), folder)
    book = loans.loan_book(spark, root).where("apr is not null").toPandas()
    t = np.minimum(book.term_days.values, 365) / 365.0
    p = 1 - (1 - book.edf.values) ** t
    a, r = book.amount.values, book.apr.values
    exp_loss = float((p * a * (1 + r * t) - (1 - p) * a * r * t).sum())
    rng = np.random.default_rng(7)
    draws = rng.random((400_000, len(a))) < p
    losses = np.where(draws, a * (1 + r * t), -a * r * t).sum(axis=1)
    q = np.quantile(losses, 0.95)
    got = loans.portfolio_risk(spark, root).collect()[0]
    assert got.loans == len(book)
    assert got.expected_loss == pytest.approx(exp_loss, rel=1e-6)
    assert abs(got.var95 - q) <= 0.05 * abs(q)


def _exact_quantile(w, p, base, confidence=0.95, cells=400):
    """Quantile of base + sum(w_i D_i) by dynamic programming on a fine lattice."""
    step = np.abs(w).min() / cells
    m = np.rint(w / step).astype(np.int64)
    lo = np.minimum(m, 0).sum()
    dist = np.zeros(np.abs(m).sum() + 1)
    dist[-lo] = 1.0
    for mi, pi in zip(m, p):
        moved = np.roll(dist, mi)
        dist = dist * (1 - pi) + moved * pi
    cdf = np.cumsum(dist)
    return base + (np.searchsorted(cdf, confidence - 1e-12) + lo) * step


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_portfolio_risk_against_exact_distribution(spark, folder):
    root = os.path.join(data_root(), folder)
    book = loans.loan_book(spark, root).where("apr is not null").toPandas()
    t = np.minimum(book.term_days.values, 365) / 365.0
    p = 1 - (1 - book.edf.values) ** t
    a, r = book.amount.values, book.apr.values
    q = _exact_quantile(a * (1 + 2 * r * t), p, -(a * r * t).sum())
    got = loans.portfolio_risk(spark, root).collect()[0]
    assert abs(got.var95 - q) <= 0.01 * abs(q)


@pytest.mark.parametrize("seed", [1, 2])
def test_loss_quantile_with_likely_defaults(spark, seed):
    """A made-up book mixing rare, likely and certain defaults and a negative amount."""
    rng = np.random.default_rng(seed)
    n = 60
    amount = rng.uniform(500, 50_000, n)
    amount[0] = -2_000.0
    pd_ = np.concatenate([rng.uniform(0, 0.05, 40), rng.uniform(0.3, 0.95, 18), [1.0, 0.5]])
    apr = rng.uniform(0.01, 0.2, n)
    t = rng.uniform(0.1, 1.0, n)
    terms = spark.createDataFrame(
        pd.DataFrame({"loan_id": np.arange(n), "amount": amount, "apr": apr, "t": t, "pd": pd_})).repartition(3)
    q = _exact_quantile(amount * (1 + 2 * apr * t), pd_, -(amount * apr * t).sum())
    got = loans.loss_quantile(terms)
    assert abs(got - q) <= 0.005 * abs(q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_rank_error(spark, folder):
    from flowmill.plans import game
    root = os.path.join(data_root(), folder)
    ev = game.game_events(spark, root).select("team", "score").toPandas()
    got = game.team_score_quantiles(spark, root).toPandas()
    for team, g in got.groupby("team"):
        s = np.sort(ev[ev.team == team].score.values)
        n = len(s)
        for qi, val in zip(g.quantile_index, g.score):
            target = 1 + qi * (n - 1) / 4
            lo = np.searchsorted(s, val, "left") + 1
            hi = np.searchsorted(s, val, "right")
            assert lo <= hi, "value must be an actual score"
            if qi == 0:
                assert val == s[0]
            elif qi == 4:
                assert val == s[-1]
            else:
                dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
                assert dist <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_per_country(spark, folder):
    root = os.path.join(data_root(), folder)
    v = _pq(folder, "web_visits")
    got = web.visit_sample_per_country(spark, root).toPandas()
    again = web.visit_sample_per_country(spark, root).toPandas()
    key = list(got.columns)
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, again[key].values.tolist()))
    sizes = v.groupby("country_code").size()
    got_sizes = got.groupby("country_code").size()
    for c, n in sizes.items():
        assert got_sizes.get(c, 0) == min(5, n)
    # every drawn row exists in the input at least as often as drawn
    src = v.astype(str).value_counts()
    drawn = got.astype(str)[v.columns].value_counts()
    for row, cnt in drawn.items():
        assert src.get(row, 0) >= cnt


@pytest.mark.parametrize("folder", FOLDERS)
def test_exam_json_round_trip(spark, folder):
    root = os.path.join(data_root(), folder)
    got = exams.exam_json_export(spark, root).toPandas()
    src = _pq(folder, "exam_scores")
    assert len(got) == len(src)
    fields = {"dataId", "schoolCode", "schoolName", "classCode", "studentCode", "subject", "score",
              "examTime", "timestamp"}
    for k, v in zip(got.msg_key, got.msg_value):
        obj = json.loads(v)
        assert set(obj) == fields
        assert str(obj["dataId"]) == k
