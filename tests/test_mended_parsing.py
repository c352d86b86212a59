"""Parsers, lookups and the loan table on rows made up to be awkward."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowmill.functions.parse import parse_amount_lines, parse_game_lines
from flowmill.functions.text import alnum_tokens
from flowmill.operators.joins import lookup
from flowmill.plans import loans


def test_short_game_lines_have_no_team(spark):
    got = parse_game_lines(spark.createDataFrame([("x",), ("\x01 u , t ,5,1000",)], "line string")).select("user", "team", "_good")
    assert sorted(map(tuple, got.collect()), key=str) == [("u", "t", True), ("x", None, False)]


def test_amounts_end_with_their_last_digit(spark):
    lines = ["a,b,IN,100", "a,b,IN,100\n", "a,b,IN,100\r", "a,b,IN,1,2026-01-01\n"]
    got = parse_amount_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r.line for r in got.where("_good").collect()] == lines[:1]


def test_lookup_keeps_nulls_of_matched_rows(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    names = spark.createDataFrame([(1, "a"), (2, None)], "k int, name string")
    assert sorted(map(tuple, lookup(facts, names, "k", {"name": "?"}).collect())) == [(1, "a"), (2, None), (3, "?")]


def test_superscripts_end_a_word(spark):
    assert spark.createDataFrame([("waves² 42",)], "t string").select(alnum_tokens("t")).first()[0] == ["waves", "42"]


def test_a_late_change_does_not_revive_a_deleted_loan(spark):
    schema = ("loan_id long, op string, seq long, changed_at timestamp, account_id long, amount double, apr double, "
              "edf double, term_days int")
    row = lambda loan, op, seq: (loan, op, seq, None, 1, float(seq), None, 0.1, 30)
    first, second = [row(1, "+I", 1), row(1, "-D", 5), row(2, "+I", 2)], [row(1, "+U", 3), row(2, "+U", 6)]
    frame = lambda rows: spark.createDataFrame(rows, schema)
    stored = loans.refresh_last_changes(loans.last_changes(frame(first)), frame(second))
    assert [(r.loan_id, r.last_seq) for r in loans.live_loans(stored).collect()] == [(2, 6)]
    assert loans.live_loans(stored).exceptAll(loans.live_loans(frame(first + second))).count() == 0
