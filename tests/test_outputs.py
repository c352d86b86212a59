"""Published outputs read back equal to the jobs' results."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowmill.plans import accounts, exams, game, loans, messages, outputs, tpch, web
from flowmill.session import scratch_path
from flowmill.sources.keyed import KeyedTable
from flowmill.sources.tables import load
from tests.conftest import data_root


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(data_root(), "odd")


def test_hourly_windows_named_by_bounds(spark, odd_root):
    out = scratch_path(spark, "hourly")
    outputs.publish_hourly_team_scores(spark, odd_root, out)
    back = spark.read.parquet(out)
    cols = ["window_start", "window_end", "team", "total_score"]
    assert _rows(back, cols) == _rows(game.hourly_team_scores(spark, odd_root), cols)
    label = F.concat(F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("--"),
                     F.date_format("window_end", "yyyy-MM-dd'T'HH:mm:ss.SSS"))
    assert back.where(F.col("window") != label).count() == 0


def test_routes_and_buckets_in_own_folders(spark, odd_root):
    out = scratch_path(spark, "routes")
    outputs.publish_subject_routes(spark, f"{odd_root}", f"{out}/routes")
    outputs.publish_score_buckets(spark, odd_root, f"{out}/buckets")
    routes = spark.read.parquet(f"{out}/routes")
    assert _rows(routes, ["data_id", "subject", "route"]) == \
        _rows(exams.subject_routing(spark, odd_root), ["data_id", "subject", "route"])
    buckets = spark.read.parquet(f"{out}/buckets").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    cols = ["bucket", "rows", "min_score", "max_score"]
    assert _rows(buckets, cols) == _rows(exams.score_buckets(spark, odd_root), cols)


def test_messages_and_delimited(spark, odd_root):
    out = scratch_path(spark, "text")
    outputs.publish_exam_messages(spark, odd_root, f"{out}/messages")
    msgs = spark.read.parquet(f"{out}/messages")
    assert _rows(msgs, ["msg_key", "msg_value"]) == \
        _rows(exams.exam_json_export(spark, odd_root), ["msg_key", "msg_value"])
    outputs.publish_returned_revenue(spark, odd_root, f"{out}/revenue")
    want = tpch.returned_revenue(spark, odd_root)
    back = spark.read.option("sep", "|").schema(want.schema).csv(f"{out}/revenue")
    assert _rows(back, want.columns) == _rows(want, want.columns)
    outputs.publish_complete_visits(spark, odd_root, f"{out}/visits")
    complete = spark.read.parquet(f"{out}/visits/complete")
    visits = load(spark, odd_root, "web_visits")
    assert _rows(complete, visits.columns) == _rows(web.rows_without_empty_fields(visits), visits.columns)


def test_a_keyed_table_from_creation_to_end(spark):
    path = scratch_path(spark, "keyed")
    row = lambda *rows: spark.createDataFrame(rows, "id long, at int, name string")
    table = KeyedTable.create(spark, path, row((1, 1, "a")).schema, ["id"])
    assert table.read().count() == 0
    with pytest.raises(FileExistsError):
        KeyedTable.create(spark, path, table.schema, ["id"])
    refused = table.load(row((1, 2, "later"), (1, 1, "first"), (2, 5, "b"), (2, 5, "b"), (None, 0, "no key")), ["at"])
    assert _rows(refused, ["name"]) == {("later",): 1, ("b",): 1, ("no key",): 1}
    before = table.read()
    assert _rows(table.load(row((2, 0, "taken"), (3, 0, "c")), ["at"]), ["id", "name"]) == {(2, "taken"): 1}
    again = KeyedTable(spark, path)
    again.replace(again.read().where("id > 1"))
    assert _rows(table.read(), ["name"]) == {("b",): 1, ("c",): 1} and _rows(before, ["name"]) == {("first",): 1, ("b",): 1}
    again.drop()
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, path)
    assert KeyedTable.create(spark, path, table.schema, ["id"]).read().count() == 0 and before.count() == 2


def test_keyed_tables_and_what_they_refuse(spark, odd_root):
    out = scratch_path(spark, "tables")
    for job in ("account_dml", "account_balance_update", "loan_book", "loan_compare_and_set", "game_event_keyed_load", "game_event_keyed_load"):
        outputs.PUBLISHERS[job](spark, odd_root, f"{out}/{job}")
    for name, want in (("account_dml/accounts", accounts.account_dml), ("account_balance_update/balances", accounts.account_balance_update),
                       ("loan_book/loans", loans.loan_book), ("loan_compare_and_set/loans", loans.loan_compare_and_set),
                       ("game_event_keyed_load/events", game.game_event_keyed_load)):
        want = want(spark, odd_root)
        assert _rows(KeyedTable(spark, f"{out}/{name}").read(), want.columns) == _rows(want, want.columns)
    failed = accounts.apply_balance_batches(load(spark, odd_root, "accounts"), accounts.transactions(spark, odd_root))[1]
    assert spark.read.parquet(f"{out}/account_balance_update/failed_batches").count() == failed.count() > 0
    rejected = loans.compare_and_set(load(spark, odd_root, "loan_changes")).where("kind = 'rejected'")
    assert _rows(spark.read.parquet(f"{out}/loan_compare_and_set/rejected"), ["seq"]) == _rows(rejected, ["seq"])
    lines = spark.read.parquet(f"{out}/game_event_keyed_load/refused", f"{out}/game_event_keyed_load/rejected")
    assert lines.agg(F.sum(F.coalesce("copies", F.lit(1)))).first()[0] == load(spark, odd_root, "game_log").count()
