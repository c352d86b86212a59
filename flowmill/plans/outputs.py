"""Publishing job results in their output layouts.

Each ``publish_*`` function runs a job over a table folder and writes its
outputs below ``out``, replacing earlier output: per-window folders, one
folder per route or bucket, side outputs beside the main result, keyed
message folders and delimited text.  Keyed tables get a new snapshot instead, so
readers of the last one are not disturbed; what a job refuses lies beside them.  ``python -m flowmill.plans.outputs JOB
ROOT OUT`` runs one of them.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.plans import accounts, exams, game, graphs, loans, messages, text, tpch, web
from flowmill.sources.files import route_to_folders, write_delimited, write_per_window
from flowmill.sources.keyed import KeyedTable
from flowmill.sources.tables import load


def publish_hourly_team_scores(spark: SparkSession, root: str, out: str,
                               start: datetime = game.HOURLY_START, stop: datetime = game.HOURLY_STOP) -> None:
    """One folder per hourly window, named by its bounds, for events inside (start, stop)."""
    write_per_window(game.hourly_team_scores_of(game.game_events(spark, root), start, stop), out)


def publish_subject_routes(spark: SparkSession, root: str, out: str) -> None:
    """Every score row in the folder of its route (its subject, or ``unknown``)."""
    route_to_folders(exams.route_subjects(exams.scores(spark, root)), out, "route")


def publish_score_buckets(spark: SparkSession, root: str, out: str) -> None:
    """Every score row with a score in the folder of its bucket (a tenth of the scale)."""
    s = exams.scores(spark, root).where(F.col("score").isNotNull())
    route_to_folders(s.withColumn("bucket", exams.bucket_of()), out, "bucket")


def publish_spam_filtered_team_scores(spark: SparkSession, root: str, out: str) -> None:
    """Team totals without spammers in ``totals``; the spammers per window in ``spammers``."""
    totals, spammers = game.spam_filtered_scores_of(game.window_user_totals(game.game_events(spark, root)))
    totals.write.mode("overwrite").parquet(f"{out}/totals")
    spammers.write.mode("overwrite").parquet(f"{out}/spammers")


def publish_kmeans(spark: SparkSession, root: str, out: str) -> None:
    """Final assignment in ``assignment``; the final centers as a side output in ``centers``."""
    assignment, centers = graphs.kmeans_run(spark, root)
    assignment.write.mode("overwrite").parquet(f"{out}/assignment")
    graphs.final_centers(spark, centers).write.mode("overwrite").parquet(f"{out}/centers")


def publish_exam_messages(spark: SparkSession, root: str, out: str) -> None:
    """The exam rows as a folder of keyed JSON messages (``msg_key``, ``msg_value``)."""
    exams.exam_json_export(spark, root).write.mode("overwrite").parquet(out)


def publish_complete_visits(spark: SparkSession, root: str, out: str) -> None:
    """Visits with no empty field, and the empty-field counts beside them."""
    visits = load(spark, root, "web_visits")
    web.rows_without_empty_fields(visits).write.mode("overwrite").parquet(f"{out}/complete")
    web.empty_field_counts(visits).write.mode("overwrite").parquet(f"{out}/empty_counts")


def publish_unvisited_pages(spark: SparkSession, root: str, out: str) -> None:
    write_delimited(web.unvisited_pages(spark, root), out, "|")


def publish_returned_revenue(spark: SparkSession, root: str, out: str) -> None:
    write_delimited(tpch.returned_revenue(spark, root), out, "|")


def table_in(spark: SparkSession, path: str, like: DataFrame, keys: list[str]) -> KeyedTable:
    """The keyed table of a folder, created for rows like the given ones if there is none."""
    try:
        return KeyedTable(spark, path)
    except FileNotFoundError:
        return KeyedTable.create(spark, path, like.schema, keys)


def publish_account_dml(spark: SparkSession, root: str, out: str) -> None:
    """The accounts as a keyed table, then its updates and deletes as a second snapshot."""
    loaded = load(spark, root, "accounts").select("account_id", "owner_name", "balance", "status")
    table = table_in(spark, f"{out}/accounts", loaded, ["account_id"])
    table.replace(loaded)
    table.replace(accounts.account_dml_of(table.read()))


def publish_balances(spark: SparkSession, root: str, out: str) -> None:
    """Balances as a new snapshot, and the batches that failed with the accounts they name wrongly."""
    balances, failed = accounts.apply_balance_batches(load(spark, root, "accounts"), accounts.transactions(spark, root))
    table_in(spark, f"{out}/balances", balances, ["account_id"]).replace(balances)
    failed.write.mode("overwrite").parquet(f"{out}/failed_batches")


def publish_loan_book(spark: SparkSession, root: str, out: str) -> None:
    book = loans.loan_book(spark, root)
    table_in(spark, f"{out}/loans", book, ["loan_id"]).replace(book)


def publish_conditional_loans(spark: SparkSession, root: str, out: str) -> None:
    """The loans that conditional writes lead to, and the changes that did not meet what they expected."""
    result = loans.compare_and_set(load(spark, root, "loan_changes")).checkpoint()
    live = result.where("kind = 'live'").select("loan_id", *loans.IMAGE)
    table_in(spark, f"{out}/loans", live, ["loan_id"]).replace(live)
    result.where("kind = 'rejected'").drop("kind").write.mode("overwrite").parquet(f"{out}/rejected")


def publish_game_events(spark: SparkSession, root: str, out: str) -> None:
    """Game lines loaded into a table keyed by user and event time; refused and unreadable lines beside it.

    A second load finds the keys of the first taken and refuses all of its lines.
    """
    log = load(spark, root, "game_log")
    table = table_in(spark, f"{out}/events", game.load_new_keys(log)[0], ["user", "event_ts"])
    added, refused, rejected = game.load_new_keys(log, table.read())
    refused.write.mode("overwrite").parquet(f"{out}/refused")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    table.append(added)


def publish_long_tokens(spark: SparkSession, root: str, out: str) -> None:
    """Counts of short words in ``counted``, long words in ``rejected``."""
    counts = text.long_token_side_output(spark, root).checkpoint()
    for route in ("counted", "rejected"):
        counts.where(counts.route == route).drop("route").write.mode("overwrite").parquet(f"{out}/{route}")


def publish_ingested(spark: SparkSession, root: str, out: str) -> None:
    """Typed game events, class notices and state-machine events, each with a quarantine of what cannot be read."""
    notices, events = messages.topic(spark, root, "school-class"), messages.decode_fsm(messages.topic(spark, root, "fsm-events"))
    good, bad = game.ingest_with_rejects(load(spark, root, "game_log"))
    for name, rows, rejected in (
            ("game_events", good, bad),
            ("class_notices", messages.school_class_notice_decode(spark, root), messages.notice_rejects(notices)),
            ("fsm_events", messages.fsm_event_decode(spark, root),
             events.where("not _good").select("kpartition", "msg_offset", "msg_value"))):
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        rejected.write.mode("overwrite").parquet(f"{out}/{name}_rejected")


PUBLISHERS = {
    "account_dml": publish_account_dml,
    "account_balance_update": publish_balances,
    "loan_book": publish_loan_book,
    "loan_compare_and_set": publish_conditional_loans,
    "game_event_keyed_load": publish_game_events,
    "long_token_side_output": publish_long_tokens,
    "ingest": publish_ingested,
    "hourly_team_scores": publish_hourly_team_scores,
    "subject_routing": publish_subject_routes,
    "score_buckets": publish_score_buckets,
    "spam_filtered_team_scores": publish_spam_filtered_team_scores,
    "kmeans": publish_kmeans,
    "exam_json_export": publish_exam_messages,
    "visit_empty_fields": publish_complete_visits,
    "unvisited_pages": publish_unvisited_pages,
    "returned_revenue": publish_returned_revenue,
}


def _main(argv: list[str] | None = None) -> None:
    from flowmill.session import build_session
    parser = argparse.ArgumentParser(description="Run a job over a table folder and publish its outputs.")
    parser.add_argument("job", choices=sorted(PUBLISHERS))
    parser.add_argument("root", help="folder of <table>.parquet inputs")
    parser.add_argument("out", help="output folder (replaced)")
    parser.add_argument("--start", help="hourly_team_scores: exclusive start, ISO time")
    parser.add_argument("--stop", help="hourly_team_scores: exclusive stop, ISO time")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "hourly_team_scores":
        start = datetime.fromisoformat(args.start) if args.start else game.HOURLY_START
        stop = datetime.fromisoformat(args.stop) if args.stop else game.HOURLY_STOP
        publish_hourly_team_scores(spark, args.root, args.out, start, stop)
    else:
        PUBLISHERS[args.job](spark, args.root, args.out)


if __name__ == "__main__":
    _main()
