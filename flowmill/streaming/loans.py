"""Loan views kept up to date from the change feed.

Changes arrive in any order, some of them twice.  Each micro-batch compares the
last change of the loans it names with the one stored before; the old image is
taken back and the new one added.  All views follow from these differences.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.plans.loans import WATCH_CUT, last_changes, live_loans, top_loans_of
from flowmill.sources.tables import LOAN_CHANGES_SCHEMA, table_path
from flowmill.streaming.runner import read_stream, run_available, stored_rows

_LAST = "loan_id long, op string, account_id long, amount double, seq long, batch_id long"
_MOVES = "account_id long, loan_id long, seq long, amount double, sign int, batch_id long"
_TOP = "op string, account_id long, position int, loan_id long, amount double, batch_id long"


def loan_change_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(root, "loan_changes"), LOAN_CHANGES_SCHEMA, max_files_per_trigger)


def _store_moves(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Store what the changes of a micro-batch take from accounts (``sign`` -1) and give to them (1)."""
    new = last_changes(batch).select("loan_id", "op", "account_id", "amount", "seq")
    stored = stored_rows(spark, f"{out}/last", _LAST).where(F.col("batch_id") < batch_id)
    old = (stored.join(new.select("loan_id"), "loan_id", "left_semi").groupBy("loan_id")
           .agg(F.max_by(F.struct("op", "account_id", "amount", "seq"), "seq").alias("old")))
    changed = new.join(old, "loan_id", "left").where(F.col("old").isNull() | (F.col("seq") > F.col("old.seq")))
    changed.write.mode("overwrite").parquet(f"{out}/changed/batch_id={batch_id}")
    changed = spark.read.schema(changed.schema).parquet(f"{out}/changed/batch_id={batch_id}")
    changed.drop("old").write.mode("overwrite").parquet(f"{out}/last/batch_id={batch_id}")
    given = changed.where("op <> '-D'").select("account_id", "loan_id", "seq", "amount", F.lit(1).alias("sign"))
    taken = changed.where("old.op <> '-D'").select("old.account_id", "loan_id", "seq", "old.amount", F.lit(-1).alias("sign"))
    given.unionByName(taken).write.mode("overwrite").parquet(f"{out}/moves/batch_id={batch_id}")


def loan_totals_stream(changes: DataFrame, out: str, checkpoint: str) -> None:
    """Number and sum of each account's live loans, as differences of every micro-batch."""
    spark = changes.sparkSession
    exact = F.col("amount").cast("decimal(28,8)") * F.col("sign")  # what is taken back cancels out

    def total(batch: DataFrame, batch_id: int) -> None:
        _store_moves(spark, batch, batch_id, out)
        moves = stored_rows(spark, f"{out}/moves", _MOVES).where(F.col("batch_id") == batch_id)
        (moves.groupBy("account_id").agg(F.sum("sign").alias("loans"), F.sum(exact).cast("decimal(38,8)").alias("amount"))
         .write.mode("overwrite").parquet(f"{out}/totals/batch_id={batch_id}"))

    run_available(changes.writeStream.foreachBatch(total).option("checkpointLocation", checkpoint))


def loan_totals(spark: SparkSession, out: str) -> DataFrame:
    """Accounts with live loans; one without any disappears."""
    parts = stored_rows(spark, f"{out}/totals", "account_id long, loans long, amount decimal(38,8), batch_id long")
    return parts.groupBy("account_id").agg(F.sum("loans").alias("loans"), F.sum("amount").cast("double").alias("total_amount")).where("loans > 0")


def top_loans_stream(changes: DataFrame, out: str, checkpoint: str, n: int = 2) -> None:
    """The ``n`` largest live loans of each account as a changelog, below ``{out}/changelog``.

    A place that changes gives a ``-U`` row with the loan it takes back and a
    ``+U`` row with the new one; a place that is filled gives ``+I``, and one
    that falls empty ``-D``.
    """
    spark = changes.sparkSession
    place = ["account_id", "position"]

    def rank(batch: DataFrame, batch_id: int) -> None:
        _store_moves(spark, batch, batch_id, out)
        moves = stored_rows(spark, f"{out}/moves", _MOVES).where(F.col("batch_id") <= batch_id)
        touched = moves.where(F.col("batch_id") == batch_id).select("account_id").distinct()
        held = (moves.join(touched, "account_id", "left_semi").groupBy("account_id", "loan_id")
                .agg(F.max_by(F.struct("amount", "sign"), F.struct("seq", "sign")).alias("last"))
                .where("last.sign = 1").select("account_id", "loan_id", "last.amount"))
        shown = top_loans(spark, out, batch_id).join(touched, "account_id", "left_semi")
        value = lambda df, name: df.select(*place, F.struct("loan_id", "amount").alias(name))
        both = value(shown, "old").join(value(top_loans_of(held, n), "new"), place, "full").where(~F.col("old").eqNullSafe(F.col("new")))
        steps = F.array(F.struct(F.when(F.col("new").isNull(), "-D").otherwise("-U").alias("op"), F.col("old").alias("loan")),
                        F.struct(F.when(F.col("old").isNull(), "+I").otherwise("+U").alias("op"), F.col("new").alias("loan")))
        (both.select(*place, F.explode(steps).alias("step")).where("step.loan is not null")
         .select("step.op", *place, "step.loan.loan_id", "step.loan.amount").write.mode("overwrite").parquet(f"{out}/changelog/batch_id={batch_id}"))

    run_available(changes.writeStream.foreachBatch(rank).option("checkpointLocation", checkpoint))


def top_loans(spark: SparkSession, out: str, before_batch: int | None = None) -> DataFrame:
    """The top lists that the changelog leads to."""
    log = stored_rows(spark, f"{out}/changelog", _TOP)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    last = log.groupBy("account_id", "position").agg(
        F.max_by(F.struct("op", "loan_id", "amount"), F.struct("batch_id", F.col("op").startswith("+"))).alias("last"))
    return last.where("last.op <> '-D'").select("account_id", "position", "last.loan_id", "last.amount")


def loan_watch_stream(changes: DataFrame, out: str, checkpoint: str, cut: datetime = WATCH_CUT, threshold: float = 50_000.0) -> None:
    """Changes before ``cut`` are summed up as a snapshot, and later ones that make a loan large are passed on."""
    after, large = F.col("changed_at") >= F.lit(cut), F.col("op").isin("+I", "+U") & (F.col("amount") > threshold)

    def watch(batch: DataFrame, batch_id: int) -> None:
        last_changes(batch.where(~after)).write.mode("overwrite").parquet(f"{out}/snapshot/batch_id={batch_id}")
        batch.where(after & large).select("loan_id", "seq", "amount").distinct().write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    run_available(changes.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint))


def loan_watch(spark: SparkSession, out: str, threshold: float = 50_000.0) -> DataFrame:
    """Large loans of the snapshot, then each later change once, however often and late it was delivered."""
    parts = stored_rows(spark, f"{out}/snapshot", last_changes(spark.createDataFrame([], LOAN_CHANGES_SCHEMA)).schema)
    first = live_loans(parts).where(F.col("amount") > threshold).select(F.lit("initial").alias("phase"), "loan_id", F.col("last_seq").alias("seq"), "amount")
    later = stored_rows(spark, f"{out}/updates", "loan_id long, seq long, amount double").distinct()
    return first.unionByName(later.select(F.lit("update").alias("phase"), "loan_id", "seq", "amount"))
