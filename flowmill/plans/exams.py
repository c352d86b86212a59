"""Exam score jobs: windowed school averages, latest scores, lists, maps, routing."""

from __future__ import annotations

import argparse
import math
from collections import Counter
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmill.functions.decimal import mean_round_up
from flowmill.operators.aggregates import Aggregate, aggregate_by
from flowmill.sources.tables import load

# The five subject names, matched exactly (case included).
SUBJECTS = ["maths", "physics", "chemistry", "English", "Chinese"]


def scores(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "exam_scores")


def valid_scores(df: DataFrame) -> DataFrame:
    """Rows with a known subject and a non-null score."""
    return df.where(F.col("subject").isin(*SUBJECTS) & F.col("score").isNotNull())


def school_score_averages_of(df: DataFrame, size: str = "3 minutes",
                             drop_subject: str = "physics") -> tuple[DataFrame, DataFrame]:
    """``(school means, class means)`` per tumbling window.

    Within a window one row per student and subject is kept (latest
    ``event_ts``, then greatest ``data_id``); class means and the unweighted
    mean of class means per school are rounded away from zero at one decimal.
    """
    w = valid_scores(df).withColumn("window_start", F.window("event_ts", size).start)
    key = ["window_start", "school_code", "class_code", "student_code", "subject"]
    latest = (w.groupBy(*key)
              .agg(F.max_by("score", F.struct("event_ts", "data_id")).alias("score"))
              .where(F.col("subject") != drop_subject))
    classes = (latest.groupBy("window_start", "school_code", "class_code", "subject")
               .agg(F.sum("score").alias("_s"), F.count(F.lit(1)).alias("_n"))
               .select("window_start", "school_code", "class_code", "subject",
                       mean_round_up(F.col("_s"), F.col("_n"), 1, "decimal(5,1)").alias("mean_score")))
    schools = (classes.groupBy("window_start", "school_code", "subject")
               .agg(F.sum("mean_score").alias("_s"), F.count(F.lit(1)).alias("classes"))
               .select("window_start", "school_code", "subject",
                       mean_round_up(F.col("_s"), F.col("classes"), 1, "decimal(5,1)").alias("mean_score"),
                       "classes"))
    return schools, classes


def school_score_averages(spark: SparkSession, root: str) -> DataFrame:
    return school_score_averages_of(scores(spark, root))[0]


SCHOOL_SCORE_AVERAGES_SQL = """
WITH v AS (SELECT *, time_bucket(INTERVAL 3 MINUTE, event_ts) AS ws FROM exam_scores
  WHERE subject IN ('maths', 'physics', 'chemistry', 'English', 'Chinese') AND score IS NOT NULL),
l AS (SELECT ws, school_code, class_code, student_code, subject, arg_max(score, (event_ts, data_id)) AS score
  FROM v GROUP BY ALL),
c AS (SELECT ws, school_code, class_code, subject, CAST(sum(score) * 10 AS BIGINT) AS s, count(*) AS n
  FROM l WHERE subject <> 'physics' GROUP BY ALL),
cm AS (SELECT ws, school_code, class_code, subject,
  CAST((CASE WHEN s % n = 0 THEN s // n ELSE s // n + 1 END) AS DECIMAL(18,0)) / 10 AS mean FROM c),
sm AS (SELECT ws, school_code, subject, CAST(sum(mean) * 10 AS BIGINT) AS s, count(*) AS n FROM cm GROUP BY ALL)
SELECT ws AS window_start, school_code, subject,
  CAST(CAST((CASE WHEN s % n = 0 THEN s // n ELSE s // n + 1 END) AS DECIMAL(18,0)) / 10 AS DECIMAL(5,1)) AS mean_score,
  n AS classes FROM sm
"""


def latest_student_score(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-null score per student and subject; smallest ``data_id`` on ties."""
    s = scores(spark, root).where(F.col("score").isNotNull())
    best = F.max_by(F.struct("score", "event_ts", "data_id"), F.struct("event_ts", (-F.col("data_id")).alias("d")))
    return (s.groupBy("student_code", "subject").agg(best.alias("b"))
            .select("student_code", "subject", "b.score", "b.event_ts", "b.data_id"))


LATEST_STUDENT_SCORE_SQL = """
SELECT student_code, subject, arg_max(score, (event_ts, -data_id)) AS score, max(event_ts) AS event_ts,
  arg_max(data_id, (event_ts, -data_id)) AS data_id
FROM exam_scores WHERE score IS NOT NULL GROUP BY ALL
"""


def latest_scores_of(df: DataFrame) -> DataFrame:
    """Each student's latest score by subject in lower case, with the school and class it was made in."""
    return (df.where(F.col("score").isNotNull()).groupBy("student_code", F.lower("subject").alias("subject"))
            .agg(F.max_by(F.struct("school_code", "class_code", "score"), F.struct("event_ts", -F.col("data_id"))).alias("r"))
            .select("student_code", "subject", "r.*"))


def student_rankings_of(df: DataFrame) -> DataFrame:
    """Place of every student in class and school, by subject and latest score.

    Equal scores share a place.  Places come from counts by score, so a window
    holds the distinct scores of a school and never its students.
    """
    latest = latest_scores_of(df)

    def ranked(result: DataFrame, keys: list[str], name: str) -> DataFrame:
        better = Window.partitionBy(*keys).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
        places = latest.groupBy(*keys, "score").agg(F.count("*").alias("_n")).select(
            *[F.col(k).alias(f"_{k}") for k in (*keys, "score")], (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).alias(name))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "score")]
        return result.join(places, same).drop(*[f"_{k}" for k in (*keys, "score")])

    by_class = ranked(latest, ["subject", "school_code", "class_code"], "class_rank")
    return ranked(by_class, ["subject", "school_code"], "school_rank").select(
        "student_code", "subject", "school_code", "class_code", "score", "class_rank", "school_rank")


def student_rankings(spark: SparkSession, root: str) -> DataFrame:
    return student_rankings_of(scores(spark, root))


STUDENT_RANKINGS_SQL = """
WITH l AS (SELECT DISTINCT ON (student_code, lower(subject)) student_code, lower(subject) AS subject, school_code, class_code, score
  FROM exam_scores WHERE score IS NOT NULL ORDER BY student_code, lower(subject), event_ts DESC NULLS LAST, data_id)
SELECT *, rank() OVER (PARTITION BY subject, school_code, class_code ORDER BY score DESC) AS class_rank,
  rank() OVER (PARTITION BY subject, school_code ORDER BY score DESC) AS school_rank FROM l
"""


def _add_scores(state: tuple, rows: pd.DataFrame) -> tuple:
    counts = Counter(int(score * 10) for score in rows["score"])
    return _merge_scores(state, (list(counts), list(counts.values())))


def _merge_scores(one: tuple, other: tuple) -> tuple:
    counts = Counter(dict(zip(*one)))
    counts.update(dict(zip(*other)))
    return list(counts), list(counts.values())


def _finish_scores(state: tuple) -> tuple:
    counts = sorted((int(tenths), int(n)) for tenths, n in zip(*state))
    students, total = sum(n for _, n in counts), sum(t * n for t, n in counts)
    spread = students * sum(t * t * n for t, n in counts) - total * total
    reached = 0
    for tenths, n in counts:
        reached += n
        if 2 * reached >= students:
            break
    return students, total / students / 10, math.sqrt(spread) / students / 10, Decimal(tenths) / 10


#: Size, mean, spread and median of ``score``.  A state counts equal scores, so it is exact and never longer than the scale.
SCORE_STATISTICS = Aggregate(
    create=lambda: ([], []), add=_add_scores, merge=_merge_scores, finish=_finish_scores, state="tenths array<long>, counts array<long>",
    result="students long, mean_score double, stddev_score double, median_score decimal(5,1)")


def exam_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the students' latest scores by subject, for every class, every school and all schools together."""
    latest, none = latest_scores_of(scores(spark, root)), F.lit(None).cast("string")
    group = lambda level, school, student_class: F.struct(
        F.lit(level).alias("level"), school.alias("school_code"), student_class.alias("class_code"))
    levels = F.array(group("class", F.col("school_code"), F.col("class_code")), group("school", F.col("school_code"), none), group("all", none, none))
    return aggregate_by(latest.select(F.explode(levels).alias("g"), "subject", "score").select("g.*", "subject", "score"),
                        ["level", "school_code", "class_code", "subject"], SCORE_STATISTICS)


EXAM_STATISTICS_SQL = """
WITH l AS (SELECT DISTINCT ON (student_code, lower(subject)) lower(subject) AS subject, school_code, class_code, score
  FROM exam_scores WHERE score IS NOT NULL ORDER BY student_code, lower(subject), event_ts DESC NULLS LAST, data_id),
g AS (SELECT 'class' AS level, school_code, class_code, subject, score FROM l
  UNION ALL SELECT 'school', school_code, NULL, subject, score FROM l UNION ALL SELECT 'all', NULL, NULL, subject, score FROM l)
SELECT level, school_code, class_code, subject, count(*) AS students, avg(CAST(score AS DOUBLE)) AS mean_score,
  stddev_pop(CAST(score AS DOUBLE)) AS stddev_score, quantile_disc(score, 0.5) AS median_score FROM g GROUP BY ALL
"""


def student_score_lists(spark: SparkSession, root: str) -> DataFrame:
    """Sorted non-null scores and row count per student and subject, one row per ``data_id``."""
    s = scores(spark, root).dropDuplicates(["data_id"])
    return s.groupBy("student_code", "subject").agg(
        F.sort_array(F.collect_list("score")).alias("scores"), F.count(F.lit(1)).alias("n"))


STUDENT_SCORE_LISTS_SQL = """
WITH d AS (SELECT DISTINCT ON (data_id) * FROM exam_scores)
SELECT student_code, subject, coalesce(list_sort(list(score) FILTER (WHERE score IS NOT NULL)), []) AS scores,
  count(*) AS n FROM d GROUP BY ALL
"""


def school_subject_maps(spark: SparkSession, root: str) -> DataFrame:
    """Per school, a map from subject to its total score."""
    s = valid_scores(scores(spark, root).dropDuplicates(["data_id"]))
    totals = s.groupBy("school_code", "subject").agg(F.sum("score").cast("decimal(15,1)").alias("t"))
    return totals.groupBy("school_code").agg(
        F.map_from_entries(F.collect_list(F.struct("subject", "t"))).alias("totals"))


SCHOOL_SUBJECT_MAPS_SQL = """
WITH d AS (SELECT DISTINCT ON (data_id) * FROM exam_scores),
t AS (SELECT school_code, subject, CAST(sum(score) AS DECIMAL(15,1)) AS t FROM d
  WHERE subject IN ('maths', 'physics', 'chemistry', 'English', 'Chinese') AND score IS NOT NULL GROUP BY ALL)
SELECT school_code, map_from_entries(list((subject, t))) AS totals FROM t GROUP BY school_code
"""


def route_subjects(df: DataFrame) -> DataFrame:
    return df.withColumn("route", F.when(F.col("subject").isin(*SUBJECTS), F.col("subject"))
                         .otherwise(F.lit("unknown")))


def subject_routing(spark: SparkSession, root: str) -> DataFrame:
    """Every score row with its output route: its subject, or ``unknown``."""
    return route_subjects(scores(spark, root)).select("data_id", "subject", "route")


SUBJECT_ROUTING_SQL = """
SELECT data_id, subject, CASE WHEN subject IN ('maths', 'physics', 'chemistry', 'English', 'Chinese')
  THEN subject ELSE 'unknown' END AS route FROM exam_scores
"""


def bucket_of(score_col: str = "score"):
    return F.least(F.floor(F.col(score_col) / 10), F.lit(9)).cast("int")


def score_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Row count and score range per tenth of the score scale."""
    s = scores(spark, root).where(F.col("score").isNotNull())
    return s.groupBy(bucket_of().alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("score").alias("min_score"), F.max("score").alias("max_score"))


SCORE_BUCKETS_SQL = """
SELECT CAST(least(floor(score / 10), 9) AS INTEGER) AS bucket, count(*) AS rows, min(score) AS min_score,
  max(score) AS max_score FROM exam_scores WHERE score IS NOT NULL GROUP BY 1
"""


def exam_messages(df: DataFrame) -> DataFrame:
    """Keyed JSON messages; instants become epoch milliseconds, nulls are kept."""
    value = F.to_json(F.struct(
        F.col("data_id").alias("dataId"), F.col("school_code").alias("schoolCode"),
        F.col("school_name").alias("schoolName"), F.col("class_code").alias("classCode"),
        F.col("student_code").alias("studentCode"), F.col("subject"), F.col("score"),
        F.unix_millis("exam_time").alias("examTime"), F.unix_millis("event_ts").alias("timestamp")),
        {"ignoreNullFields": "false"})
    return df.select(F.col("data_id").cast("string").alias("msg_key"), value.alias("msg_value"))


def exam_json_export(spark: SparkSession, root: str) -> DataFrame:
    return exam_messages(scores(spark, root))


# --------------------------------------------------------------------------- CLI

def _main(argv: list[str] | None = None) -> None:
    from flowmill.session import build_session
    parser = argparse.ArgumentParser(description="School score averages per three-minute window.")
    parser.add_argument("input", help="folder or file of exam score Parquet")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session()
    from flowmill.sources.tables import EXAM_SCORES_SCHEMA
    df = spark.read.schema(EXAM_SCORES_SCHEMA).parquet(args.input)
    schools, classes = school_score_averages_of(df)
    schools.write.mode("overwrite").parquet(f"{args.output}/schools")
    classes.write.mode("overwrite").parquet(f"{args.output}/classes")


if __name__ == "__main__":
    _main()
