"""Amount CSV files: strict ingest with quarantine, multi-level totals, line metrics."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowmill.functions.parse import parse_amount_lines
from flowmill.functions.text import is_blank
from flowmill.plans.text import folder_lines

AMOUNT_COLUMNS = ["file_name", "line_no", "code", "sub_code", "type", "amount", "create_date"]


def ingest_amounts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good records, rejected lines)`` from one parse of the lines."""
    parsed = parse_amount_lines(lines)
    good = parsed.where("_good").select(*AMOUNT_COLUMNS)
    rejected = parsed.where(~F.col("_good")).select("file_name", "line_no", "line")
    return good, rejected


def amount_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest_amounts(folder_lines(spark, root, "amounts"))[0]


AMOUNTS_CTE = r"""
WITH a AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM text_files WHERE dir = 'amounts'),
b AS (SELECT file_name, line_no, f, len(f) AS n,
  CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS amount,
  CASE WHEN len(f) = 5 AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(f[5] AS DATE) END AS create_date FROM a),
good AS (SELECT file_name, line_no, f[1] AS code, f[2] AS sub_code, f[3] AS type, amount, create_date FROM b
  WHERE n BETWEEN 4 AND 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND amount IS NOT NULL
    AND (n = 4 OR f[5] = '' OR create_date IS NOT NULL))
"""
AMOUNT_INGEST_SQL = AMOUNTS_CTE + "SELECT * FROM good"


def multi_level_totals_of(good: DataFrame) -> DataFrame:
    """Totals by (sub_code, type) and by (code, type) from one shared finer aggregate.

    The (code, sub_code, type) aggregate is computed once and partially, then
    both levels come from it as grouping sets.
    """
    fine = good.groupBy("code", "sub_code", "type").agg(F.sum("amount").alias("_t"),
                                                        F.count(F.lit(1)).alias("_n"))
    sets = fine.groupingSets([["sub_code", "type"], ["code", "type"]], "sub_code", "code", "type")
    agg = sets.agg(F.sum("_t").cast("long").alias("total"), F.sum("_n").cast("long").alias("records"),
                   F.grouping("code").alias("_gc"))
    return agg.select(F.when(F.col("_gc") == 1, "sub_code").otherwise("code").alias("level"),
                      F.when(F.col("_gc") == 1, F.col("sub_code")).otherwise(F.col("code")).alias("group_code"),
                      "type", "total", "records")


def amount_multi_level_totals(spark: SparkSession, root: str) -> DataFrame:
    return multi_level_totals_of(amount_ingest(spark, root))


AMOUNT_MULTI_LEVEL_TOTALS_SQL = AMOUNTS_CTE + """
SELECT 'sub_code' AS level, sub_code AS group_code, type, CAST(sum(amount) AS BIGINT) AS total, count(*) AS records
FROM good GROUP BY sub_code, type
UNION ALL
SELECT 'code', code, type, CAST(sum(amount) AS BIGINT), count(*) FROM good GROUP BY code, type
"""


def line_metric_columns(line: str = "line"):
    return [F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(line)).alias("blank_lines"),
            F.min(F.char_length(line)).cast("long").alias("min_len"),
            F.max(F.char_length(line)).cast("long").alias("max_len"),
            F.sum(F.char_length(line)).cast("long").alias("sum_len")]


def amount_line_metrics(spark: SparkSession, root: str) -> DataFrame:
    return folder_lines(spark, root, "amounts").agg(*line_metric_columns())


AMOUNT_LINE_METRICS_SQL = r"""
SELECT count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\v\f\r]*')) AS blank_lines,
  CAST(min(length(line)) AS BIGINT) AS min_len, CAST(max(length(line)) AS BIGINT) AS max_len,
  CAST(sum(length(line)) AS BIGINT) AS sum_len
FROM text_files WHERE dir = 'amounts'
"""


def run_amounts(spark: SparkSession, lines: DataFrame, output: str) -> dict:
    """Parse, quarantine and total amount lines in one pass over the input.

    Line metrics and the reject count are gathered with an ``Observation``
    while the totals are written, so the lines are read once.
    """
    obs = Observation("amount_lines")
    observed = lines.observe(obs, *line_metric_columns())
    parsed = parse_amount_lines(observed).cache()
    good = parsed.where("_good").select(*AMOUNT_COLUMNS)
    parsed.where(~F.col("_good")).select("file_name", "line_no", "line") \
        .write.mode("overwrite").parquet(f"{output}/rejected")
    totals = multi_level_totals_of(good)
    for level in ("sub_code", "code"):
        (totals.where(F.col("level") == level)
         .select(F.concat_ws(",", "group_code", "type", F.col("total").cast("string")))
         .write.mode("overwrite").text(f"{output}/{level}"))
    metrics = dict(obs.get)
    metrics["rejected"] = parsed.where(~F.col("_good")).count()
    parsed.unpersist()
    return metrics


def _main(argv: list[str] | None = None) -> None:
    from flowmill.session import build_session
    from flowmill.sources.files import read_text
    parser = argparse.ArgumentParser(description="Amount totals by sub-code and by code.")
    parser.add_argument("input")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session()
    lines = read_text(spark, args.input).withColumn("line_no", F.monotonically_increasing_id())
    print(run_amounts(spark, lines, args.output))


if __name__ == "__main__":
    _main()
