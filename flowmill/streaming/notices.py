"""Streaming class-score totals driven by class notices on the message log.

Notices arrive as JSON on the ``school-class`` topic.  Invalid JSON goes to a
quarantine folder; valid notices are reduced to one per (1-minute window,
school, class), compared with all noticed before.  Each newly noticed class contributes its score totals per
subject straight away (a stream-to-static join against the score table
summarised per class), and the school rows of every window a micro-batch
touched are recomputed from the published class rows of those windows, so
each published school row is the complete total of its window so far.
Replayed micro-batches overwrite their own output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmill.plans.exams import valid_scores
from flowmill.plans.messages import decode_notices
from flowmill.streaming.runner import append_files, path_exists, run_available, topic_stream

#: Classes noticed so far, by window and micro-batch.
NOTICED = "window_start timestamp, school_code string, class_code string, batch_id long"


def notice_stream(spark: SparkSession, root: str, start: str = "earliest", max_files_per_trigger: int | None = None,
                  offsets: str | None = None) -> DataFrame:
    """The ``school-class`` topic as a stream, from its start or from the latest offsets."""
    return topic_stream(spark, root, "school-class", start, offsets, max_files_per_trigger)


def class_subject_totals(exam: DataFrame) -> DataFrame:
    """Per school, class and subject: raw score sum and count of valid rows."""
    s = valid_scores(exam.dropDuplicates(["data_id"]))
    return s.groupBy("school_code", "class_code", "subject").agg(
        F.sum("score").cast(raw_type(exam)).alias("_raw"), F.count(F.lit(1)).alias("scores"))


def raw_type(exam: DataFrame) -> T.DataType:
    """One type for raw sums at every level: widest decimal of the score's scale, or double."""
    score = exam.schema["score"].dataType
    return T.DecimalType(38, score.scale) if isinstance(score, T.DecimalType) else T.DoubleType()


def class_score_totals_stream(msgs: DataFrame, exam: DataFrame, out: str, checkpoint: str,
                              size: str = "1 minute") -> None:
    """Run the notice stream to the end of the available input.

    Writes ``{out}/rejected`` (undecodable notices), ``{out}/class`` and
    ``{out}/school`` (one folder per micro-batch; the last version of a
    school row is its final value).
    """
    decoded = decode_notices(msgs)
    append_files(decoded.where(~F.col("_good")).select("kpartition", "msg_offset", "msg_value", "msg_ts"),
                 f"{out}/rejected", f"{checkpoint}/rejected")
    notices = (decoded.where(F.col("_good") & F.col("school_code").isNotNull() & F.col("class_code").isNotNull())
               .select(F.window("msg_ts", size).start.alias("window_start"), "school_code", "class_code"))
    totals = class_subject_totals(exam)
    spark = msgs.sparkSession
    schemas = row_schemas(totals)
    raw = raw_type(exam)

    def publish(batch: DataFrame, batch_id: int) -> None:
        keys = ["window_start", "school_code", "class_code"]
        batch = batch.distinct()
        if path_exists(spark, f"{out}/noticed"):
            noticed = spark.read.schema(NOTICED).parquet(f"{out}/noticed").where(F.col("batch_id") < batch_id)
            batch = batch.join(noticed, keys, "left_anti")
        batch.write.mode("overwrite").parquet(f"{out}/noticed/batch_id={batch_id}")
        batch = spark.read.schema(NOTICED).parquet(f"{out}/noticed").where(F.col("batch_id") == batch_id).select(keys)
        rows = batch.join(totals, ["school_code", "class_code"])
        (rows.withColumn("window_date", F.to_date("window_start"))
         .write.mode("overwrite").partitionBy("window_date").parquet(f"{out}/class/batch_id={batch_id}"))
        touched = batch.select("window_start", "school_code").distinct()
        # The days a micro-batch touches: a handful, so reading back prunes to them.
        days = [r[0] for r in touched.select(F.to_date("window_start")).distinct().collect()]
        published = (spark.read.schema(schemas["class"]).parquet(f"{out}/class")
                     .where(F.col("window_date").isin(days))
                     .drop("batch_id", "window_date"))
        school = (published.join(touched, ["window_start", "school_code"], "left_semi")
                  .groupBy("window_start", "school_code", "subject")
                  .agg(F.sum("_raw").cast(raw).alias("_raw"), F.sum("scores").alias("scores")))
        school.write.mode("overwrite").parquet(f"{out}/school/batch_id={batch_id}")

    run_available(notices.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/notices"))


TOTALS_SCHEMA = ("window_start timestamp, level string, school_code string, class_code string, subject string, "
                 "total_score decimal(15,1), scores long")


def row_schemas(totals: DataFrame) -> dict[str, T.StructType]:
    """Schemas of the published class and school folders, partition columns included."""
    raw = totals.schema["_raw"].dataType
    common = [T.StructField("window_start", T.TimestampType()), T.StructField("school_code", T.StringType())]
    tail = [T.StructField("_raw", raw), T.StructField("scores", T.LongType())]
    return {
        "class": T.StructType(common + [T.StructField("class_code", T.StringType()),
                                        T.StructField("subject", T.StringType())] + tail
                              + [T.StructField("batch_id", T.LongType()), T.StructField("window_date", T.DateType())]),
        "school": T.StructType(common + [T.StructField("subject", T.StringType())] + tail
                               + [T.StructField("batch_id", T.LongType())]),
    }


def final_totals(spark: SparkSession, out: str, exam: DataFrame) -> DataFrame:
    """Class rows and the last version of every school row, as one table."""
    if not path_exists(spark, f"{out}/class"):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    schemas = row_schemas(class_subject_totals(exam))
    total = F.col("_raw").cast("decimal(15,1)")
    cls = spark.read.schema(schemas["class"]).parquet(f"{out}/class").drop("window_date").select(
        "window_start", F.lit("class").alias("level"), "school_code", "class_code", "subject",
        total.alias("total_score"), "scores")
    sch = spark.read.schema(schemas["school"]).parquet(f"{out}/school")
    last = sch.groupBy("window_start", "school_code", "subject").agg(
        F.max_by(F.struct("_raw", "scores"), "batch_id").alias("_v"))
    school = last.select("window_start", F.lit("school").alias("level"), "school_code",
                         F.lit(None).cast("string").alias("class_code"), "subject",
                         F.col("_v._raw").cast("decimal(15,1)").alias("total_score"), F.col("_v.scores").alias("scores"))
    return cls.unionByName(school)
