"""Running Structured Streaming jobs to completion and publishing their results.

``trigger(availableNow=True)`` processes everything available in bounded
micro-batches and stops, so the same job serves a backfill and, with a
processing-time trigger, a live feed.  Progress lives in the checkpoint
folder: a restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowmill.sources.tables import MESSAGE_LOG_SCHEMA, load, table_path


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob (the source lists its parent folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path(spark, path))


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process all available input, then stop; raises if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> StreamingQuery:
    """Append-mode file sink: exactly-once through the checkpoint and the sink log."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer)


def publish_parts(df: DataFrame, totals: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> StreamingQuery:
    """Write the totals of every micro-batch on their own; readers add them up.

    Nothing is kept in memory between micro-batches, so no watermark is needed
    and a row counts however late it arrives.  A replayed batch overwrites its
    own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        totals(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return run_available(df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows that all micro-batches so far stored in a folder; none if it does not exist yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def add_up(parts: DataFrame, keys: list[str], sums: list[str], least: tuple[str, ...] = (),
           most: tuple[str, ...] = ()) -> DataFrame:
    """Totals over all published parts."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in least],
                                    *[F.max(c).alias(c) for c in most])


def topic_stream(spark: SparkSession, root: str, topic: str, start: str = "earliest", offsets: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One topic of the message log as a stream.

    ``start="latest"`` passes only messages above each partition's offset at the
    first start.  Those offsets are kept in the folder ``offsets``; a stream that
    starts again with the same folder finds what arrived while it was stopped.
    Without a folder the offsets are read anew each time.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    path = table_path(root, "message_log")
    msgs = read_stream(spark, path, MESSAGE_LOG_SCHEMA, max_files_per_trigger).where(F.col("topic") == topic)
    if start == "earliest":
        return msgs
    if not offsets or not path_exists(spark, f"{offsets}/_SUCCESS"):
        ends = (load(spark, root, "message_log").where(F.col("topic") == topic)
                .groupBy("kpartition").agg(F.max("msg_offset").alias("_end")))
        if offsets:
            ends.write.mode("overwrite").parquet(offsets)
    if offsets:
        ends = spark.read.schema("kpartition int, _end long").parquet(offsets)
    return msgs.join(ends, "kpartition", "left").where(
        F.col("_end").isNull() | (F.col("msg_offset") > F.col("_end"))).drop("_end")


def replay_bounds(log: DataFrame, topic: str, start: datetime, end: datetime) -> DataFrame:
    """Offsets of each partition between two moments: from the first message at or after ``start`` up to the first at or after ``end``."""
    first = lambda moment: F.min(F.when(F.col("msg_ts") >= F.lit(moment), F.col("msg_offset")))
    return (log.where(F.col("topic") == topic).groupBy("kpartition").agg(first(start).alias("from_offset"), first(end).alias("to_offset"))
            .where("from_offset is not null"))


def replay_topic(spark: SparkSession, root: str, topic: str, bounds: DataFrame, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Append the messages within ``bounds`` to ``{out}/messages`` as they are stored, each once.

    ``bounds`` has ``kpartition``, ``from_offset`` and ``to_offset`` (exclusive,
    null for no end).  They are stored at the first start, so a replay that is
    started again goes on with the same ones and reads new files only.
    """
    if not path_exists(spark, f"{out}/bounds/_SUCCESS"):
        bounds.select("kpartition", "from_offset", "to_offset").write.mode("overwrite").parquet(f"{out}/bounds")
    kept = spark.read.schema("kpartition int, from_offset long, to_offset long").parquet(f"{out}/bounds")
    found = topic_stream(spark, root, topic, max_files_per_trigger=max_files_per_trigger).join(F.broadcast(kept), "kpartition").where(
        (F.col("msg_offset") >= F.col("from_offset")) & (F.col("to_offset").isNull() | (F.col("msg_offset") < F.col("to_offset"))))
    append_files(found.select(*MESSAGE_LOG_SCHEMA.names[1:]), f"{out}/messages", checkpoint)
