"""Streaming jobs over the word topic of the message log.

Each publishes the counts of every micro-batch; the function beside it adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.plans.messages import discarding_panes_of, windowed_word_count_of
from flowmill.streaming.runner import add_up, publish_parts, topic_stream


def message_stream(spark: SparkSession, root: str, topic: str = "words", start: str = "earliest",
                   offsets: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One topic of the message log as a stream: ``text`` decoded as UTF-8, time ``msg_ts``."""
    return topic_stream(spark, root, topic, start, offsets, max_files_per_trigger).select(
        F.col("msg_value").cast("string").alias("text"), "msg_ts", "kpartition", "msg_offset")


def windowed_word_count_stream(msgs: DataFrame, out: str, checkpoint: str, size: str = "10 minutes") -> None:
    publish_parts(msgs, lambda batch: windowed_word_count_of(batch, size), out, checkpoint)


def windowed_word_count(published: DataFrame) -> DataFrame:
    return add_up(published, ["window_start", "window_end", "word"], ["count"])


def discarding_panes_stream(msgs: DataFrame, out: str, checkpoint: str) -> None:
    """Per firing time, only the messages since the previous firing."""
    publish_parts(msgs, discarding_panes_of, out, checkpoint)


def discarding_panes(published: DataFrame) -> DataFrame:
    return add_up(published, ["fire_ts"], ["messages", "chars"])
