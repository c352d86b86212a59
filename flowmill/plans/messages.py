"""Jobs over the broker dump: class notices, state-machine events, word messages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmill.functions.binary import encode_le_int32_pair, le_int32_pair
from flowmill.functions.parse import millis_to_timestamp
from flowmill.functions.text import letter_tokens
from flowmill.session import checkpoint_root
from flowmill.sources.tables import load

# Symbols a..g by ordinal 0..6.
SYMBOLS = ["a", "b", "c", "d", "e", "f", "g"]


def topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load(spark, root, "message_log").where(F.col("topic") == name)


# --------------------------------------------------------------------------- notices

def decode_notices(msgs: DataFrame) -> DataFrame:
    """JSON class notices to typed columns plus ``_good`` (a complete JSON object).

    Parsing is Spark's variant parser: invalid JSON gives null; unknown fields
    are ignored and absent or mistyped fields give null.
    """
    text = F.col("msg_value").cast("string")
    v = F.try_parse_json(text)
    is_object = v.isNotNull() & F.expr("schema_of_variant(try_parse_json(cast(msg_value as string)))").startswith("OBJECT")
    return msgs.select(
        "*",
        is_object.alias("_good"),
        F.try_variant_get(v, "$.dataId", "bigint").alias("data_id"),
        F.try_variant_get(v, "$.schoolCode", "string").alias("school_code"),
        F.try_variant_get(v, "$.classCode", "string").alias("class_code"),
        millis_to_timestamp(F.try_variant_get(v, "$.timestamp", "bigint")).alias("notice_ts"))


def school_class_notice_decode(spark: SparkSession, root: str) -> DataFrame:
    d = decode_notices(topic(spark, root, "school-class"))
    return d.where("_good").select("kpartition", "msg_offset", "data_id", "school_code", "class_code", "notice_ts")


def notice_rejects(msgs: DataFrame) -> DataFrame:
    """Undecodable notices with partition, offset and the raw value."""
    return decode_notices(msgs).where(~F.col("_good")).select("kpartition", "msg_offset", "msg_value")


SCHOOL_CLASS_NOTICE_DECODE_SQL = """
WITH m AS (SELECT kpartition, msg_offset, decode(msg_value) AS s FROM message_log WHERE topic = 'school-class')
SELECT kpartition, msg_offset, TRY_CAST(json_extract(s, '$.dataId') AS BIGINT) AS data_id,
  json_extract_string(s, '$.schoolCode') AS school_code, json_extract_string(s, '$.classCode') AS class_code,
  make_timestamp(TRY_CAST(json_extract(s, '$.timestamp') AS BIGINT) * 1000) AS notice_ts
FROM m WHERE json_valid(s) AND json_type(s) = 'OBJECT'
"""


# --------------------------------------------------------------------------- state machine events

def decode_fsm(msgs: DataFrame) -> DataFrame:
    """8-byte little-endian ``(int32 address, int32 ordinal)`` messages, plus ``_good``."""
    address, ordinal = le_int32_pair(F.col("msg_value"))
    ok = (F.octet_length("msg_value") == 8) & ordinal.between(0, len(SYMBOLS) - 1)
    symbol = F.element_at(F.array(*[F.lit(s) for s in SYMBOLS]), (ordinal + 1).cast("int"))
    return msgs.select("*", F.coalesce(ok, F.lit(False)).alias("_good"),
                       F.when(ok, address).alias("address"), F.when(ok, symbol).alias("symbol"))


def encode_fsm(df: DataFrame) -> DataFrame:
    """Inverse of :func:`decode_fsm`: ``address, symbol`` back to 8 bytes."""
    ordinal = F.array_position(F.array(*[F.lit(s) for s in SYMBOLS]), F.col("symbol")) - 1
    return df.withColumn("msg_value", encode_le_int32_pair(F.col("address"), ordinal.cast("int")))


def fsm_event_decode(spark: SparkSession, root: str) -> DataFrame:
    d = decode_fsm(topic(spark, root, "fsm-events"))
    return d.where("_good").select("kpartition", "msg_offset", "address", "symbol",
                                   F.col("msg_ts").alias("event_ts"))


# Transitions of the validated state machine: state -> {symbol: next state}.
TRANSITIONS = {
    "Initial": {"a": "W", "c": "X"},
    "W": {"b": "Y"},
    "X": {"b": "Y", "d": "Z"},
    "Y": {"e": "Z"},
    "Z": {"g": "Terminal"},
}
STATES = ["Initial", "W", "X", "Y", "Z"]

ALERT_SCHEMA = T.StructType([
    T.StructField("address", T.IntegerType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("symbol", T.StringType()),
])


def step(state: str, symbol: str) -> str | None:
    """Next state, or None when the symbol is invalid in ``state``."""
    nxt = TRANSITIONS[state].get(symbol)
    if nxt == "Terminal":
        return "Initial"
    return nxt


def _edge_summaries(batches):
    """End state of a chunk's first and last address for every possible start state."""
    first = held = None
    for pdf in batches:
        for chunk, address, symbol in zip(pdf["chunk"], pdf["address"], pdf["symbol"]):
            if held is None or held[1] != address:
                first = first or held
                held = [chunk, address, STATES]
            held[2] = [step(s, symbol) or s for s in held[2]]
    yield pd.DataFrame([r for r in (first, held) if r], columns=["chunk", "address", "ends"])


def _chunk_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Start state of every chunk of one address, folding chunk summaries in order."""
    pdf = pdf.sort_values("chunk")
    s = "Initial"
    starts = []
    for ends in pdf["ends"]:
        starts.append(s)
        s = list(ends)[STATES.index(s)]
    return pd.DataFrame({"address": pdf["address"], "chunk": pdf["chunk"], "start": starts})


def _chunk_alerts(batches):
    """Invalid events of a chunk; each address goes on from its start state."""
    at = state = None
    for pdf in batches:
        out = []
        for address, kpartition, offset, ts, symbol, start in zip(*(pdf[c] for c in (
                "address", "kpartition", "msg_offset", "event_ts", "symbol", "start"))):
            if address != at:
                at, state = address, start
            after = step(state, symbol)
            if after is None:
                out.append((address, kpartition, offset, ts, state, symbol))
            else:
                state = after
        yield pd.DataFrame(out, columns=ALERT_SCHEMA.names)


def fsm_alerts_of(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Alerts for invalid events of each address's sequence.

    Events are cut into chunks of similar size, the ranges of a range
    partitioning on address and event order, so a busy address spans several.
    Only the first address of a chunk can have begun in an earlier one, and
    there it came last: (1) these addresses are summed up as the end state for
    each start state, (2) the summaries, at most two a chunk, are folded to
    start states, (3) each chunk is read through once, in order, to emit
    alerts.  The layout is checkpointed so every step sees the same chunks.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_last(c) for c in ("address", "event_ts", "kpartition", "msg_offset")]
    e = (events.repartitionByRange(n, *order).sortWithinPartitions(*order)
         .withColumn("chunk", F.spark_partition_id().cast("long"))
         .checkpoint(eager=True))
    summary = e.select("chunk", "address", "symbol").mapInPandas(_edge_summaries, "chunk long, address int, ends array<string>")
    starts = summary.groupBy("address").applyInPandas(_chunk_starts, "address int, chunk long, start string")
    return (e.join(F.broadcast(starts), ["address", "chunk"], "left")
            .withColumn("start", F.coalesce("start", F.lit("Initial"))).sortWithinPartitions(*order)
            .mapInPandas(_chunk_alerts, ALERT_SCHEMA))


def fsm_alerts(spark: SparkSession, root: str) -> DataFrame:
    return fsm_alerts_of(fsm_event_decode(spark, root))


# --------------------------------------------------------------------------- word messages

def word_messages(spark: SparkSession, root: str) -> DataFrame:
    return topic(spark, root, "words").select(F.col("msg_value").cast("string").alias("text"), "msg_ts",
                                              "kpartition", "msg_offset")


def windowed_word_count_of(msgs: DataFrame, size: str = "10 minutes") -> DataFrame:
    tokens = msgs.select(F.window("msg_ts", size).alias("w"), F.explode(letter_tokens(F.col("text"))).alias("word"))
    return (tokens.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))


def windowed_word_count(spark: SparkSession, root: str) -> DataFrame:
    return windowed_word_count_of(word_messages(spark, root))


WINDOWED_WORD_COUNT_SQL = r"""
WITH t AS (SELECT time_bucket(INTERVAL 10 MINUTE, msg_ts) AS ws,
  unnest(regexp_extract_all(decode(msg_value), '\p{L}+')) AS word FROM message_log WHERE topic = 'words')
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, word, count(*) AS count FROM t GROUP BY ALL
"""


def trending_words_of(msgs: DataFrame, every_s: int = 5, ttl_s: int = 1, k: int = 10) -> DataFrame:
    """At polls every ``every_s`` seconds, the ``k`` most frequent words of
    messages with ``poll - ttl < msg_ts <= poll``.

    Each message belongs to at most one poll (the first multiple of
    ``every_s`` at or after it), so rows are routed, not copied.
    """
    us = F.unix_micros("msg_ts")
    step_us = every_s * 1_000_000
    poll_us = F.ceil(us / F.lit(step_us)) * F.lit(step_us)
    live = msgs.select(poll_us.cast("long").alias("_p"), us.alias("_u"), "text") \
        .where(F.col("_p") - F.col("_u") < ttl_s * 1_000_000)
    counts = (live.select(F.timestamp_micros("_p").alias("poll_time"),
                          F.explode(letter_tokens(F.col("text"))).alias("word"))
              .groupBy("poll_time", "word").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("poll_time").orderBy(F.col("count").desc(), F.col("word"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("poll_time", "rank", "word", "count"))


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    return trending_words_of(word_messages(spark, root))


TRENDING_WORDS_SQL = r"""
WITH m AS (SELECT epoch_us(msg_ts) AS u, decode(msg_value) AS text FROM message_log WHERE topic = 'words'),
p AS (SELECT CAST(ceil(u / 5000000.0) AS BIGINT) * 5000000 AS pu, u, text FROM m),
t AS (SELECT make_timestamp(pu) AS poll_time, unnest(regexp_extract_all(text, '\p{L}+')) AS word
  FROM p WHERE pu - u < 1000000),
c AS (SELECT poll_time, word, count(*) AS count FROM t GROUP BY ALL),
r AS (SELECT poll_time, CAST(row_number() OVER (PARTITION BY poll_time ORDER BY count DESC, word) AS INTEGER) AS rank,
  word, count FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def discarding_panes_of(msgs: DataFrame, every_s: int = 30) -> DataFrame:
    """Per firing ``t`` (multiples of ``every_s``), messages with ``t - every <= msg_ts < t``."""
    fire = F.window("msg_ts", f"{every_s} seconds").end
    return (msgs.groupBy(fire.alias("fire_ts"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.char_length("text")).cast("long").alias("chars")))


def message_discarding_panes(spark: SparkSession, root: str) -> DataFrame:
    return discarding_panes_of(word_messages(spark, root))


MESSAGE_DISCARDING_PANES_SQL = """
SELECT time_bucket(INTERVAL 30 SECOND, msg_ts) + INTERVAL 30 SECOND AS fire_ts, count(*) AS messages,
  CAST(sum(length(decode(msg_value))) AS BIGINT) AS chars
FROM message_log WHERE topic = 'words' GROUP BY 1
"""


def notice_score_window_join_of(notices: DataFrame, exam: DataFrame, size: str = "1 day") -> DataFrame:
    """Pairs of notices and score rows of the same class in the same tumbling window."""
    n = (notices.where(F.col("school_code").isNotNull() & F.col("class_code").isNotNull())
         .select(F.window("msg_ts", size).start.alias("window_start"), "school_code", "class_code",
                 "kpartition", "msg_offset"))
    s = exam.select(F.window("event_ts", size).start.alias("window_start"), "school_code", "class_code",
                    "data_id", "score")
    return n.join(s, ["window_start", "school_code", "class_code"]).select(
        "window_start", "school_code", "class_code", "kpartition", "msg_offset", "data_id", "score")


def notice_score_window_join(spark: SparkSession, root: str) -> DataFrame:
    notices = decode_notices(topic(spark, root, "school-class")).where("_good")
    return notice_score_window_join_of(notices, load(spark, root, "exam_scores"))


NOTICE_SCORE_WINDOW_JOIN_SQL = """
WITH m AS (SELECT kpartition, msg_offset, msg_ts, decode(msg_value) AS s FROM message_log WHERE topic = 'school-class'),
n AS (SELECT time_bucket(INTERVAL 1 DAY, msg_ts) AS window_start, json_extract_string(s, '$.schoolCode') AS school_code,
  json_extract_string(s, '$.classCode') AS class_code, kpartition, msg_offset
  FROM m WHERE json_valid(s) AND json_type(s) = 'OBJECT'),
e AS (SELECT time_bucket(INTERVAL 1 DAY, event_ts) AS window_start, school_code, class_code, data_id, score FROM exam_scores)
SELECT n.window_start, n.school_code, n.class_code, n.kpartition, n.msg_offset, e.data_id, e.score
FROM n JOIN e ON n.window_start = e.window_start AND n.school_code = e.school_code AND n.class_code = e.class_code
"""


def class_score_totals_of(notices: DataFrame, exam: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per window of notices: score totals of the noticed classes, by class and subject
    and by school and subject (totals, not means)."""
    from flowmill.plans.exams import valid_scores
    n = (notices.where(F.col("school_code").isNotNull() & F.col("class_code").isNotNull())
         .select(F.window("msg_ts", size).start.alias("window_start"), "school_code", "class_code")
         .distinct())
    s = valid_scores(exam.dropDuplicates(["data_id"])).select("school_code", "class_code", "subject", "score")
    joined = n.join(s, ["school_code", "class_code"])
    g = joined.groupingSets(
        [["window_start", "school_code", "class_code", "subject"], ["window_start", "school_code", "subject"]],
        "window_start", "school_code", "class_code", "subject")
    agg = g.agg(F.sum("score").cast("decimal(15,1)").alias("total_score"), F.count(F.lit(1)).alias("scores"),
                F.grouping("class_code").alias("_g"))
    return agg.select("window_start", F.when(F.col("_g") == 1, "school").otherwise("class").alias("level"),
                      "school_code", "class_code", "subject", "total_score", "scores")


def class_score_totals_stream_batch(spark: SparkSession, root: str) -> DataFrame:
    notices = decode_notices(topic(spark, root, "school-class")).where("_good")
    return class_score_totals_of(notices, load(spark, root, "exam_scores"))


CLASS_SCORE_TOTALS_STREAM_BATCH_SQL = """
WITH m AS (SELECT msg_ts, decode(msg_value) AS s FROM message_log WHERE topic = 'school-class'),
n AS (SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, msg_ts) AS window_start,
  json_extract_string(s, '$.schoolCode') AS school_code, json_extract_string(s, '$.classCode') AS class_code
  FROM m WHERE json_valid(s) AND json_type(s) = 'OBJECT'),
n2 AS (SELECT * FROM n WHERE school_code IS NOT NULL AND class_code IS NOT NULL),
e AS (SELECT DISTINCT ON (data_id) * FROM exam_scores),
v AS (SELECT * FROM e WHERE subject IN ('maths', 'physics', 'chemistry', 'English', 'Chinese') AND score IS NOT NULL),
j AS (SELECT n2.window_start, n2.school_code, n2.class_code, v.subject, v.score FROM n2 JOIN v
  ON n2.school_code = v.school_code AND n2.class_code = v.class_code)
SELECT window_start, 'class' AS level, school_code, class_code, subject,
  CAST(sum(score) AS DECIMAL(15,1)) AS total_score, count(*) AS scores FROM j GROUP BY ALL
UNION ALL
SELECT window_start, 'school', school_code, NULL, subject, CAST(sum(score) AS DECIMAL(15,1)), count(*)
FROM j GROUP BY window_start, school_code, subject
"""
