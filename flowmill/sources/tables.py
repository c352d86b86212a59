"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Tables with a declared schema are read with it (zone-less timestamps become
    ``TIMESTAMP`` in the session's UTC zone, and the scan reads only declared
    columns); other tables get their zone-less timestamps cast the same way.
    """
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    df = spark.read.parquet(table_path(root, name))
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df
    return df.select([F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


GAME_LOG_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TEXT_FILES_SCHEMA = T.StructType([
    T.StructField("dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_ts", T.TimestampType()),
])

ACCOUNT_TXNS_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])

FX_RATES_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

LOAN_CHANGES_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("apr", T.DoubleType()),
    T.StructField("edf", T.DoubleType()),
    T.StructField("term_days", T.IntegerType()),
])

EXAM_SCORES_SCHEMA = T.StructType([
    T.StructField("data_id", T.LongType()),
    T.StructField("school_code", T.StringType()),
    T.StructField("school_name", T.StringType()),
    T.StructField("class_code", T.StringType()),
    T.StructField("student_code", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("score", T.DecimalType(5, 1)),
    T.StructField("exam_time", T.TimestampType()),
    T.StructField("event_ts", T.TimestampType()),
])

WEB_DOCS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
])

WEB_RANKS_SCHEMA = T.StructType([
    T.StructField("page_rank", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("avg_duration", T.IntegerType()),
])

WEB_VISITS_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("visit_date", T.StringType()),
    T.StructField("ad_revenue", T.DoubleType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("search_word", T.StringType()),
    T.StructField("duration", T.IntegerType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("balance", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

PAGE_LINKS_SCHEMA = T.StructType([
    T.StructField("src_id", T.LongType()),
    T.StructField("dst_id", T.LongType()),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampType()),
    T.StructField("o_orderpriority", T.StringType()),
])

LINEITEM_SCHEMA = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampType()),
])

SCHEMAS = {
    "accounts": ACCOUNTS_SCHEMA,
    "page_links": PAGE_LINKS_SCHEMA,
    "customer": CUSTOMER_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "lineitem": LINEITEM_SCHEMA,
    "game_log": GAME_LOG_SCHEMA,
    "text_files": TEXT_FILES_SCHEMA,
    "message_log": MESSAGE_LOG_SCHEMA,
    "account_txns": ACCOUNT_TXNS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
    "loan_changes": LOAN_CHANGES_SCHEMA,
    "exam_scores": EXAM_SCORES_SCHEMA,
    "web_docs": WEB_DOCS_SCHEMA,
    "web_ranks": WEB_RANKS_SCHEMA,
    "web_visits": WEB_VISITS_SCHEMA,
}
