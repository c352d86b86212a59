"""Relational jobs on the order/line-item star schema.

Filters sit directly on the scans (they show up as parquet pushed filters),
dimensions are reduced before they meet the fact table, and revenue is
aggregated per customer before the customer and nation rows are attached.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.sources.tables import load

SHIP_CUTOFF = datetime(1995, 3, 12, 0, 0, 0)


def revenue():
    return F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount")))


def shipping_priority_of(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                         segment: str = "AUTOMOBILE", cutoff: datetime = SHIP_CUTOFF) -> DataFrame:
    """Revenue of open orders of one market segment at a cut-off date, per order."""
    cust = customer.where(F.col("c_mktsegment") == segment).select(F.col("c_custkey").alias("o_custkey"))
    o = (orders.where(F.col("o_orderdate") < F.lit(cutoff))
         .select("o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority")
         .join(cust, "o_custkey", "left_semi"))
    lines = lineitem.where(F.col("l_shipdate") > F.lit(cutoff)).select(
        "l_orderkey", "l_extendedprice", "l_discount")
    return (lines.join(o, lines.l_orderkey == o.o_orderkey)
            .groupBy("l_orderkey", "o_orderdate", "o_orderpriority")
            .agg(revenue().alias("revenue"))
            .select("l_orderkey", "revenue", "o_orderdate", "o_orderpriority"))


def shipping_priority(spark: SparkSession, root: str) -> DataFrame:
    return shipping_priority_of(load(spark, root, "customer"), load(spark, root, "orders"),
                                load(spark, root, "lineitem"))


SHIPPING_PRIORITY_SQL = """
SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS revenue, o_orderdate, o_orderpriority
FROM customer JOIN orders ON o_custkey = c_custkey JOIN lineitem ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'AUTOMOBILE' AND o_orderdate < TIMESTAMP '1995-03-12 00:00:00'
  AND l_shipdate > TIMESTAMP '1995-03-12 00:00:00'
GROUP BY l_orderkey, o_orderdate, o_orderpriority
"""


def returned_revenue_of(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                        nation: DataFrame, after_year: int = 1990) -> DataFrame:
    """Revenue of returned lines per customer, with name, nation and balance."""
    o = orders.where(F.year("o_orderdate") > after_year).select("o_orderkey", "o_custkey")
    lines = lineitem.where(F.col("l_returnflag") == "R").select("l_orderkey", "l_extendedprice", "l_discount")
    per_customer = (lines.join(o, lines.l_orderkey == o.o_orderkey)
                    .groupBy("o_custkey").agg(revenue().alias("revenue")))
    return (per_customer.join(customer, per_customer.o_custkey == customer.c_custkey)
            .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
            .select("c_custkey", "c_name", "n_name", "c_acctbal", "revenue"))


def returned_revenue(spark: SparkSession, root: str) -> DataFrame:
    return returned_revenue_of(load(spark, root, "customer"), load(spark, root, "orders"),
                               load(spark, root, "lineitem"), load(spark, root, "nation"))


RETURNED_REVENUE_SQL = """
WITH r AS (SELECT o_custkey, sum(l_extendedprice * (1 - l_discount)) AS revenue
  FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  WHERE year(o_orderdate) > 1990 AND l_returnflag = 'R' GROUP BY o_custkey)
SELECT c_custkey, c_name, n_name, c_acctbal, revenue FROM r
JOIN customer ON c_custkey = o_custkey JOIN nation ON c_nationkey = n_nationkey
"""


def part_supplier_star_of(lineitem: DataFrame, part: DataFrame, supplier: DataFrame,
                          nation: DataFrame, max_size: int = 10, region: int = 0) -> DataFrame:
    """Line revenue restricted by filtered part and supplier dimensions, per supplier nation."""
    parts = part.where(F.col("p_size") <= max_size).select(F.col("p_partkey").alias("l_partkey"))
    nations = nation.where(F.col("n_regionkey") == region).select(
        F.col("n_nationkey").alias("s_nationkey"), "n_name")
    suppliers = supplier.join(nations, "s_nationkey").select(F.col("s_suppkey").alias("l_suppkey"), "n_name")
    facts = (lineitem.select("l_partkey", "l_suppkey", "l_extendedprice", "l_discount")
             .join(parts, "l_partkey", "left_semi")
             .join(suppliers, "l_suppkey"))
    return facts.groupBy("n_name").agg(F.count(F.lit(1)).alias("lines"), revenue().alias("revenue"))


def part_supplier_star(spark: SparkSession, root: str) -> DataFrame:
    return part_supplier_star_of(load(spark, root, "lineitem"), load(spark, root, "part"),
                                 load(spark, root, "supplier"), load(spark, root, "nation"))


PART_SUPPLIER_STAR_SQL = """
SELECT n_name, count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
WHERE p_size <= 10 AND n_regionkey = 0 GROUP BY n_name
"""


# --------------------------------------------------------------------------- CLI

# Column masks for pipe-delimited TPC-H text files: '1' keeps a field.
CUSTOMER_MASK = "10000010"
ORDERS_MASK = "110011000"
LINEITEM_MASK = "1000011000100000"


def _main(argv: list[str] | None = None) -> None:
    from pyspark.sql import types as T

    from flowmill.session import build_session
    from flowmill.sources.files import read_delimited, write_delimited
    parser = argparse.ArgumentParser(description="Shipping-priority revenue from delimited TPC-H files.")
    parser.add_argument("customer")
    parser.add_argument("orders")
    parser.add_argument("lineitem")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session()
    cust = read_delimited(spark, args.customer, T.StructType([
        T.StructField("c_custkey", T.LongType()), T.StructField("c_mktsegment", T.StringType())]),
        "|", CUSTOMER_MASK)
    orders = read_delimited(spark, args.orders, T.StructType([
        T.StructField("o_orderkey", T.LongType()), T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderdate", T.TimestampType()), T.StructField("o_orderpriority", T.StringType())]),
        "|", ORDERS_MASK)
    lines = read_delimited(spark, args.lineitem, T.StructType([
        T.StructField("l_orderkey", T.LongType()), T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()), T.StructField("l_shipdate", T.TimestampType())]),
        "|", LINEITEM_MASK)
    write_delimited(shipping_priority_of(cust, orders, lines), args.output, "|")


if __name__ == "__main__":
    _main()
