"""Relational database tables through Spark's JDBC source and sink.

Reads are split on a numeric key column so every executor reads one key
range; writes go through a staging table and a single ``MERGE`` statement,
so a key is updated when present and inserted otherwise, atomically in the
database.  Statements are issued through a JDBC connection of the Spark
driver; rows themselves move between executors and the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, where: str | None = None,
               limit: int | None = None, partition_column: str | None = None,
               partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Load a table whole, by predicate, or up to ``limit`` rows.

    With ``partition_column`` the read is split into ``partitions`` ranges
    between the column's minimum and maximum.
    """
    props = dict(properties or {})
    query = f"SELECT * FROM {table}"
    if where:
        query += f" WHERE {where}"
    if limit is not None:
        query += f" FETCH FIRST {int(limit)} ROWS ONLY"
    source = f"({query}) q"
    if partition_column and limit is None:
        bounds = (spark.read.format("jdbc").options(url=url, **props)
                  .option("query", f"SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {table}"
                          + (f" WHERE {where}" if where else ""))
                  .load().first())
        if bounds is not None and bounds[0] is not None:
            return (spark.read.format("jdbc").options(url=url, **props)
                    .option("dbtable", source).option("partitionColumn", partition_column)
                    .option("lowerBound", str(bounds[0])).option("upperBound", str(int(bounds[1]) + 1))
                    .option("numPartitions", str(partitions)).load())
    return spark.read.format("jdbc").options(url=url, **props).option("dbtable", source).load()


def execute(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> None:
    """Run DDL or DML statements in one transaction on a driver-side connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    finally:
        conn.close()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    df.write.format("jdbc").options(url=url, dbtable=table, **(properties or {})).mode(mode).save()


def upsert(spark: SparkSession, df: DataFrame, url: str, table: str, keys: list[str],
           properties: dict | None = None) -> None:
    """Update rows whose key exists in ``table``, insert the others."""
    staging = f"{table}_STAGE"
    # Unquoted identifiers are upper case in SQL; stage with matching names.
    df = df.toDF(*[c.upper() for c in df.columns])
    keys = [k.upper() for k in keys]
    write_table(df, url, staging, "overwrite", properties)
    cols = df.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    merge = (f"MERGE INTO {table} t USING {staging} s ON {on} "
             f"WHEN MATCHED THEN UPDATE SET {sets} "
             f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")
    execute(spark, url, [merge, f"DROP TABLE {staging}"], properties)


def delete_keys(spark: SparkSession, keys_df: DataFrame, url: str, table: str, keys: list[str],
                properties: dict | None = None) -> None:
    """Delete the rows of ``table`` whose key is in ``keys_df``."""
    staging = f"{table}_DEL"
    keys = [k.upper() for k in keys]
    write_table(keys_df.toDF(*[c.upper() for c in keys_df.columns]).select(*keys), url, staging,
                "overwrite", properties)
    cond = " AND ".join(f"{table}.{k} = d.{k}" for k in keys)
    execute(spark, url, [f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} d WHERE {cond})",
                         f"DROP TABLE {staging}"], properties)
