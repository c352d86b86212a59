"""Account tables kept in a relational database and loaded back into the cluster.

The database is named by a JDBC URL and ``properties`` (user, password,
driver class).  The jobs never start a database of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.plans.accounts import account_dml_of
from flowmill.sources import jdbc
from flowmill.sources.tables import load

ACCOUNT_COLUMNS = ["account_id", "owner_name", "balance", "currency", "opened_at", "status"]


def create_accounts_table(spark: SparkSession, url: str, table: str = "ACCOUNTS",
                          properties: dict | None = None) -> None:
    jdbc.execute(spark, url, [
        f"CREATE TABLE {table} (account_id BIGINT PRIMARY KEY, owner_name VARCHAR(2000), "
        "balance DECIMAL(18,2), currency VARCHAR(16), opened_at TIMESTAMP, status VARCHAR(32))"], properties)


def database_upsert(spark: SparkSession, root: str, url: str, properties: dict | None = None) -> DataFrame:
    """Load the accounts, then upsert the changed ones and delete the closed ones by key.

    The changes are the account updates of the DML job (negative open
    balances become frozen); the deletes are the closed accounts.  Returns the
    database table read back, which equals that job's result.
    """
    accounts = load(spark, root, "accounts").select(*ACCOUNT_COLUMNS)
    create_accounts_table(spark, url, properties=properties)
    jdbc.write_table(accounts, url, "ACCOUNTS", "append", properties)
    changed = accounts.where((F.col("status") == "open") & (F.col("balance") < 0)) \
        .withColumn("status", F.lit("frozen"))
    jdbc.upsert(spark, changed, url, "ACCOUNTS", ["account_id"], properties)
    closed = accounts.where(F.col("status") == "closed").select("account_id")
    jdbc.delete_keys(spark, closed, url, "ACCOUNTS", ["account_id"], properties)
    back = jdbc.read_table(spark, url, "ACCOUNTS", partition_column="account_id", properties=properties)
    return back.select(*[F.col(c.upper()).alias(c) for c in ACCOUNT_COLUMNS])


def database_extract(spark: SparkSession, root: str, url: str, properties: dict | None = None,
                     where: str | None = None, limit: int | None = None) -> DataFrame:
    """Write the accounts to a database table, then load it back: whole with a
    key-range partitioned read, or by ``where`` predicate, or up to ``limit`` rows."""
    accounts = load(spark, root, "accounts").select(*ACCOUNT_COLUMNS)
    create_accounts_table(spark, url, properties=properties)
    jdbc.write_table(accounts, url, "ACCOUNTS", "append", properties)
    back = jdbc.read_table(spark, url, "ACCOUNTS", where=where, limit=limit,
                           partition_column="account_id", properties=properties)
    return back.select(*[F.col(c.upper()).alias(c) for c in ACCOUNT_COLUMNS])


def expected_after_upsert(spark: SparkSession, root: str) -> DataFrame:
    """What :func:`database_upsert` must return, computed without the database."""
    accounts = load(spark, root, "accounts")
    kept = account_dml_of(accounts).select("account_id", "status")
    return accounts.drop("status").join(kept, "account_id").select(*ACCOUNT_COLUMNS)
