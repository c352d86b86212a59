"""Card accounts, transactions and currency rates.

Transactions re-delivered under the same ``txn_id`` are identical copies and
are removed with one shuffle on ``txn_id``.  Joins to ``accounts`` are not
forced to broadcast; adaptive execution picks a broadcast only when the
measured size of the account side is under the threshold.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmill.functions.text import normalize_label_part
from flowmill.operators.joins import asof_join, lookup
from flowmill.operators.sequences import keyed_scan
from flowmill.sources.tables import load


def unique_txns(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id`` (re-deliveries are identical copies)."""
    return txns.dropDuplicates(["txn_id"])


def normalized_currency(c: str = "currency"):
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return unique_txns(load(spark, root, "account_txns"))


TXNS_CTE = """
WITH txns AS (SELECT DISTINCT ON (txn_id) * FROM account_txns)
"""


# --------------------------------------------------------------------------- fraud

def fraud_alerts_of(txns: DataFrame, small: float = 1.0, large: float = 500.0,
                    within_seconds: int = 60) -> DataFrame:
    """Large amounts that directly follow a tiny one on the same account.

    Null amounts are removed first, so they never break a sequence.  The
    predecessor comes from a bucketed per-account scan, so the busiest account
    does not end up in one task.
    """
    t = txns.where(F.col("amount").isNotNull())
    scanned = keyed_scan(t, ["account_id"], ["ts", "txn_id"],
                         lags={"_p_amount": F.col("amount"), "_p_ts": F.col("ts"),
                               "_p_txn": F.col("txn_id")}, number_col=None)
    gap = F.unix_micros("ts") - F.unix_micros("_p_ts")
    alert = ((F.col("amount") > large) & (F.col("_p_amount") < small)
             & (gap < within_seconds * 1_000_000))
    return scanned.where(alert).select("account_id", F.col("_p_txn").alias("small_txn_id"),
                                       "txn_id", "ts", "amount")


def fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    return fraud_alerts_of(transactions(spark, root))


FRAUD_ALERTS_SQL = TXNS_CTE + """,
o AS (SELECT account_id, txn_id, ts, amount,
  lag(amount) OVER w AS p_amount, lag(ts) OVER w AS p_ts, lag(txn_id) OVER w AS p_txn
  FROM txns WHERE amount IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
SELECT account_id, p_txn AS small_txn_id, txn_id, ts, amount FROM o
WHERE amount > 500.0 AND p_amount < 1.0 AND ts - p_ts < INTERVAL 1 MINUTE
"""


def alert_account_details(spark: SparkSession, root: str) -> DataFrame:
    """Account records of every account with a fraud alert, with its alert count."""
    alerts = fraud_alerts(spark, root).groupBy("account_id").agg(F.count(F.lit(1)).alias("alerts"))
    accounts = load(spark, root, "accounts")
    return accounts.join(alerts, "account_id").select(
        "account_id", "owner_name", "status", "balance", "alerts")


ALERT_ACCOUNT_DETAILS_SQL = FRAUD_ALERTS_SQL.replace(
    "SELECT account_id, p_txn AS small_txn_id, txn_id, ts, amount FROM o",
    ", alerts AS (SELECT account_id, p_txn AS small_txn_id, txn_id, ts, amount FROM o") + """)
SELECT a.account_id, a.owner_name, a.status, a.balance, count(*) AS alerts
FROM alerts JOIN accounts a USING (account_id) GROUP BY ALL
"""


# --------------------------------------------------------------------------- fx

def rate_versions(rates: DataFrame) -> DataFrame:
    """Non-null rates; the latest publication wins per currency and ``valid_from``."""
    r = rates.where(F.col("rate").isNotNull()).withColumn("currency", normalized_currency())
    return (r.groupBy("currency", "valid_from")
            .agg(F.max_by(F.struct("rate", "published_at"), "published_at").alias("v"))
            .select("currency", "valid_from", "v.rate", "v.published_at"))


def convert_payments(txns: DataFrame, rates: DataFrame, publish_delay_seconds: int | None = None) -> DataFrame:
    """Each transaction with the rate version valid at its event time.

    With ``publish_delay_seconds`` a rate row is visible to a transaction only
    once ``published_at <= ts + delay``; without it, publication time is
    ignored and event time alone decides.
    """
    t = txns.withColumn("currency", normalized_currency())
    r = rates.where(F.col("rate").isNotNull()).withColumn("currency", normalized_currency())
    if publish_delay_seconds is None:
        eff = F.col("valid_from")
    else:
        eff = F.greatest(F.col("valid_from"),
                         F.col("published_at") - F.make_dt_interval(secs=F.lit(publish_delay_seconds)))
    version = F.struct("valid_from", "published_at", "rate")
    joined = asof_join(t, r, "currency", "ts", eff, version, "_v")
    return (joined.where(F.col("_v").isNotNull())
            .select("txn_id", "account_id", "ts", "currency", "amount",
                    F.col("_v.rate").alias("rate"), F.col("_v.valid_from").alias("valid_from"),
                    (F.col("amount") * F.col("_v.rate")).alias("converted")))


def fx_converted_payments(spark: SparkSession, root: str) -> DataFrame:
    return convert_payments(transactions(spark, root), load(spark, root, "fx_rates"))


FX_CONVERTED_PAYMENTS_SQL = TXNS_CTE + r""",
t AS (SELECT txn_id, account_id, ts, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, amount FROM txns),
r AS (SELECT upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, valid_from,
      arg_max(rate, published_at) AS rate FROM fx_rates WHERE rate IS NOT NULL GROUP BY ALL)
SELECT t.txn_id, t.account_id, t.ts, t.currency, t.amount, r.rate, r.valid_from, t.amount * r.rate AS converted
FROM t ASOF JOIN r ON t.currency = r.currency AND t.ts >= r.valid_from
"""


def fx_stream_conversion_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the streaming conversion: rates visible once published (+2 s)."""
    return convert_payments(transactions(spark, root), load(spark, root, "fx_rates"), 2)


FX_STREAM_CONVERSION_BATCH_SQL = TXNS_CTE + r""",
t AS (SELECT txn_id, account_id, ts, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, amount FROM txns),
r AS (SELECT upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, valid_from, published_at, rate
      FROM fx_rates WHERE rate IS NOT NULL),
c AS (SELECT t.*, r.rate, r.valid_from,
  row_number() OVER (PARTITION BY t.txn_id ORDER BY r.valid_from DESC, r.published_at DESC) AS k
  FROM t JOIN r ON t.currency = r.currency AND r.valid_from <= t.ts
  AND r.published_at <= t.ts + INTERVAL 2 SECOND)
SELECT txn_id, account_id, ts, currency, amount, rate, valid_from, amount * rate AS converted FROM c WHERE k = 1
"""


def currency_top_movers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` currencies whose rate rose most from the first to the latest version."""
    v = rate_versions(load(spark, root, "fx_rates"))
    moves = v.groupBy("currency").agg(F.min_by("rate", "valid_from").alias("open_rate"),
                                      F.max_by("rate", "valid_from").alias("latest_rate"))
    moves = moves.withColumn("move", F.col("latest_rate") - F.col("open_rate"))
    order = [F.col("move").desc(), F.col("currency")]
    best = moves.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "currency", "open_rate", "latest_rate", "move")


CURRENCY_TOP_MOVERS_SQL = r"""
WITH r AS (SELECT upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, valid_from,
      arg_max(rate, published_at) AS rate FROM fx_rates WHERE rate IS NOT NULL GROUP BY ALL),
m AS (SELECT currency, arg_min(rate, valid_from) AS open_rate, arg_max(rate, valid_from) AS latest_rate
      FROM r GROUP BY currency)
SELECT CAST(row_number() OVER (ORDER BY latest_rate - open_rate DESC, currency) AS INTEGER) AS position,
       currency, open_rate, latest_rate, latest_rate - open_rate AS move
FROM m ORDER BY latest_rate - open_rate DESC, currency LIMIT 3
"""


# --------------------------------------------------------------------------- balances

def apply_balance_batches(accounts: DataFrame, txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(new balances, failed batches)`` for per-minute batches of transactions.

    A batch naming an account absent from ``accounts`` fails whole; the others
    add their per-account sums (decimal cents, half-up) to the balances.
    """
    t = (txns.where(F.col("amount").isNotNull())
         .withColumn("amount", F.round(F.col("amount"), 2).cast("decimal(20,2)"))
         .withColumn("batch", F.date_trunc("minute", "ts")))
    known = accounts.select("account_id")
    unknown = t.join(known, "account_id", "left_anti")
    failed = unknown.groupBy("batch").agg(F.sort_array(F.collect_set("account_id")).alias("unknown_accounts"))
    applied = (t.join(failed.select("batch"), "batch", "left_anti")
               .groupBy("account_id").agg(F.sum("amount").alias("_delta"),
                                          F.count(F.lit(1)).alias("applied_txns")))
    balances = (accounts.join(applied, "account_id", "left")
                .select("account_id",
                        (F.col("balance") + F.coalesce("_delta", F.lit(0))).cast("decimal(20,2)").alias("balance"),
                        F.coalesce("applied_txns", F.lit(0)).cast("long").alias("applied_txns")))
    return balances, failed


def account_balance_update(spark: SparkSession, root: str) -> DataFrame:
    return apply_balance_batches(load(spark, root, "accounts"), transactions(spark, root))[0]


ACCOUNT_BALANCE_UPDATE_SQL = TXNS_CTE + """,
t AS (SELECT account_id, CAST(amount AS DECIMAL(20,2)) AS amount, date_trunc('minute', ts) AS batch
      FROM txns WHERE amount IS NOT NULL),
failed AS (SELECT DISTINCT batch FROM t WHERE account_id NOT IN (SELECT account_id FROM accounts)),
applied AS (SELECT account_id, sum(amount) AS delta, count(*) AS n FROM t
            WHERE batch NOT IN (SELECT batch FROM failed) GROUP BY account_id)
SELECT a.account_id, CAST(a.balance + coalesce(delta, 0) AS DECIMAL(20,2)) AS balance,
       coalesce(n, 0) AS applied_txns
FROM accounts a LEFT JOIN applied USING (account_id)
"""


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose account is not in ``accounts``."""
    return (transactions(spark, root)
            .join(load(spark, root, "accounts").select("account_id"), "account_id", "left_anti")
            .select("txn_id", "account_id", "ts", "amount"))


ORPHAN_TRANSACTIONS_SQL = TXNS_CTE + """
SELECT txn_id, account_id, ts, amount FROM txns WHERE account_id NOT IN (SELECT account_id FROM accounts)
"""


def blocked_account_txns(spark: SparkSession, root: str) -> DataFrame:
    """Transactions on frozen or closed accounts."""
    blocked = (load(spark, root, "accounts").where(F.col("status").isin("frozen", "closed"))
               .select("account_id", "status"))
    return (transactions(spark, root).join(blocked, "account_id")
            .select("txn_id", "account_id", "status", "ts", "amount"))


BLOCKED_ACCOUNT_TXNS_SQL = TXNS_CTE + """
SELECT t.txn_id, t.account_id, a.status, t.ts, t.amount FROM txns t JOIN accounts a USING (account_id)
WHERE a.status IN ('frozen', 'closed')
"""


def account_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account and UTC day: counts, sum, min, max, mean and distinct currencies."""
    t = transactions(spark, root)
    return t.groupBy("account_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"), F.count("amount").alias("amounts"),
        F.sum("amount").alias("total"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"), F.avg("amount").alias("mean_amount"),
        F.count_distinct(normalized_currency()).alias("currencies"))


ACCOUNT_DAILY_SUMMARY_SQL = TXNS_CTE + r"""
SELECT account_id, CAST(ts AS DATE) AS day, count(*) AS txns, count(amount) AS amounts, sum(amount) AS total,
  min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount,
  count(DISTINCT upper(regexp_replace(currency, '^\s+|\s+$', '', 'g'))) AS currencies
FROM txns GROUP BY ALL
"""


def account_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    """``NAME, STATUS`` labels: upper case, ASCII word characters only, single blanks."""
    a = load(spark, root, "accounts")
    return a.select("account_id", F.concat(normalize_label_part(F.col("owner_name")), F.lit(", "),
                                           normalize_label_part(F.col("status"))).alias("label"))


_NORM = r"trim(regexp_replace(upper(regexp_replace({c}, '[^A-Za-z0-9_\s]', ' ', 'g')), '\s+', ' ', 'g'))"
ACCOUNT_NAME_NORMALIZE_SQL = (
    "SELECT account_id, " + _NORM.format(c="owner_name") + " || ', ' || " + _NORM.format(c="status")
    + " AS label FROM accounts")


SEARCH_PARAMS = {"status": "open", "low": 1000.00, "high": 5000.00, "pattern": "Ka%"}


def account_search(spark: SparkSession, root: str, status: str = "open", low: float = 1000.00,
                   high: float = 5000.00, pattern: str = "Ka%") -> DataFrame:
    """Accounts by status, balance range and ``LIKE`` pattern, via bound SQL parameters."""
    return spark.sql(
        "SELECT account_id, owner_name, balance FROM {accounts} "
        "WHERE status = :status AND balance BETWEEN :low AND :high AND owner_name LIKE :pattern",
        args={"status": status, "low": low, "high": high, "pattern": pattern},
        accounts=load(spark, root, "accounts"))


ACCOUNT_SEARCH_SQL = """
SELECT account_id, owner_name, balance FROM accounts
WHERE status = 'open' AND balance BETWEEN 1000.00 AND 5000.00 AND owner_name LIKE 'Ka%'
"""


def txn_owner_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with their owner's name, ``Unknown`` for unknown accounts."""
    owners = load(spark, root, "accounts").select("account_id", "owner_name")
    return lookup(transactions(spark, root), owners, "account_id", {"owner_name": "Unknown"}) \
        .select("txn_id", "account_id", "ts", "amount", "owner_name")


TXN_OWNER_LOOKUP_SQL = TXNS_CTE + """
SELECT t.txn_id, t.account_id, t.ts, t.amount, coalesce(a.owner_name, 'Unknown') AS owner_name
FROM txns t LEFT JOIN accounts a USING (account_id)
"""


def update_where(df: DataFrame, predicate, assignments: dict) -> DataFrame:
    """Rows where ``predicate`` is true get ``assignments``; null counts as false."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, predicate) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def account_dml_of(accounts: DataFrame) -> DataFrame:
    updated = update_where(accounts, (F.col("status") == "open") & (F.col("balance") < 0),
                           {"status": F.lit("frozen")})
    return delete_where(updated, F.col("status") == "closed") \
        .select("account_id", "owner_name", "balance", "status")


def account_dml(spark: SparkSession, root: str) -> DataFrame:
    return account_dml_of(load(spark, root, "accounts"))


ACCOUNT_DML_SQL = """
WITH u AS (SELECT account_id, owner_name, balance,
  CASE WHEN status = 'open' AND balance < 0 THEN 'frozen' ELSE status END AS status FROM accounts)
SELECT * FROM u WHERE status IS DISTINCT FROM 'closed'
"""


def account_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per account: sorted transaction ids and sorted live loan ids, side by side."""
    from flowmill.plans.loans import live_loans
    txn_ids = (load(spark, root, "account_txns").select("account_id", "txn_id").distinct()
               .groupBy("account_id").agg(F.sort_array(F.collect_list("txn_id")).alias("txn_ids")))
    loan_ids = (live_loans(load(spark, root, "loan_changes")).groupBy("account_id")
                .agg(F.sort_array(F.collect_list("loan_id")).alias("loan_ids")))
    empty = F.array().cast("array<bigint>")
    return (txn_ids.join(loan_ids, "account_id", "full")
            .select("account_id", F.coalesce("txn_ids", empty).alias("txn_ids"),
                    F.coalesce("loan_ids", empty).alias("loan_ids")))


def cogroup_long(spark: SparkSession, root: str) -> DataFrame:
    """Long form of the cogroup: ``account_id, side, id`` rows, no per-key list."""
    from flowmill.plans.loans import live_loans
    t = load(spark, root, "account_txns").select("account_id", F.lit("txn").alias("side"),
                                                 F.col("txn_id").alias("id")).distinct()
    loans = live_loans(load(spark, root, "loan_changes")).select(
        "account_id", F.lit("loan").alias("side"), F.col("loan_id").alias("id"))
    return t.unionByName(loans)


ACCOUNT_COGROUP_SQL = """
WITH t AS (SELECT account_id, list_sort(list(DISTINCT txn_id)) AS txn_ids FROM account_txns GROUP BY account_id),
c AS (SELECT DISTINCT ON (seq) * FROM loan_changes WHERE op IN ('+I', '+U', '-D')),
last AS (SELECT loan_id, arg_max(op, seq) AS op, arg_max(account_id, seq) AS account_id FROM c GROUP BY loan_id),
l AS (SELECT account_id, list_sort(list(loan_id)) AS loan_ids FROM last WHERE op <> '-D' GROUP BY account_id)
SELECT account_id, coalesce(t.txn_ids, []::BIGINT[]) AS txn_ids, coalesce(l.loan_ids, []::BIGINT[]) AS loan_ids
FROM t FULL OUTER JOIN l USING (account_id)
"""


# --------------------------------------------------------------------------- daily reports

def daily_balances_of(accounts: DataFrame, txns: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Closing balance of every account on every day, quiet days included.

    Transactions are totalled by account and day first, those before
    ``first_day`` as one day, so a window holds no more rows than the period has days.
    """
    before = first_day - timedelta(days=1)
    cents = F.round(F.col("amount").cast("string").cast("decimal(38,18)"), 2).cast("decimal(20,2)")
    finite = F.col("amount").isNotNull() & ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    moved = (txns.where(finite & (F.col("ts") < F.lit(last_day + timedelta(days=1)).cast("timestamp")))
             .groupBy("account_id", F.greatest(F.to_date("ts"), F.lit(before)).alias("day"))
             .agg(F.count("*").alias("n"), F.sum(cents).alias("change")))
    days = accounts.select("account_id", "balance", F.explode(F.sequence(F.lit(before), F.lit(last_day))).alias("day"))
    upto = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(moved, ["account_id", "day"], "left")
            .select("account_id", "day", F.coalesce("n", F.lit(0)).alias("transactions"),
                    (F.col("balance") + F.coalesce(F.sum("change").over(upto), F.lit(0))).cast("decimal(20,2)").alias("closing_balance"))
            .where(F.col("day") >= F.lit(first_day)))


def account_daily_balances(spark: SparkSession, root: str, first_day: date = date(2026, 3, 1),
                           last_day: date = date(2026, 3, 31)) -> DataFrame:
    return daily_balances_of(load(spark, root, "accounts"), transactions(spark, root), first_day, last_day)


ACCOUNT_DAILY_BALANCES_SQL = TXNS_CTE + """,
t AS (SELECT account_id, ts, CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,18)) AS DECIMAL(20,2)) AS amount FROM txns WHERE isfinite(amount)),
d AS (SELECT account_id, balance, CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day FROM accounts)
SELECT d.account_id, d.day, count(CASE WHEN CAST(ts AS DATE) = day THEN 1 END) AS transactions,
  CAST(any_value(balance) + coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS closing_balance
FROM d LEFT JOIN t ON t.account_id = d.account_id AND ts < day + INTERVAL 1 DAY GROUP BY d.account_id, d.day
"""


def currency_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Opening, highest, lowest and closing rate by currency and day, by aggregates that merge partial results."""
    return spark.sql("""
        WITH versions AS (
          SELECT currency, valid_from, max_by(rate, struct(published_at, rate)) AS rate FROM {rates}
          WHERE rate IS NOT NULL AND NOT isnan(rate) GROUP BY currency, valid_from)
        SELECT currency, to_date(valid_from) AS day, count(*) AS versions, min_by(rate, valid_from) AS open_rate,
               max(rate) AS high_rate, min(rate) AS low_rate, max_by(rate, valid_from) AS close_rate, max(valid_from) AS closed_at
        FROM versions GROUP BY ALL""", rates=load(spark, root, "fx_rates"))


CURRENCY_DAILY_BARS_SQL = """
WITH v AS (SELECT DISTINCT ON (currency, valid_from) currency, valid_from, rate FROM fx_rates
  WHERE rate IS NOT NULL AND NOT isnan(rate) ORDER BY currency, valid_from, published_at DESC NULLS LAST, rate DESC)
SELECT currency, CAST(valid_from AS DATE) AS day, count(*) AS versions, arg_min(rate, valid_from) AS open_rate, max(rate) AS high_rate,
  min(rate) AS low_rate, arg_max(rate, valid_from) AS close_rate, max(valid_from) AS closed_at FROM v GROUP BY ALL
"""
