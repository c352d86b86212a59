"""Loan change feed: materialised tables, bag semantics, conditional writes, risk.

The feed carries ``+I`` (insert), ``-U``/``+U`` (update before/after) and
``-D`` (delete) rows with a global ``seq``.  Re-delivered changes share their
``seq`` and are dropped first.
"""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmill.functions.parse import parse_change_lines
from flowmill.operators.sequences import keyed_scan
from flowmill.sources.tables import load

IMAGE = ["account_id", "amount", "apr", "edf", "term_days"]


def unique_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["seq"])


def last_changes(changes: DataFrame) -> DataFrame:
    """Per loan its last ``+I``/``+U``/``-D`` change; re-delivered changes are equal and change nothing."""
    return (changes.where(F.col("op").isin("+I", "+U", "-D")).groupBy("loan_id")
            .agg(F.max_by(F.struct("op", *IMAGE, "seq", "changed_at"), "seq").alias("c")).select("loan_id", "c.*"))


def live_loans(changes: DataFrame) -> DataFrame:
    """Current loan table: the loans whose last change is not a delete."""
    return last_changes(changes).where(F.col("op") != "-D").select(
        "loan_id", *IMAGE, F.col("seq").alias("last_seq"), "changed_at")


def loan_book(spark: SparkSession, root: str) -> DataFrame:
    return live_loans(load(spark, root, "loan_changes"))


LOAN_BOOK_CTE = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM loan_changes WHERE op IN ('+I', '+U', '-D')),
last AS (SELECT loan_id, arg_max(op, seq) AS op, arg_max(account_id, seq) AS account_id,
  arg_max(amount, seq) AS amount, arg_max(apr, seq) AS apr, arg_max(edf, seq) AS edf,
  arg_max(term_days, seq) AS term_days, max(seq) AS last_seq, arg_max(changed_at, seq) AS changed_at
  FROM c GROUP BY loan_id),
book AS (SELECT loan_id, account_id, amount, apr, edf, term_days, last_seq, changed_at FROM last WHERE op <> '-D')
"""
LOAN_BOOK_SQL = LOAN_BOOK_CTE + "SELECT * FROM book"


def refresh_last_changes(previous: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Fold new changes into a stored result of :func:`last_changes`.

    Deleted loans stay in the stored table with the ``seq`` of their delete, so
    an older change that arrives later does not bring a loan back;
    :func:`live_loans` of the result is the loan table.
    """
    return last_changes(previous.unionByName(new_changes.select(previous.columns)))


def loan_changelog_bag(spark: SparkSession, root: str) -> DataFrame:
    """Net copies per row image: ``+I``/``+U`` add one, ``-U``/``-D`` remove one."""
    c = unique_changes(load(spark, root, "loan_changes"))
    sign = F.when(F.col("op").isin("+I", "+U"), 1).when(F.col("op").isin("-U", "-D"), -1).otherwise(0)
    return (c.groupBy("loan_id", *IMAGE).agg(F.sum(sign).cast("long").alias("copies"))
            .where(F.col("copies") > 0))


LOAN_CHANGELOG_BAG_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM loan_changes)
SELECT loan_id, account_id, amount, apr, edf, term_days, CAST(sum(CASE WHEN op IN ('+I', '+U') THEN 1
  WHEN op IN ('-U', '-D') THEN -1 ELSE 0 END) AS BIGINT) AS copies
FROM c GROUP BY ALL HAVING sum(CASE WHEN op IN ('+I', '+U') THEN 1 WHEN op IN ('-U', '-D') THEN -1 ELSE 0 END) > 0
"""


# --------------------------------------------------------------------------- compare and set

CAS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("apr", T.DoubleType()),
    T.StructField("edf", T.DoubleType()),
    T.StructField("term_days", T.IntegerType()),
])


def _conditional_writes(batches):
    """Apply changes in the order of loan and ``seq``; only the loan at hand is remembered from batch to batch."""
    def ended(loan, current):
        return [("live", loan, None, *current)] if current else []

    loan = current = expected = None
    for pdf in batches:
        out = []
        for row in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None):
            changed, op, seq, image = row[0], row[1], row[2], row[3:]
            refused = ("rejected", changed, seq, *image)
            if changed != loan:
                out += ended(loan, current)
                loan, current, expected = changed, None, None
            if op == "+I":
                if current is None:
                    current = image
                else:
                    out.append(refused)
            elif op == "-U":
                expected = refused
            elif op == "+U":
                if expected and current == expected[3:]:
                    current = image
                else:
                    out += [expected, refused] if expected else [refused]
                expected = None
            elif op == "-D":
                if current == image:
                    current = None
                else:
                    out.append(refused)
        yield pd.DataFrame(out, columns=CAS_SCHEMA.names)
    yield pd.DataFrame(ended(loan, current), columns=CAS_SCHEMA.names)


def compare_and_set(changes: DataFrame) -> DataFrame:
    """Conditional application of the feed, per loan in ``seq`` order.

    Returns ``kind`` = ``live`` rows (final table) and ``rejected`` rows (with
    their ``seq``).  A task reads its loans one after the other as a stream of
    Arrow batches.
    """
    c = unique_changes(changes).select("loan_id", "op", "seq", *IMAGE)
    return c.repartition("loan_id").sortWithinPartitions("loan_id", "seq").mapInPandas(_conditional_writes, CAS_SCHEMA)


def loan_compare_and_set(spark: SparkSession, root: str) -> DataFrame:
    result = compare_and_set(load(spark, root, "loan_changes"))
    return result.where(F.col("kind") == "live").select("loan_id", *IMAGE)


# --------------------------------------------------------------------------- account views

def account_loan_totals_of(book: DataFrame) -> DataFrame:
    return book.groupBy("account_id").agg(F.count(F.lit(1)).alias("loans"),
                                          F.sum("amount").alias("total_amount"))


def account_loan_totals(spark: SparkSession, root: str) -> DataFrame:
    return account_loan_totals_of(loan_book(spark, root))


ACCOUNT_LOAN_TOTALS_SQL = LOAN_BOOK_CTE + """
SELECT account_id, count(*) AS loans, sum(amount) AS total_amount FROM book GROUP BY account_id
"""


def top_loans_of(book: DataFrame, n: int = 2) -> DataFrame:
    w = Window.partitionBy("account_id").orderBy(F.col("amount").desc(), F.col("loan_id"))
    return (book.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n).select("account_id", "position", "loan_id", "amount"))


def top_loans_per_account(spark: SparkSession, root: str) -> DataFrame:
    return top_loans_of(loan_book(spark, root))


TOP_LOANS_PER_ACCOUNT_SQL = LOAN_BOOK_CTE + """,
r AS (SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, loan_id) AS INTEGER)
      AS position, loan_id, amount FROM book)
SELECT * FROM r WHERE position <= 2
"""

WATCH_CUT = datetime(2026, 3, 10, 0, 0, 0)


def large_loan_watch(spark: SparkSession, root: str, cut: datetime = WATCH_CUT,
                     threshold: float = 50_000.0) -> DataFrame:
    """Large loans of the snapshot at ``cut``, then later changes that make a loan large."""
    c = unique_changes(load(spark, root, "loan_changes"))
    snapshot = live_loans(c.where(F.col("changed_at") < F.lit(cut)))
    initial = snapshot.where(F.col("amount") > threshold).select(
        F.lit("initial").alias("phase"), "loan_id", F.col("last_seq").alias("seq"), "amount")
    updates = c.where((F.col("changed_at") >= F.lit(cut)) & F.col("op").isin("+I", "+U")
                      & (F.col("amount") > threshold)).select(
        F.lit("update").alias("phase"), "loan_id", "seq", "amount")
    return initial.unionByName(updates)


LARGE_LOAN_WATCH_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM loan_changes),
s AS (SELECT * FROM c WHERE changed_at < TIMESTAMP '2026-03-10 00:00:00' AND op IN ('+I', '+U', '-D')),
last AS (SELECT loan_id, arg_max(op, seq) AS op, arg_max(amount, seq) AS amount, max(seq) AS seq FROM s GROUP BY loan_id)
SELECT 'initial' AS phase, loan_id, seq, amount FROM last WHERE op <> '-D' AND amount > 50000
UNION ALL
SELECT 'update', loan_id, seq, amount FROM c
WHERE changed_at >= TIMESTAMP '2026-03-10 00:00:00' AND op IN ('+I', '+U') AND amount > 50000
"""


# --------------------------------------------------------------------------- risk

def scenario_risk(book: DataFrame, scenarios: int = 10_000, horizon_days: int = 365,
                  confidence: float = 0.95, seed: int = 42) -> DataFrame:
    """Expected loss and the ``confidence`` loss quantile over ``scenarios``
    simulated scenarios.

    A scenario's loss is ``C + sum(w_i * D_i)`` with ``C = -sum(a r t)``,
    ``w_i = a (1 + 2 r t)`` and ``D_i`` a Bernoulli(pd_i) draw, independent
    across loans.  Draws are Latin-hypercube stratified per loan: scenario
    ``s`` of loan ``i`` uses the stratum ``(a_i s + b_i) mod n`` (an affine
    permutation from a seeded hash of the loan id) plus a seeded jitter, so
    every loan defaults in its expected share of scenarios and the quantile
    carries less sampling noise.  Each loan emits only the scenarios in which
    it defaults (evaluated in a JVM higher-order function), never the full
    loan-by-scenario product; the per-scenario sums are an ``n``-row aggregate.
    ``var95`` is the loss of the last scenario, in ascending loss order, whose
    position share ``k / n`` is at most ``confidence``.
    """
    loans = book.where(F.col("apr").isNotNull())
    t = F.least(F.col("term_days"), F.lit(horizon_days)) / F.lit(365.0)
    pd_ = 1 - F.pow(1 - F.col("edf"), t)
    h = F.xxhash64(F.lit(seed), F.col("loan_id"))
    mult = (F.pmod(h, F.lit(scenarios // 2)) * 2 + 1)
    mult = F.when(mult % 5 == 0, mult + 2).otherwise(mult)
    enriched = loans.select("loan_id", "amount", "apr", t.alias("t"), pd_.alias("pd"),
                            mult.alias("_a"), F.pmod(F.xxhash64(F.lit(seed + 1), F.col("loan_id")),
                                                    F.lit(scenarios)).alias("_b"))
    gain = F.col("amount") * F.col("apr") * F.col("t")
    weight = F.col("amount") * (1 + 2 * F.col("apr") * F.col("t"))
    summary = enriched.agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("pd") * F.col("amount") * (1 + F.col("apr") * F.col("t"))
              - (1 - F.col("pd")) * gain).alias("expected_loss"),
        F.sum(-gain).alias("_base"))
    scale = float(2 ** 63)

    def defaults(s):
        stratum = F.pmod(F.col("_a") * s + F.col("_b"), F.lit(scenarios))
        jitter = F.xxhash64(F.lit(seed + 2), F.col("loan_id"), s).bitwiseAND(
            F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(scale)
        return (stratum + jitter) / F.lit(float(scenarios)) < F.col("pd")

    hits = enriched.select(weight.alias("w"), F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(scenarios - 1)), defaults)).alias("scenario"))
    per_scenario = hits.groupBy("scenario").agg(F.sum("w").alias("_hit"))
    base = summary.select("_base").scalar()
    losses = (book.sparkSession.range(scenarios).withColumnRenamed("id", "scenario")
              .join(per_scenario, "scenario", "left")
              .select((base + F.coalesce("_hit", F.lit(0.0))).alias("loss"), "scenario"))
    # One row per scenario: the scenario count is a parameter, not data size.
    position = F.row_number().over(Window.orderBy("loss", "scenario"))
    ranked = losses.select("loss", (position / F.lit(float(scenarios))).alias("share"))
    var = ranked.where(F.col("share") <= confidence).agg(F.max("loss")).scalar()
    return summary.select(F.col("loans").cast("long"), "expected_loss", var.alias("var95"))


def _loan_terms(book: DataFrame, horizon_days: int) -> DataFrame:
    loans = book.where(F.col("apr").isNotNull())
    t = F.least(F.col("term_days"), F.lit(horizon_days)) / F.lit(365.0)
    return loans.select("loan_id", "amount", "apr", t.alias("t"),
                        (1 - F.pow(1 - F.col("edf"), t)).alias("pd"))


SERIES_LIMIT = 0.25  # loans with pd up to this use the power series; others are summed directly


def _series_coefficients(terms_count: int):
    """``coef[j, l]``: log(1 - p + p z) = sum_l z^l sum_j p^j coef[j, l], for j = 1..J."""
    import numpy as np
    from math import comb
    coef = np.zeros((terms_count + 1, terms_count + 1))
    for j in range(1, terms_count + 1):
        for l in range(j + 1):
            coef[j, l] = (-1) ** (l + 1) * comb(j, l) / j
    return coef


def _lattice_pass(bins: int, delta: float, terms_count: int):
    """One pass over a partition's loans, returning ``part, idx, re, im`` rows.

    * ``part = 0``: the histogram ``sum_i a_l(p_i)`` by residue ``l * m_i mod
      bins`` over loans with ``p <= SERIES_LIMIT``, where ``m_i`` is ``w_i`` on
      the grid.  ``log(1 - p + p z^m) = sum_l a_l(p) z^(l m)``, so the log
      characteristic function of these loans is the discrete Fourier
      transform of the histogram.  Only non-zero cells are emitted.
    * ``part = 1``: the exact ``sum_i log(1 - p_i + p_i z_k^m_i)`` at every
      frequency ``k`` for the other loans (emitted only when there are some).
    * ``part = 2``: ``sum p m`` (idx 0), ``sum p (w - m delta)`` (idx 1) and
      ``sum min(m, 0)`` (idx 2), the lattice mean, rounding bias and floor.

    At most ``2 bins + 3`` rows leave a task whatever its loan count.
    """
    import numpy as np
    coef = _series_coefficients(terms_count)[1:]
    powers = np.arange(1, terms_count + 1)
    ls = np.arange(terms_count + 1)

    def run(batches):
        hist = np.zeros(bins)
        direct = None
        stats = np.zeros(3)
        for pdf in batches:
            w, p = pdf["w"].to_numpy(), pdf["pd"].to_numpy()
            m = np.rint(w / delta).astype(np.int64)
            stats += [(p * m).sum(), (p * (w - m * delta)).sum(), np.minimum(m, 0).sum()]
            low = p <= SERIES_LIMIT
            if low.any():
                a = (p[low][:, None] ** powers[None, :]) @ coef
                cells = (m[low][:, None] * ls[None, :]) % bins
                hist += np.bincount(cells.ravel(), weights=a.ravel(), minlength=bins)
            if (~low).any():
                k = np.arange(bins)
                direct = np.zeros(bins, dtype=np.complex128) if direct is None else direct
                mh, ph = m[~low], p[~low]
                for lo in range(0, len(mh), 16):
                    mm, pp = mh[lo:lo + 16, None], ph[lo:lo + 16, None]
                    z = np.exp(-2j * np.pi * ((mm * k[None, :]) % bins) / bins)
                    direct += np.log(1 - pp + pp * z).sum(axis=0)
        keep = np.nonzero(hist)[0]
        frames = [pd.DataFrame({"part": 0, "idx": keep, "re": hist[keep], "im": 0.0}),
                  pd.DataFrame({"part": 2, "idx": np.arange(3), "re": stats, "im": 0.0})]
        if direct is not None:
            frames.append(pd.DataFrame({"part": 1, "idx": np.arange(bins), "re": direct.real, "im": direct.imag}))
        yield pd.concat(frames, ignore_index=True)

    return run


def loss_quantile(terms: DataFrame, confidence: float = 0.95, min_bins: int = 1 << 16,
                  max_bins: int = 1 << 24) -> float | None:
    """The ``confidence`` quantile of ``C + sum(w_i D_i)``, D_i ~ Bernoulli(pd_i) independent.

    Exact up to a lattice: each default loss ``w_i`` is rounded to a grid
    step ``delta`` (the rounding's mean is added back), and the distribution
    of the lattice sum is recovered from its characteristic function with
    one FFT.  The lattice covers the whole support when that is narrow, else
    a window of ``20 sd + 10 max(w)`` around the mean, which holds all but
    a negligible tail (Bernstein); the number of cells grows with the
    standard deviation in units of a typical loss, so the step stays a
    small fraction of a loan as the book grows.

    Two passes over the loans: an aggregate that fixes the grid, then
    :func:`_lattice_pass`, whose per-task vectors Spark sums by cell.  The
    driver receives fixed-size vectors only.
    """
    import numpy as np

    gain = F.col("amount") * F.col("apr") * F.col("t")
    w = F.col("amount") * (1 + 2 * F.col("apr") * F.col("t"))
    book = terms.select(w.alias("w"), F.col("pd"), (-gain).alias("c")).where(
        F.col("w").isNotNull() & F.col("pd").isNotNull())
    low = F.col("pd") <= SERIES_LIMIT
    tot = book.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs("w")).alias("W"), F.sum("c").alias("C"),
        F.sum(F.col("w") * F.col("w") * F.col("pd") * (1 - F.col("pd"))).alias("var"),
        F.sum(F.col("w") * F.col("w") * F.col("pd")).alias("w2p"), F.sum("pd").alias("p1"),
        F.max(F.abs("w")).alias("wmax"), F.max(F.when(low, F.col("pd"))).alias("plow")).first()
    if not tot["n"]:
        return None
    if not tot["W"] or not tot["p1"]:
        return float(tot["C"])
    sd = float(np.sqrt(max(tot["var"], 0.0)))
    half = 20 * sd + 10 * float(tot["wmax"])
    typical = float(np.sqrt(tot["w2p"] / tot["p1"]))
    want = 2 * half / max(typical / 8, 1e-300)
    bins = int(min(max_bins, max(min_bins, 1 << int(np.ceil(np.log2(max(want, 2)))))))
    whole = float(tot["W"]) <= 2 * half
    delta = float(tot["W"]) / (bins // 2) if whole else 2 * half / bins
    x = 2 * float(tot["plow"] or 0.0)
    count = 1 if x == 0 else int(min(64, max(1, np.ceil(np.log(1e-17) / np.log(x)))))

    out = (book.mapInPandas(_lattice_pass(bins, delta, count), "part int, idx long, re double, im double")
           .groupBy("part", "idx").agg(F.sum("re").alias("re"), F.sum("im").alias("im")).toPandas())
    hist = np.zeros(bins)
    series = out[out.part == 0]
    hist[series.idx.to_numpy()] = series.re.to_numpy()
    log_cf = np.fft.fft(hist)
    direct = out[out.part == 1]
    log_cf[direct.idx.to_numpy()] += direct.re.to_numpy() + 1j * direct.im.to_numpy()
    stats = out[out.part == 2].set_index("idx").re.reindex(range(3), fill_value=0.0).to_numpy()

    pmf = np.clip(np.fft.ifft(np.exp(log_cf)).real, 0, None)
    cells = np.arange(bins)
    if whole:
        # The lattice sum lies in [floor, floor + bins): no two values share a cell.
        value = stats[2] + np.mod(cells - stats[2], bins)
    else:
        value = cells + bins * np.rint((stats[0] - cells) / bins)
    order = np.argsort(value, kind="stable")
    cdf = np.cumsum(pmf[order]) / pmf.sum()
    idx = int(np.searchsorted(cdf, confidence - 1e-12))
    return float(tot["C"]) + float(stats[1]) + float(value[order][idx]) * delta


def portfolio_risk_of(book: DataFrame, horizon_days: int = 365, confidence: float = 0.95) -> DataFrame:
    """Loan count, exact expected loss and the ``confidence`` loss quantile.

    Loss of a loan over ``t = min(term, horizon) / 365`` years is
    ``a (1 + r t)`` on default (probability ``1 - (1 - edf)^t``), else
    ``-a r t``.  The quantile comes from the loss distribution itself
    (:func:`loss_quantile`), which is what any number of simulated scenarios
    estimates; :func:`scenario_risk` gives the scenario-based estimate.
    """
    terms = _loan_terms(book, horizon_days).persist()
    try:
        gain = F.col("amount") * F.col("apr") * F.col("t")
        summary = terms.agg(
            F.count(F.lit(1)).cast("long").alias("loans"),
            F.sum(F.col("pd") * F.col("amount") * (1 + F.col("apr") * F.col("t"))
                  - (1 - F.col("pd")) * gain).alias("expected_loss")).first()
        var = loss_quantile(terms, confidence)
    finally:
        terms.unpersist()
    # One aggregate row, built from the three numbers the passes returned.
    return book.sparkSession.createDataFrame(
        [(summary["loans"], summary["expected_loss"], var)], RISK_SCHEMA)


RISK_SCHEMA = T.StructType([T.StructField("loans", T.LongType()), T.StructField("expected_loss", T.DoubleType()),
                            T.StructField("var95", T.DoubleType())])


def portfolio_risk(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_risk_of(loan_book(spark, root))


# --------------------------------------------------------------------------- history

def loan_versions_of(changes: DataFrame) -> DataFrame:
    """Every version of every loan, valid from its change to the loan's next one.

    The changes are scanned backwards, so each sees the change after it; a
    version's number is what remains of the loan's versions at that point.
    """
    kept = unique_changes(changes.where(F.col("op").isin("+I", "+U", "-D")))
    opens = F.when(F.col("op") != "-D", 1).otherwise(0)
    totals = kept.groupBy(F.col("loan_id").alias("_loan")).agg(F.sum(opens).alias("_versions"))
    scanned = keyed_scan(kept.withColumn("_back", -F.col("seq")), ["loan_id"], ["_back"], sums={"_from_end": opens},
                         lags={"valid_to": F.col("changed_at")}, number_col=None)
    return (scanned.where(F.col("op") != "-D").join(totals, F.col("loan_id").eqNullSafe(F.col("_loan")))
            .select("loan_id", (F.col("_versions") - F.col("_from_end") + 1).cast("int").alias("version"), *IMAGE,
                    F.col("changed_at").alias("valid_from"), "valid_to"))


def loan_versions(spark: SparkSession, root: str) -> DataFrame:
    return loan_versions_of(load(spark, root, "loan_changes"))


LOAN_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM loan_changes WHERE op IN ('+I', '+U', '-D')),
n AS (SELECT *, lead(changed_at) OVER w AS valid_to, sum(CASE WHEN op = '-D' THEN 0 ELSE 1 END) OVER w AS version
  FROM c WINDOW w AS (PARTITION BY loan_id ORDER BY seq))
SELECT loan_id, CAST(version AS INTEGER) AS version, account_id, amount, apr, edf, term_days, changed_at AS valid_from, valid_to
FROM n WHERE op <> '-D'
"""


#: Fields of a change line after its kind.
CHANGE_LINE_FIELDS = {"seq": "long", "loan_id": "long", "account_id": "long", "amount": "double", "apr": "double", "edf": "double",
                      "term_days": "int", "changed_at": "timestamp"}


def ingest_change_lines(lines: DataFrame, fields: dict[str, str] = CHANGE_LINE_FIELDS, sep: str = "|",
                        optional: tuple[str, ...] = ("apr",)) -> tuple[DataFrame, DataFrame]:
    """``(changes, rejected)``: the typed change feed of delimited lines, and the lines that are none, unchanged."""
    parsed = parse_change_lines(lines, fields, sep, optional)
    return parsed.where("_good").select("op", *fields), parsed.where("NOT _good").select(*lines.columns)
