"""Strict, JVM-side parsers for delimited text records.

Every parser returns the typed columns plus a boolean ``_good`` column, so a
single pass can route good rows onward and bad rows to a quarantine.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmill.functions.text import java_trim

# \z ends the text; $ would also match before a final line break.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
NEG_DIGITS = r"^-?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_int(c: Column, bits: int = 32, pattern: str = SIGNED_DIGITS) -> Column:
    """Integer from text made only of an optional sign and digits; null otherwise
    or when out of range."""
    target = "int" if bits == 32 else "long"
    return F.when(c.rlike(pattern), c.try_cast(target))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null instead of an overflow error."""
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def parse_game_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``user,team,score,ts_ms[,...]`` lines.

    Adds ``user, team, score, event_ts`` and ``_good``.  A line is good with at
    least four comma-separated fields (empty fields kept), the first two trimmed
    of control characters and blanks, a 32-bit score and a 64-bit epoch-millis
    timestamp made of an optional sign and digits.
    """
    f = F.split(F.col(line_col), ",", -1)
    parsed = df.withColumn("_f", f).select(
        "*",
        java_trim(F.get("_f", F.lit(0))).alias("user"),
        java_trim(F.get("_f", F.lit(1))).alias("team"),
        strict_int(java_trim(F.try_element_at("_f", F.lit(3))), 32).alias("score"),
        strict_int(java_trim(F.try_element_at("_f", F.lit(4))), 64).alias("_ts_ms"),
    )
    good = (F.size("_f") >= 4) & F.col("score").isNotNull() & F.col("_ts_ms").isNotNull()
    return (parsed.withColumn("event_ts", millis_to_timestamp(F.col("_ts_ms")))
            .withColumn("_good", good)
            .drop("_f"))


def parse_amount_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``code,sub_code,type,amount[,create_date]`` lines without trimming.

    Good with 4 or 5 fields, the first three non-empty, a 64-bit whole amount and
    an optional ``yyyy-MM-dd`` calendar date.
    """
    f = F.split(F.col(line_col), ",", -1)
    p = df.withColumn("_f", f)
    n = F.size("_f")
    date_text = F.when(n == 5, F.get("_f", F.lit(4)))
    create_date = F.when(date_text.rlike(ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
    amount = strict_int(F.try_element_at("_f", F.lit(4)), 64, NEG_DIGITS)
    date_ok = date_text.isNull() | (date_text == "") | create_date.isNotNull()
    good = ((n >= 4) & (n <= 5) & (F.col("_f")[0] != "") & (F.try_element_at("_f", F.lit(2)) != "")
            & (F.try_element_at("_f", F.lit(3)) != "") & amount.isNotNull() & date_ok)
    return p.select(
        "*",
        F.col("_f")[0].alias("code"),
        F.try_element_at("_f", F.lit(2)).alias("sub_code"),
        F.try_element_at("_f", F.lit(3)).alias("type"),
        amount.alias("amount"),
        create_date.alias("create_date"),
        F.coalesce(good, F.lit(False)).alias("_good"),
    ).drop("_f")


#: Words for the kinds of change in text lines, and their short forms.
CHANGE_KINDS = {"INSERT": "+I", "UPDATE_BEFORE": "-U", "UPDATE_AFTER": "+U", "DELETE": "-D"}


def parse_change_lines(df: DataFrame, fields: dict[str, str], sep: str = "|", optional: tuple[str, ...] = (),
                       line_col: str = "line") -> DataFrame:
    """Parse lines of a change kind and then ``fields`` (name: type), adding ``op``, the fields and ``_good``.

    A line is good with exactly these fields, a known kind in upper case and a
    value of its type in every field; only ``optional`` ones may be empty.
    """
    parsed = df.withColumn("_f", F.split(F.col(line_col), re.escape(sep), -1))
    kinds = F.create_map(*[F.lit(x) for pair in CHANGE_KINDS.items() for x in pair])
    text = {name: F.get("_f", F.lit(at)) for at, name in enumerate(fields, 1)}
    parsed = parsed.select("*", F.try_element_at(kinds, F.get("_f", F.lit(0))).alias("op"),
                           *[text[name].try_cast(kind).alias(name) for name, kind in fields.items()])
    good = (F.size("_f") == len(fields) + 1) & F.col("op").isNotNull()
    for name in fields:
        good = good & (F.col(name).isNotNull() | ((text[name] == "") if name in optional else F.lit(False)))
    return parsed.withColumn("_good", F.coalesce(good, F.lit(False))).drop("_f")
