"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tz_localize") and getattr(v, "tzinfo", None) is None:
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows vs {len(duck_rows)} expected"
    a = sorted(spark_rows, key=_rounded_key)
    b = sorted(duck_rows, key=_rounded_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"{x} != {y}"


def _rounded_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((1, f"{x:.6g}"))
        elif x is None:
            out.append((0, ""))
        else:
            out.append((1, str(x)))
    return tuple(out)


def check_against_sql(df, folder: str, sql: str, rel: float = 1e-9):
    con = duck_for(folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), rel)
