"""Every job that has a SQL statement of its result is compared with DuckDB
on the smallest tables and on the tables with nulls, repeats and odd keys."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import check_against_sql

MODULES = ["text", "game", "accounts", "loans", "web", "graphs", "tpch", "exams", "messages", "amounts", "cars",
           "streams"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"flowmill.plans.{m}")
        for const in sorted(vars(mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                fn = const[:-4].lower()
                if callable(getattr(mod, fn, None)):
                    out.append(pytest.param(m, fn, const, id=f"{m}.{fn}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,fn,const", _cases())
def test_matches_sql(spark, module, fn, const, folder):
    mod = importlib.import_module(f"flowmill.plans.{module}")
    root = os.path.join(data_root(), folder)
    df = getattr(mod, fn)(spark, root)
    check_against_sql(df, root, getattr(mod, const))
