"""Aggregates written in Python whose partial results merge.

Tasks fold their rows into one small state for each key first; only states go
through the shuffle, where those of one key are merged.  A key with many rows is
so summed up in many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: States that a task holds before it passes them on.
_HELD = 50_000


@dataclass(frozen=True)
class Aggregate:
    """``create`` makes an empty state, ``add`` folds rows of one key in, ``merge`` joins two states, ``finish`` gives the result.

    A state is a tuple with the fields of ``state`` (DDL), and a result one with
    those of ``result``.
    """

    create: Callable[[], tuple]
    add: Callable[[tuple, pd.DataFrame], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], tuple]
    state: str
    result: str


def aggregate_by(df: DataFrame, keys: list[str], aggregate: Aggregate) -> DataFrame:
    """One row for each key with the aggregate's result; null keys are a key of their own.

    An aggregate reads all columns of ``df``, so select what it needs.
    """
    types = [df.schema[k] for k in keys]
    states, results = (T.StructType([*types, *T.DataType.fromDDL(ddl).fields]) for ddl in (aggregate.state, aggregate.result))
    plain = lambda row: tuple(None if pd.isna(v) else v for v in row)

    def partial(batches):
        held: dict[tuple, tuple] = {}
        for pdf in batches:
            for key, rows in pdf.groupby(keys, dropna=False, sort=False):
                key = plain(key)
                held[key] = aggregate.add(held[key] if key in held else aggregate.create(), rows)
            if len(held) > _HELD:
                yield pd.DataFrame([(*k, *s) for k, s in held.items()], columns=states.names)
                held = {}
        if held:
            yield pd.DataFrame([(*k, *s) for k, s in held.items()], columns=states.names)

    def whole(batches):
        last, state = None, None
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False, name=None):
                key, part = plain(row[:len(keys)]), row[len(keys):]
                if key == last:
                    state = aggregate.merge(state, part)
                    continue
                if last is not None:
                    out.append((*last, *aggregate.finish(state)))
                last, state = key, part
            yield pd.DataFrame(out, columns=results.names)
        if last is not None:
            yield pd.DataFrame([(*last, *aggregate.finish(state))], columns=results.names)

    parts = df.mapInPandas(partial, states)
    return parts.repartition(*map(F.col, keys)).sortWithinPartitions(*keys).mapInPandas(whole, results)
