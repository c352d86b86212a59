"""Exact decimal means with explicit rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_round_up(total: Column, count: Column, scale: int, out_type: str) -> Column:
    """``total / count`` at ``scale`` decimals, rounded away from zero.

    ``total`` must be a decimal with at most ``scale`` decimals.  The mean is
    computed on unscaled integers with quotient and remainder, because a
    decimal division would already round at its own scale.
    """
    q = (total * F.lit(10 ** scale)).cast("long")
    a = F.abs(q)
    r = a % count
    whole = ((a - r).cast("decimal(38,0)") / count.cast("decimal(38,0)")).cast("long")
    mag = F.when(r == 0, whole).otherwise(whole + 1)
    signed = F.when(q < 0, -mag).otherwise(mag)
    return (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(out_type)
