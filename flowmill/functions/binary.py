"""Fixed-layout binary decoding and encoding with JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _le_hex_to_int32(h: Column) -> Column:
    """8 hex digits of a little-endian int32 to a signed int."""
    be = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    unsigned = F.conv(be, 16, 10).cast("long")
    return F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned).cast("int")


def le_int32_pair(value: Column) -> tuple[Column, Column]:
    """The two little-endian int32 of an 8-byte value."""
    h = F.hex(value)
    return _le_hex_to_int32(F.substring(h, 1, 8)), _le_hex_to_int32(F.substring(h, 9, 8))


def int32_to_le_hex(c: Column) -> Column:
    unsigned = F.when(c < 0, c.cast("long") + F.lit(2 ** 32)).otherwise(c.cast("long"))
    be = F.lpad(F.conv(unsigned.cast("string"), 10, 16), 8, "0")
    return F.concat(F.substring(be, 7, 2), F.substring(be, 5, 2), F.substring(be, 3, 2), F.substring(be, 1, 2))


def encode_le_int32_pair(a: Column, b: Column) -> Column:
    """8 bytes: little-endian int32 ``a`` then ``b``."""
    return F.unhex(F.concat(int32_to_le_hex(a), int32_to_le_hex(b)))
