"""Record-shaping column functions: dotted IPv4 text, struct concatenation and
labelled integer feature rows read from delimited files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmill.functions.parse import strict_int


def format_ipv4(c: Column) -> Column:
    """A 32-bit address (signed or unsigned integer) as dotted-quad text."""
    x = c.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    octets = [F.shiftright(x, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.when(c.isNotNull(), F.concat_ws(".", *octets))


def merge_structs(df: DataFrame, left: str, right: str) -> Column:
    """The fields of struct columns ``left`` then ``right`` as one struct with
    fields ``f0..fn``; any other column type is an error."""
    fields = []
    for name in (left, right):
        dtype = df.schema[name].dataType
        if not isinstance(dtype, T.StructType):
            raise TypeError(f"{name} is {dtype.simpleString()}, not a struct")
        fields += [F.col(name)[f.name] for f in dtype.fields]
    return F.struct(*[c.alias(f"f{i}") for i, c in enumerate(fields)])


def feature_arrays(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited rows with a header line per file: ``label`` from the first
    field and ``features``, the integer array of the others.  Fields that are
    not integers become nulls."""
    raw = spark.read.option("header", "true").option("sep", sep).csv(path)
    label, *rest = raw.columns
    as_int = [strict_int(F.trim(F.col(f"`{c}`"))) for c in rest]
    return raw.select(strict_int(F.trim(F.col(f"`{label}`"))).alias("label"), F.array(*as_int).alias("features"))
