"""Arrow batches in and out of Python tasks, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.session import scratch_path

#: Arrow types by the names used in the schemas of ``map_batches``.
ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()), "array<float>": pa.list_(pa.float32()),
}

#: Where the tables of this process lie that ``materialize`` wrote.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
                schema: dict[str, str]) -> DataFrame:
    """Run ``step`` over the Arrow batches of each partition.

    ``step`` gets an iterator of record batches and yields dictionaries of
    column values (lists, numpy or Arrow arrays), one for each output batch.
    """
    kinds = {name: ARROW[kind] for name, kind in schema.items()}

    def run(batches):
        for out in step(batches):
            yield pa.RecordBatch.from_arrays(
                [v if isinstance(v := out[name], pa.Array) else pa.array(v, kind) for name, kind in kinds.items()],
                names=list(kinds))

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in schema.items()))


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What runs here deletes its shuffle files when it ends, instead of when Python forgets the table."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def collected(df: DataFrame) -> pa.Table:
    """The rows of a small table."""
    with _shuffles_removed(df.sparkSession):
        return df.select("*").toArrow()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    What follows starts from the files, so a lost executor costs no
    recomputation of the steps before.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    with _shuffles_removed(spark):
        df.select("*").write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from ``materialize`` that nothing reads any more."""
    for table in tables:
        place = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        place.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for columns that a step adds for its own use, made longer until ``df`` has none of them."""
    taken = {c.lower() for c in df.columns}
    while taken.intersection(n.lower() for n in names):
        names = tuple(n + "_" for n in names)
    return list(names)


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id's decimal text, modulo ``folds``, is ``fold``; a null id is in none."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def scale_partitions(spark: SparkSession) -> int:
    """The session's shuffle partitions, which follow the size of the input."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
