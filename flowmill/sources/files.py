"""Text, delimited and per-window file readers and writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of every file under ``paths``: ``file_name, line``.

    Directories are read recursively; the file name comes from the scan's
    hidden ``_metadata`` column, so no Python touches the rows.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    df = reader.text(paths)
    return df.select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("value").alias("line"))


def write_lines(df: DataFrame, path: str, shards: int | None = None) -> None:
    """Write a one-column string frame as text files, replacing earlier output."""
    if shards:
        df = df.repartition(shards)
    df.toDF("value").write.mode("overwrite").text(path)


def write_formatted(df: DataFrame, path: str, template: str, cols: list[str],
                    shards: int | None = None) -> None:
    """``format_string(template, *cols)`` per row, written as text lines."""
    write_lines(df.select(F.format_string(template, *cols)), path, shards)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   mask: str | None = None, header: bool = False) -> DataFrame:
    """Typed delimited text; ``mask`` ('1' keep, '0' skip) selects columns by position.

    ``schema`` names the kept columns in order.  With a mask, the file is read
    with positional string columns and only the kept ones are cast, so unused
    fields are never parsed.
    """
    if mask is None:
        return spark.read.schema(schema).option("sep", sep).option("header", header) \
            .option("mode", "PERMISSIVE").csv(path)
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(mask))])
    raw = spark.read.schema(raw_schema).option("sep", sep).option("header", header).csv(path)
    kept = [f"_c{i}" for i, m in enumerate(mask) if m == "1"]
    if len(kept) != len(schema.fields):
        raise ValueError("the mask keeps %d fields but the schema has %d" % (len(kept), len(schema.fields)))
    return raw.select([F.col(c).try_cast(f.dataType).alias(f.name) for c, f in zip(kept, schema.fields)])


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = False) -> None:
    """Delimited text output with a chosen separator, replacing earlier output."""
    df.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)


def write_per_window(df: DataFrame, path: str, start: str = "window_start",
                     end: str = "window_end", fmt: str = "parquet") -> None:
    """One folder of files per window, named by the window bounds.

    The folder name ``window=<start>--<end>`` is a partition column, so each
    window's files land together and can be pruned on read.
    """
    label = F.concat(F.date_format(start, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("--"),
                     F.date_format(end, "yyyy-MM-dd'T'HH:mm:ss.SSS"))
    df.withColumn("window", label).write.mode("overwrite").partitionBy("window").format(fmt).save(path)


def route_to_folders(df: DataFrame, path: str, route_col: str, fmt: str = "parquet") -> None:
    """Write every route value of ``route_col`` to its own folder."""
    df.write.mode("overwrite").partitionBy(route_col).format(fmt).save(path)


def formatted(cols: list[Column | str], sep: str = ",") -> Column:
    return F.concat_ws(sep, *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
                              for c in cols])
