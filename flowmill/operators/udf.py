"""Python-side operators: saved-model scoring, bounded concurrent lookups,
external programs and file copies.  Each runs inside tasks over Arrow
batches (``mapInPandas``); Spark partitions the work."""

from __future__ import annotations

import queue
import re
import subprocess
import threading
import time
from collections.abc import Callable
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# --------------------------------------------------------------------------- models

def score_saved_model(df: DataFrame, model_path: str, features: str, keep: list[str]) -> DataFrame:
    """Score an array column with a saved Spark ML model, keeping ``keep`` columns.

    The model is loaded by path (any storage the cluster reads) and applied
    as JVM operators; the feature array becomes an ML vector without Python.
    Rows whose array is missing, holds nulls or has the wrong length are kept
    with a null prediction and confidence.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import array_to_vector, vector_to_array

    model = PipelineModel.load(model_path)
    width = getattr(model.stages[-1], "numFeatures", None)
    arr = F.col(features)
    valid = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    if width is not None:
        valid = valid & (F.size(arr) == F.lit(width))
        filler = F.array_repeat(F.lit(0.0), width)
    else:
        filler = F.array().cast("array<double>")
    scored = model.transform(df.withColumn("_valid", valid).withColumn(
        "features", array_to_vector(F.when(F.col("_valid"), arr.cast("array<double>")).otherwise(filler))))
    probs = vector_to_array("probability")
    return scored.select(
        *keep,
        F.when(F.col("_valid"), F.col("prediction").cast("int")).alias("prediction"),
        F.when(F.col("_valid"), F.array_max(probs)).alias("confidence"))


# --------------------------------------------------------------------------- lookups

def enrich_async(df: DataFrame, key: str, lookup: Callable[[object], object], result_type: T.DataType,
                 result_name: str = "enriched", capacity: int = 20, timeout_s: float = 10.0,
                 ordered: bool = True) -> DataFrame:
    """Add ``lookup(key)`` for every row with at most ``capacity`` calls in
    flight per task and a limit of ``timeout_s`` on each call.

    Errors and timeouts fail the task (and Spark retries it), they are never
    swallowed; a call that never returns is left behind in its own thread.  With ``ordered`` the output keeps the input order of each
    batch; otherwise rows are emitted as their calls complete.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(result_name, result_type)])
    integral = isinstance(df.schema[key].dataType, T.IntegralType)

    def keys_of(series: pd.Series) -> list:
        # Integer columns with nulls arrive as floats; hand the lookup ints and None.
        if integral:
            return [None if pd.isna(v) else int(v) for v in series.tolist()]
        return [None if v is None or (isinstance(v, float) and v != v) else v for v in series.tolist()]

    def serve(calls, ended):
        while call := calls.get():
            try:
                ended.put((call[0], lookup(call[1]), None))
            except Exception as error:
                ended.put((call[0], None, error))

    def completed(calls, ended, keys):
        """Positions and results as calls end; a free thread starts each call at once."""
        waiting, limits = iter(enumerate(keys)), {}
        while True:
            for call in islice(waiting, capacity - len(limits)):
                limits[call[0]] = time.monotonic() + timeout_s
                calls.put(call)
            if not limits:
                return
            try:
                place, value, error = ended.get(timeout=max(0.001, min(limits.values()) - time.monotonic()))
            except queue.Empty:
                raise TimeoutError(f"a lookup exceeded {timeout_s}s") from None
            if error:
                raise error
            del limits[place]
            yield place, value

    def joined(pdf, results):
        out = pdf.iloc[list(results)].copy()
        out[result_name] = list(results.values())
        return out

    def run(batches):
        calls, ended = queue.SimpleQueue(), queue.SimpleQueue()
        for _ in range(capacity):
            threading.Thread(target=serve, args=(calls, ended), daemon=True).start()
        try:
            for pdf in batches:
                results = {}
                for place, value in completed(calls, ended, keys_of(pdf[key])):
                    results[place] = value
                    if not ordered and len(results) == capacity:
                        yield joined(pdf, results)
                        results = {}
                yield joined(pdf, dict(sorted(results.items())) if ordered else results)
        finally:
            for _ in range(capacity):
                calls.put(None)

    return df.mapInPandas(run, schema)


# --------------------------------------------------------------------------- external programs

def pipe_external(df: DataFrame, key: str, text: str, argv: list[str]) -> DataFrame:
    """Stream ``key<TAB>text`` lines of each partition through one process.

    The program reads lines on stdin and writes lines on stdout that start
    with the key and a tab; output lines keep that key.  Line breaks and
    backslashes of a text reach the program as ``\\n``, ``\\r`` and ``\\\\`` and
    are restored in its output.  Output is passed on while input is still
    written.  Rows with a null key or text are not passed on and give no
    output.  A non-zero exit fails the task.
    """
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("output", T.StringType())])
    plain = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}
    restored = {v: k for k, v in plain.items()}

    def run(batches):
        proc = subprocess.Popen(argv, stdin=subprocess.PIPE, stdout=subprocess.PIPE)
        lines: queue.Queue = queue.Queue()
        reader = threading.Thread(target=lambda: [lines.put(line) for line in proc.stdout], daemon=True)
        reader.start()

        def ready():
            parts = [lines.get().decode("utf-8").rstrip("\n").partition("\t") for _ in range(lines.qsize())]
            return pd.DataFrame([(k, re.sub(r"\\[\\nr]", lambda m: restored[m[0]], rest)) for k, _, rest in parts],
                                columns=[key, "output"])

        for pdf in batches:
            texts = pdf[text].astype(str).map(lambda t: re.sub(r"[\\\n\r]", lambda m: plain[m[0]], t))
            proc.stdin.write("".join(f"{k}\t{t}\n" for k, t in zip(pdf[key].astype(str), texts)).encode("utf-8"))
            yield ready()
        proc.stdin.close()
        reader.join()
        if proc.wait() != 0:
            raise RuntimeError(f"{argv[0]} exited with {proc.returncode}")
        yield ready()

    return df.dropna(subset=[key, text]).select(F.col(key).cast("string").alias(key), text).mapInPandas(run, schema)


# --------------------------------------------------------------------------- files

def _uri(path: str) -> str:
    """A URI the Arrow file-system layer accepts (plain paths are local files)."""
    if path.startswith("file:"):
        return "file:///" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return path
    return "file:///" + path.lstrip("/")


def list_files(spark, root: str) -> DataFrame:
    """Recursive inventory ``path, rel_path, bytes``; file contents are not read."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path", F.col("length").alias("bytes")))
    root_norm = re.sub(r"^file:/+", "/", root.rstrip("/"))
    norm = F.regexp_replace(F.col("path"), r"^file:/+", "/")
    return listing.select("path", F.substring(norm, len(root_norm) + 2, 1 << 30).alias("rel_path"), "bytes")


def copy_files(spark, src: str, dst: str, parallelism: int = 10) -> DataFrame:
    """Copy every file under ``src`` to the same relative path under ``dst``.

    The listing is a distributed scan; ``parallelism`` tasks each copy their
    share of files through the Arrow file-system layer (local, HDFS or object
    stores), overwriting existing files.  Returns ``rel_path, bytes`` of the
    copied files; running it again gives the same tree.
    """
    manifest = list_files(spark, src)
    dst_root = dst.rstrip("/")

    def run(batches):
        import pyarrow.fs as pafs
        for pdf in batches:
            out = []
            for path, rel in zip(pdf["path"], pdf["rel_path"]):
                sfs, spath = pafs.FileSystem.from_uri(_uri(path))
                dfs, dpath = pafs.FileSystem.from_uri(_uri(dst_root + "/" + rel))
                parent = dpath.rsplit("/", 1)[0]
                dfs.create_dir(parent, recursive=True)
                pafs.copy_files(spath, dpath, source_filesystem=sfs, destination_filesystem=dfs)
                out.append((rel, dfs.get_file_info(dpath).size))
            yield pd.DataFrame(out, columns=["rel_path", "bytes"])

    return manifest.repartition(parallelism).mapInPandas(run, "rel_path string, bytes long")
