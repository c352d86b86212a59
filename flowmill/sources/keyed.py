"""Keyed tables made of snapshots.

A table is a folder of Parquet parts and one small file that names the parts of
the current snapshot.  Every change writes new parts first and then replaces that
file in one step, so readers see a change whole or not at all, and a reader of
an older snapshot is never disturbed.  Parts are never deleted here.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CURRENT = "_current.json"


class KeyedTable:
    """A table with at most one row for each key.  One writer changes it at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        state = self._state()
        if not state or state.get("dropped"):
            raise FileNotFoundError(f"no keyed table in {path}")
        self.keys, self.schema = state["keys"], T.StructType.fromJson(state["schema"])

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> KeyedTable:
        """An empty table; a table that exists and was not dropped is an error."""
        table = cls.__new__(cls)
        table.spark, table.path, table.keys, table.schema = spark, path.rstrip("/"), keys, schema
        state = table._state()
        if state and not state.get("dropped"):
            raise FileExistsError(f"a keyed table exists in {path}")
        table._switch([])
        return table

    def read(self) -> DataFrame:
        """The snapshot that is current now."""
        parts = self._state()["parts"]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p}" for p in parts])

    def load(self, rows: DataFrame, first_by: list[str]) -> DataFrame:
        """Add rows whose key is free and return the others.

        Of several rows with one key the first in the order of ``first_by`` is
        added.  Rows with a null in their key are refused.
        """
        rows = rows.select(self.schema.names)
        rest = [c for c in rows.columns if c not in self.keys]
        first = (rows.dropna(subset=self.keys).join(self.read().select(self.keys), self.keys, "left_anti").groupBy(*self.keys)
                 .agg(F.min(F.struct(*first_by, *[c for c in rest if c not in first_by])).alias("r")))
        part = self._write(first.select(*[c if c in self.keys else f"r.{c}" for c in rows.columns]))
        self._switch([*self._state()["parts"], part])
        return rows.exceptAll(self.spark.read.schema(self.schema).parquet(f"{self.path}/{part}"))

    def append(self, rows: DataFrame) -> None:
        """Add rows that are known to have free keys."""
        self._switch([*self._state()["parts"], self._write(rows.select(self.schema.names))])

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, one for each key, the new snapshot; they may be read from the current one."""
        self._switch([self._write(rows.select(self.schema.names))])

    def drop(self) -> None:
        """End the table.  Its files stay until their folder is removed."""
        self._switch([], dropped=True)

    def _write(self, rows: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{part}")
        return part

    def _files(self):
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        place = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, place, place.getFileSystem(conf)

    def _state(self) -> dict | None:
        jvm, place, files = self._files()
        current = jvm.org.apache.hadoop.fs.Path(place, _CURRENT)
        if not files.exists(current):
            return None
        stream = files.open(current)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _switch(self, parts: list[str], dropped: bool = False) -> None:
        jvm, place, files = self._files()
        state = {"keys": self.keys, "schema": self.schema.jsonValue(), "parts": parts, "dropped": dropped}
        fresh = jvm.org.apache.hadoop.fs.Path(place, f"_next-{uuid.uuid4().hex}")
        stream = files.create(fresh)
        stream.write(json.dumps(state).encode())
        stream.close()
        place = files.makeQualified(place)
        overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration()).rename(
            files.makeQualified(fresh), jvm.org.apache.hadoop.fs.Path(place, _CURRENT), overwrite)
