"""Removal of passages that repeat anywhere in a corpus.

Texts are cut into sentences and their clauses.  From each one on, and back from
each one, a run takes as many in a row as it needs to hold enough words.  All runs
are hashed and grouped over the whole corpus; a clause goes when a run that covers
it has an equal one before it.  Looking both ways covers a passage up to its last
clause, and clauses catch passages that begin or end inside a sentence.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmill.llm.batches import free_names, map_batches, materialize

#: Words that a run holds at least: half a passage of 50, as parts of its first and last clause may be cut off.
RUN_WORDS = 25
#: A clause ends after a punctuation mark and white space, or with the line.
_BREAK = re.compile(r"(?<=[.!?,;:。！？，；：、])\s+|\n\s*")


def clauses(text: str) -> list[tuple[int, int]]:
    """Start and end of every clause, white space after it included."""
    ends = [m.end() for m in _BREAK.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return list(zip([0, *ends], ends)) if text else []


def runs(text: str, words: int = RUN_WORDS) -> list[tuple[int, int, int]]:
    """First clause, clause after the last, and hash of every run of ``words`` words or more.

    Runs are equal when their words are, whatever the white space between them.
    """
    parts = [text[s:e].split() for s, e in clauses(text)]
    sizes = np.cumsum([0, *map(len, parts)])
    plain = [(" ".join(p) + " ").encode() if p else b"" for p in parts]
    places, whole, digest = np.cumsum([0, *map(len, plain)]).tolist(), b"".join(plain), xxhash.xxh64_intdigest
    onward = np.searchsorted(sizes, sizes[:-1] + words)
    back = np.searchsorted(sizes, sizes[1:] - words, "right") - 1
    found = {(first, after) for first, after in enumerate(onward.tolist()) if parts[first] and after < len(sizes)}
    found.update((first, after) for after, first in enumerate(back.tolist(), 1) if parts[after - 1] and first >= 0)
    return [(first, after, digest(whole[places[first]:places[after] - 1])) for first, after in sorted(found)]


def _cut(text: str, spans: list[dict]) -> str:
    """The text without the clauses of the given runs."""
    places = clauses(text)
    gone = np.zeros(len(places), bool)
    for span in spans:
        gone[span["first"]:span["after"]] = True
    return "".join(text[s:e] for (s, e), g in zip(places, gone) if not g).rstrip() if gone.any() else text


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = RUN_WORDS) -> DataFrame:
    """Return ``docs`` with repeated passages cut from its texts, and ``removed_chars``.

    The first run of equals stays: the one in the text with the smallest id (a
    null id comes last), and within a text the earliest.  No row is dropped; a
    text that repeats others as a whole becomes empty.  Rows equal in id and
    text count as one text and are cut alike.  Null, empty and shorter texts
    stay as they are, an empty table gives an empty result, and a column named
    like the result is replaced.
    """
    text_key, spans = free_names(docs, "_text_key", "_spans")
    keyed = docs.drop("removed_chars").withColumn(text_key, F.xxhash64(text_col, F.col(id_col).cast("string")))

    def hashes(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = [(i, k, *r) for i, k, t in zip(*(c.to_pylist() for c in part.columns)) if t for r in runs(t, words)]
                if rows:
                    ids, keys, first, after, found = zip(*rows)
                    yield {"id": ids, "text_key": keys, "first": first, "after": after,
                           "run": np.array(found, np.uint64).view(np.int64)}

    every = materialize(map_batches(keyed.select(F.col(id_col).cast("long").alias("id"), text_key, text_col), hashes,
                                    {"id": "long", "text_key": "long", "first": "int", "after": "int", "run": "long"}), "spans-runs")
    doubled = materialize(every.groupBy("run").count().where("count > 1").select("run"), "spans-doubled")
    shared = materialize(every.join(doubled, "run", "left_semi"), "spans-shared")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "text_key", "first")
    origins = materialize(shared.groupBy("run").agg(F.min(place).alias("origin")), "spans-origins")
    later = (shared.join(origins, "run").where(place != F.col("origin"))
             .groupBy("text_key").agg(F.collect_set(F.struct("first", "after")).alias(spans)))
    found = keyed.join(later.withColumnRenamed("text_key", text_key), text_key, "left")
    rest = docs.drop("removed_chars")
    schema = T.StructType([*rest.schema, T.StructField("removed_chars", T.LongType())])

    names, at = rest.columns, rest.columns.index(text_col)

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            texts, found = batch.column(at).to_pylist(), batch.column(spans).to_pylist()
            new = [_cut(t, s) if t and s else t for t, s in zip(texts, found)]
            columns = list(batch.columns[:len(names)])
            columns[at] = pa.array(new, pa.string())
            columns.append(pa.array([len(t or "") - len(n or "") for t, n in zip(texts, new)], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "removed_chars"])

    return found.select(*names, spans).mapInArrow(cut, schema)
