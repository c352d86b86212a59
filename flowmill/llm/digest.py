"""Quartile bucket digests of texts, and how alike two digests are.

Byte triplets, taken a few bytes apart so that they reach across short words,
are hashed into buckets.  A digest keeps for each bucket the quartile its count
falls in, and the text's length on a logarithmic scale.  Small edits move few
buckets over a quartile.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import map_batches, materialize, scale_partitions

BUCKETS = 512
#: Places of a triplet's second and third byte, from its first.
REACH = (4, 9)
#: Steps of the length scale for a doubling, and those that make two texts wholly different.
LENGTH_STEPS, LENGTH_SPAN = 8, 64
_FACTORS = (2654435761, 2246822519, 3266489917)


def fingerprint(text: bytes) -> bytes:
    """Digest of a text: one byte of length, then two bits for each bucket.

    In a text so short that triplets with gaps would pass over some bytes, they
    are of adjacent bytes; one or two bytes are filled up with zeros.
    """
    data = np.frombuffer(text.ljust(3, b"\0") if text else text, np.uint8).astype(np.uint32)
    reach = REACH if len(data) > sum(REACH) else (1, 2)
    size = max(0, len(data) - reach[1])
    mixed = np.zeros(size, np.uint32)
    for place, factor in zip((0, *reach), _FACTORS):
        mixed += data[place:place + size] * np.uint32(factor)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(_FACTORS[0])
    counts = np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    ordered = np.sort(counts)
    quartile = sum((counts > ordered[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3))
    packed = (quartile.reshape(-1, 4) << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1, dtype=np.uint8)
    return bytes([min(255, round(LENGTH_STEPS * math.log2(len(text) + 1)))]) + packed.tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """1 for equal digests, down to 0; buckets weigh fifteen times as much as the length."""
    quartiles = [(np.frombuffer(x, np.uint8, offset=1)[:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3 for x in (one, other)]
    buckets = int(np.abs(quartiles[0].astype(np.int8) - quartiles[1].astype(np.int8)).sum()) / (3 * BUCKETS)
    return 1 - (15 * buckets + min(1.0, abs(one[0] - other[0]) / LENGTH_SPAN)) / 16


def splice(text: str, following: str) -> str:
    """The text with its last third replaced by as much, or all, of the following text's beginning."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _compare(doc_id, text: str, following: str) -> tuple:
    edited = splice(text, following).encode()
    own, other = fingerprint(text.encode()), fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited).digest(), own, other, likeness(own, other),
            likeness(own, fingerprint(following.encode())))


RESULT = {"doc_id": "long", "n_chars": "long", "edited_sha256": "binary", "fingerprint": "binary",
          "edited_fingerprint": "binary", "near_edited": "double", "near_next": "double"}


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digest every text, the text with its end replaced by the next one's start, and compare them.

    The next text has the next smaller id; the first follows the last.  Null
    ids come last and rows of one id follow each other in an order fixed by
    their texts.  A null text is empty, an only row follows itself, an empty
    table gives an empty result, and other columns of ``docs`` are not read.

    Rows are dealt by ranges of ids.  Within a range each row sees the one
    after it; the first and last row of every range are matched afterwards.
    """
    spark = docs.sparkSession
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
               .repartitionByRange(scale_partitions(spark), F.desc_nulls_last("doc_id"))
               .sortWithinPartitions(F.desc_nulls_last("doc_id"), F.xxhash64("text")))
    names = [*RESULT, "part", "edge", "text"]

    def run(batches):
        from pyspark import TaskContext

        part, held = TaskContext.get().partitionId(), None
        blank = (None,) * (len(RESULT) - 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns)):
                    rows.append((doc_id, *blank, part, "first", text) if held is None else
                                (*_compare(*held, text), part, None, None))
                    held = doc_id, text
                yield dict(zip(names, zip(*rows)))
        if held:
            yield dict(zip(names, zip((held[0], *blank, part, "last", held[1]))))

    found = materialize(map_batches(ordered, run, {**RESULT, "part": "int", "edge": "string", "text": "string"}), "digest-rows")
    parts = sorted(r.part for r in found.where("edge = 'first'").select("part").collect())
    after = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, following int")
    first = found.where("edge = 'first'").select(F.col("part").alias("following"), F.col("text").alias("next_text"))
    last = found.where("edge = 'last'").select("doc_id", "text", "part").join(after, "part").join(first, "following")

    def match(batches):
        for batch in batches:
            if batch.num_rows:
                yield dict(zip(RESULT, zip(*(_compare(*row) for row in zip(*(c.to_pylist() for c in batch.columns))))))

    return found.where("edge is null").select(*RESULT).unionByName(
        map_batches(last.select("doc_id", "text", "next_text"), match, RESULT))
