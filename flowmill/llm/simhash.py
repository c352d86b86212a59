"""Near-duplicate groups: SimHash fingerprints linked through anchor points.

A fingerprint of 64 bits is read as two blocks of 32.  Two fingerprints that
differ in at most three bits differ in at most one bit of one of the blocks.
The anchors of a block are the codewords of the perfect Hamming code on 31
bits, with the block's last bit left out: every word lies within one bit of an
anchor, the covering radius.  A fingerprint goes to each anchor within two
bits, the radius plus the bit that may differ, so any two linked fingerprints
meet at an anchor, where they are compared on all 64 bits.

Anchors only have to say which fingerprints hang together.  Each yields the
links of a spanning forest and never all pairs; the forests of all anchors are
joined into components.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import map_batches, materialize, scale_partitions
from flowmill.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Members compared at once; an anchor with more is compared in blocks.
BLOCK = 4096
_SLICE = 65536


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 when it has no word.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    of fewer words than a shingle holds is one shingle.  A bit is set when more
    than half of the shingles' hashes have it.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    width = min(words, len(parts))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(parts) - width + 1].tolist()
    stops = ends[width - 1:].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _SLICE):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[at:at + _SLICE], stops[at:at + _SLICE])],
                          dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes(), "big")


def _syndromes(block: np.ndarray) -> np.ndarray:
    """For words of 31 bits, the position (1 to 31) whose change gives an anchor; 0 for an anchor."""
    out = np.zeros(len(block), np.uint32)
    for bit in range(31):
        out ^= ((block >> np.uint32(bit)) & np.uint32(1)) * np.uint32(bit + 1)
    return out


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of all anchors within two bits of each block.

    A word with syndrome s reaches an anchor by changing bit s, or any two bits
    whose positions combine to s.  The key's lowest bit names the block.
    """
    rows, keys, index = [], [], np.arange(len(prints))
    bit = lambda place: np.where(place > 0, np.uint32(1) << (np.maximum(place, 1) - np.uint32(1)), np.uint32(0))
    for half in (0, 1):
        word = ((prints >> np.uint64(32 * half)) & np.uint64(0x7FFFFFFF)).astype(np.uint32)
        syndrome = _syndromes(word)
        found = [(index, word ^ bit(syndrome))]
        for place in range(1, 32):
            other = syndrome ^ np.uint32(place)
            pair = (other > place) & (syndrome > 0)
            found.append((index[pair], (word ^ bit(np.uint32(place)) ^ bit(other))[pair]))
        rows += [r for r, _ in found]
        keys += [(k.astype(np.int64) << 1) | half for _, k in found]
    return np.concatenate(rows), np.concatenate(keys)


def _near(one: np.ndarray, other: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(one ^ other) <= bits


def forest(members: np.ndarray, bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join every component of ``members``, one less than its size.

    A search takes each reached fingerprint out of those still to be found, so
    a dense group shrinks at once instead of being compared pair by pair.
    """
    left, links = np.unique(members), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _near(left, at, bits)
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(at), int(x)) for x in found]
                queue += list(found)
    return links


def _compare(bits: int):
    """Links among the members of each anchor, from rows sorted by anchor."""
    def flush(keys, prints):
        ends = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate(([0], ends)), np.concatenate((ends, [len(keys)]))
        sizes = ends - starts
        one, two = [], []
        for step in range(1, 8):  # small groups, all at once
            same = np.repeat(sizes <= 8, sizes)[step:] & (keys[step:] == keys[:-step])
            hit = np.flatnonzero(same)[_near(prints[step:][same], prints[:-step][same], bits)]
            one.append(prints[hit])
            two.append(prints[hit + step])
        links = [forest(prints[s:e], bits) for s, e in zip(starts[sizes > 8], ends[sizes > 8])]
        pairs = np.array([x for part in links for x in part], np.uint64).reshape(-1, 2)
        return {"a": np.concatenate([*one, pairs[:, 0]]).view(np.int64),
                "b": np.concatenate([*two, pairs[:, 1]]).view(np.int64)}

    def run(batches):
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy(zero_copy_only=False)))
            prints = np.concatenate((prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last anchor may go on
            if cut:
                yield flush(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            yield flush(keys, prints)

    return run


def link_fingerprints(prints: DataFrame, bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` at most ``bits`` apart.

    ``prints`` has distinct fingerprints; ``bits`` is 3 at most.  An anchor with
    more than ``block`` members is dealt into blocks, every pair of which is
    compared in a task's group of its own.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the anchors find fingerprints that differ in 0 to 3 bits")

    def replicate(batches):
        for batch in batches:
            got = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(got), _SLICE):
                rows, keys = anchors(got[at:at + _SLICE])
                yield {"key": keys, "fp": got[at:at + _SLICE][rows].view(np.int64)}

    spark = prints.sparkSession
    dealt = materialize(map_batches(prints.select("fp"), replicate, {"key": "long", "fp": "long"}), "simhash-anchors")
    crowds = materialize(dealt.groupBy("key").count().where(F.col("count") > block)
                         .select("key", F.ceil(F.col("count") / block).cast("int").alias("n")), "simhash-crowds")
    part = F.pmod(F.xxhash64("fp"), F.col("n")).cast("int")
    crowded = (dealt.join(crowds, "key").withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
               .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"), "fp"))
    groups = (dealt.join(crowds, "key", "left_anti").unionByName(crowded)
              .repartition(scale_partitions(spark), "key").sortWithinPartitions("key"))
    return map_batches(groups.select("key", "fp"), _compare(bits), {"a": "long", "b": "long"})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``fingerprint`` is written in 16 hexadecimal digits.  ``component_id`` is
    the smallest id reachable over fingerprints that differ in at most ``bits``
    bits.  Null and empty texts have fingerprint 0 and are linked like others.
    Repeated rows stay repeated; a null id keeps its row and never becomes a
    ``component_id`` unless no id of the group is known.  An empty table gives
    an empty result, and other columns of ``docs`` are not read.
    """
    def prints_of(batches):
        for batch in batches:
            got = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield {"doc_id": batch.column(0), "fp": got.view(np.int64)}

    rows = materialize(map_batches(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")),
        prints_of, {"doc_id": "long", "fp": "long"}), "simhash-prints")
    nodes = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash-nodes")
    groups = connected_components(link_fingerprints(nodes, bits), "a", "b", "simhash-components")
    placed = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(placed.join(least, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
