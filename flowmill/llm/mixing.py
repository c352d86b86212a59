"""Mixing of sources to target weights, by blocks of words.

The words of each source, one document after the other, are cut into blocks of a
fixed length.  For every output shard a multinomial draw says how many blocks it
takes from each source.  These places are numbered within a source and mapped to
its blocks through a pseudorandom permutation of their numbers, pass after pass,
so no block comes a second time before all came once.  The join of places and
blocks by number gives the mix.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flowmill.llm.batches import map_batches, materialize

#: Weights of the sources in their order, over and over.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and how often a word may come.
SHARE = Fraction(3, 2)
REPEATS = 2
BLOCK = 128
SHARDS = 256
#: Documents of a source whose words are summed up together, about.
_RUN = 2_000
#: Places drawn at a time.
_DRAWN = 1 << 16


def target_sizes(sizes: list[int], weights: Iterable[Fraction], share: Fraction = SHARE, repeats: int = REPEATS) -> list[Fraction]:
    """Words to take from every source: by weight, but at most ``repeats`` times its size; the excess goes to the others."""
    weights, left = list(weights), Fraction(share) * sum(sizes)
    found, free = [Fraction(0)] * len(sizes), set(range(len(sizes)))
    while free:
        whole = sum(weights[i] for i in free)
        over = {i for i in free if not whole or left * weights[i] > repeats * sizes[i] * whole}
        if not over:
            for i in free:
                found[i] = left * weights[i] / whole
            break
        for i in over:
            found[i] = Fraction(repeats * sizes[i])
            left -= found[i] if weights[i] else 0
        free -= over
    return found


def shard_counts(places: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard takes from each source: multinomial draws from what the shards before left over."""
    random, left = np.random.default_rng(seed), places.copy()
    counts = np.zeros((shards, len(places)), np.int64)
    edges = [int(left.sum()) * i // shards for i in range(shards + 1)]
    for shard, size in enumerate(np.diff(edges).tolist()):
        while size > 0:
            drawn = np.minimum(random.multinomial(size, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            size -= int(drawn.sum())
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` puts each index; every ``key`` has its own.

    A Feistel network permutes the numbers of twice as many bits as half of the
    size needs; numbers beyond the size go through it again.
    """
    now, size, key = (np.asarray(x).astype(np.uint64) for x in (index, size, key))
    half = ((np.frexp(size.astype(float))[1] + 1) // 2).astype(np.uint64)
    mask, walking = (np.uint64(1) << half) - np.uint64(1), np.arange(len(now))
    while len(walking):
        h, m, k = half[walking], mask[walking], key[walking]
        left, right = now[walking] >> h, now[walking] & m
        for turn in range(1, 5):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & m)
        now[walking] = left << h | right
        walking = walking[now[walking] >= size[walking]]
    return now.astype(np.int64)


def placed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, and ``first``, the words of the source before it.

    Documents follow each other by a hash of id and text.  A source is cut into
    runs of documents that are summed up first, so a busy one needs no single task.
    """
    sized = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col).cast("string"), text_col).alias("mark")), "mix-sizes")
    runs = sized.count() // _RUN + 1
    marked = sized.withColumn("run", F.pmod("mark", F.lit(runs)))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = marked.groupBy("source", "run").agg(F.sum("size").alias("size")).select(
        F.col("source").alias("_source"), F.col("run").alias("_run"), before(W.partitionBy("source").orderBy("run")).alias("start"))
    within = marked.withColumn("first", before(W.partitionBy("source", "run").orderBy("mark", "doc_id", "size")))
    return within.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("run") == F.col("_run"))).select(
        "doc_id", "source", "size", (F.col("start") + F.col("first")).alias("first"))


def source_plan(placed: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: Fraction = SHARE, repeats: int = REPEATS,
                block: int = BLOCK) -> list[dict]:
    """Every source in the order of its code points, null last: ``size``, ``target``, ``blocks`` and ``places`` to fill."""
    totals = {r.source: r.size for r in placed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    aims = target_sizes(sizes, [Fraction(weights[i % len(weights)]) for i in range(len(names))], share, repeats)
    blocks = [-(-size // block) for size in sizes]
    return [{"number": i, "source": s, "source_size": size, "target": float(aim), "blocks": n, "places": round(aim * n / size) if size else 0}
            for i, (s, size, aim, n) in enumerate(zip(names, sizes, aims, blocks))]


def drawn_blocks(spark, plan: list[dict], shards: int, seed: int) -> DataFrame:
    """``shard``, ``slot``, ``number`` of the source and ``block`` of every place in the mix."""
    counts = shard_counts(np.array([p["places"] for p in plan], np.int64), shards, seed)
    earlier, slots = np.cumsum(counts, 0) - counts, np.cumsum(counts, 1) - counts
    rows = [(s, p["number"], int(counts[s, i]), int(earlier[s, i]), int(slots[s, i]), int(counts[s].sum()), p["blocks"])
            for s in range(shards) for i, p in enumerate(plan) if counts[s, i]]
    names = ("shard", "number", "count", "place", "slot", "slots", "blocks")
    drawn = (spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names)).repartition("shard")
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(_DRAWN)))))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                shard, number, count, place, slot, slots, blocks, step = (
                    c.to_numpy().astype(np.int64) for c in batch.slice(at, 64).columns)
                held = np.minimum(count - step, _DRAWN)
                row = np.repeat(np.arange(len(held)), held)
                nth = step[row] + np.arange(len(row)) - (np.cumsum(held) - held)[row]
                turn, index = np.divmod(place[row] + nth, blocks[row])
                yield {"shard": shard[row], "number": number[row],
                       "slot": permuted(slot[row] + nth, slots[row], shard[row] * 2 + 1 + seed),
                       "block": permuted(index, blocks[row], (turn << 32) + number[row] * 2 + seed)}

    return map_batches(drawn.select(*names, F.col("step").cast("long")), run, dict.fromkeys(("shard", "number", "slot", "block"), "long"))


def mix_pieces(placed: DataFrame, plan: list[dict], block: int = BLOCK, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """The mix: each piece of a document with its place.

    ``shard``, ``slot`` and ``offset`` say where the piece lies, ``start`` and
    ``length`` which words of the document it holds; ``number`` and ``first``
    name the document as in ``source_plan`` and ``placed_documents``.
    """
    numbers = placed.sparkSession.createDataFrame([(p["number"], p["source"]) for p in plan], "number long, _source string")
    last = F.col("first") + F.col("size")
    pieces = (placed.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block), F.floor((last - 1) / block))))
              .withColumn("begin", F.greatest("first", F.col("block") * block))
              .select("doc_id", "number", "first", "block", (F.col("begin") - F.col("first")).alias("start"),
                      (F.least(last, (F.col("block") + 1) * block) - F.col("begin")).alias("length"),
                      (F.col("begin") - F.col("block") * block).alias("offset")))
    # The places grow with the corpus, though Spark takes them for as few as the rows they are drawn from.
    return drawn_blocks(placed.sparkSession, plan, shards, seed).hint("merge").join(pieces, ["number", "block"]).select(
        "shard", "slot", "offset", "doc_id", "start", "length", "number", "first")


def words_taken(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: Fraction = SHARE, repeats: int = REPEATS,
                block: int = BLOCK, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and ``taken`` of every document.

    ``taken`` counts the words that the mix takes from the document, repeats
    included; it is at most ``repeats`` times its size.  The same table gives
    the same mix, however it is partitioned.  Null and empty texts have size 0;
    a null source is one of its own and comes last.  Repeated rows and null ids
    count like others, an empty table gives an empty result, and other columns
    are not read.  The number of sources must fit the driver, and a source is
    met to about half a block.
    """
    spark = docs.sparkSession
    placed = materialize(placed_documents(docs), "mix-placed")
    plan = source_plan(placed, weights, share, repeats, block)
    sources = spark.createDataFrame([(p["source"], p["number"], p["source_size"], p["target"]) for p in plan],
                                    "_source string, number long, source_size long, target double")
    taken = mix_pieces(placed, plan, block, shards, seed).groupBy("number", "first").agg(F.sum("length").alias("taken"))
    found = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    whole = found.where("size > 0").join(taken, ["number", "first"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    columns = ("doc_id", "size", "source", "source_size", "target", "taken")
    return whole.select(*columns).unionByName(found.where("size = 0").withColumn("taken", F.lit(0).cast("long")).select(*columns))
