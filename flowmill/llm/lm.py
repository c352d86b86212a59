"""Language-model scores by a backoff automaton over words, pairs and triples.

Every pair and triple that occurs more than once in the training texts is kept,
in a table that grows with the corpus.  A word or pair that kept sequences go on
from is a state of the automaton.  A state has an arc for each word that follows
it and a failure arc to the state of its last word, or to the start, which has an
arc for every word.  The chance on an arc is the discounted share of the sequence
plus what the failure arc carries, so the chances after every state sum to one.

Texts are dealt into chunks.  Each chunk asks for the arcs that its own texts need,
once each, and the texts are then walked from left to right.  Answers come in the
order of the keys asked for, which a chunk finds again in its texts, so those keys
travel one way only.  Keys are dealt into parts by their first bits, and travel and
are kept as sorted arrays, one row for each part, so Spark moves few large rows.
Sequences that make up a fixed share of the corpus, whose number is bounded, are
held in memory.  Filters of a fixed size keep most sequences that occur once out of
the shuffles; they let some of them through, but never stop one that is kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import collected, discard, map_batches, materialize

#: Share of all tokens from which a word or a sequence is held in memory; the scores do not depend on it.
SHARE = 1e-6
#: Times a pair or triple must occur to be kept.
LEAST = 2
#: Taken off the count of every kept sequence for those not kept.
DISCOUNT = 0.5
#: Bytes of text walked together.
CHUNK = 8 << 20
#: Turns in which texts are scored, so that only the arcs for one turn are on disk at a time.
TURNS = 3
#: Tokens counted together before they are shuffled.
_HELD = 4_000_000
#: Bits of a key that a filter leaves out: it has a bit for each value of the 27 others.
_FILTER = np.uint64(64 - 27)
_MIX = np.uint64(0x9E3779B97F4A7C15)
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word holds white space

#: Bytes hashed together; tables of twice this length travel with every task.
_BLOCK = 1 << 12
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = np.array([xxhash.xxh64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * _BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = _powers(0xD6E8FEB86659FD93)
_INVERSES = _powers(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of every word, from running sums over blocks of text."""
    found = np.empty(len(starts), np.uint64)
    cuts = [*np.searchsorted(starts, np.arange(0, len(data), _BLOCK)), len(starts)]
    for first, last in zip(cuts, cuts[1:]):
        if first < last:
            low = starts[first]
            here, stop = starts[first:last] - low, np.minimum(ends[first:last] - low, 2 * _BLOCK)
            sums = np.zeros(stop[-1] + 1, np.uint64)
            np.cumsum(_LETTERS[data[low:low + stop[-1]]] * _POWERS[:stop[-1]], out=sums[1:])
            found[first:last] = (sums[stop] - sums[here]) * _INVERSES[here]
    for at in np.flatnonzero(ends - starts > _BLOCK):
        found[at] = xxhash.xxh64_intdigest(data[starts[at]:ends[at]].tobytes().lower())
    found = (found ^ (found >> np.uint64(32))) * _MIX
    return found ^ (found >> np.uint64(29))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, ASCII letters in lower case, each text followed by an end; and the places of the ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    letter = ~_SPACE[data]
    starts = np.flatnonzero(letter & (border[:-1] | ~np.concatenate(([False], letter))[:-1]))
    ends = np.flatnonzero(letter & (border[1:] | ~np.concatenate((letter, [False]))[1:])) + 1
    at = np.searchsorted(starts, offsets[1:])
    return np.insert(_hash_words(data, starts, ends), at, END), at + np.arange(len(at))


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of sequences from the keys of their contexts and their last words."""
    return (context * _MIX) ^ (word >> np.uint64(32)) ^ (word << np.uint64(32))


def sequences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each token, and the keys of the pair and the triple that end there.

    An end comes before every text.  A first word ends no triple; its key there is that of its pair.
    """
    before = np.concatenate(([END], words[:-1]))
    pairs = joined(before, words)
    triples = joined(np.concatenate((pairs[:1], pairs[:-1])), words)
    return before, pairs, np.where(before == END, pairs, triples)


@dataclass
class Unigrams:
    """Smoothed chances of single words: counts less a discount that depends on them."""

    total: int
    kinds: int
    discounts: tuple[float, float, float]
    unseen: float

    @classmethod
    def of(cls, total: int, kinds: int, once: int, twice: int, thrice: int, four: int) -> Unigrams:
        """Discounts from how many words occur once to four times; what they free is left to unseen words."""
        share = once / (once + 2 * twice) if once and twice else 0.5
        later = ((1, once, twice), (2, twice, thrice), (3, thrice, four))
        cut = tuple(min(0.95 * n, max(0.05, n - (n + 1) * share * b / a)) if a and b else 0.5 for n, a, b in later)
        freed = cut[0] * once + cut[1] * twice + cut[2] * (kinds - once - twice)
        return cls(total, kinds, cut, freed / total if total else 1.0)

    def chance(self, count: np.ndarray) -> np.ndarray:
        cut = np.array([0, *self.discounts])[np.minimum(count, 3).astype(int)]
        return np.where(count > 0, (count - cut) / max(1, self.total), self.unseen)


def _numbers(column: pa.ChunkedArray | pa.Array, kind: type = np.uint64) -> np.ndarray:
    """The numbers that the rows of a binary column hold, one row after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the numbers between one cut and the next."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _dealt(bits: int, **columns: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """One row for each part of the sorted ``key``; keys with the same first ``bits`` bits are a part."""
    parts = (columns["key"] >> np.uint64(64 - bits)).astype(np.int64)
    starts = _firsts(parts)
    cuts = np.append(starts, len(parts))
    return {"part": parts[starts], **{name: _binary(values, cuts) for name, values in columns.items()}}


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each different value of a sorted array begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)])


def _counted(key: np.ndarray, context: np.ndarray, n: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Every different key once, in order, with its context and how often it occurs."""
    order = np.argsort(key)
    key = key[order]
    first = _firsts(key)
    times = np.diff(np.append(first, len(key))) if n is None else np.add.reduceat(n[order], first)
    return {"key": key[first], "context": context[order[first]], "n": times}


def _count_sequences(texts: DataFrame, bits: int, step: Callable[[np.ndarray], dict[int, tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """A written table of the sequences that ``step`` finds in the tokens of texts, by their length: keys and contexts.

    A row holds a part of the sequences of one ``length``: ``key``, ``context`` and ``n`` are as many
    numbers each.  Of pairs and triples, those that occur ``LEAST`` times are kept.
    """
    def found(held):
        for length, (key, context) in step(np.concatenate(held)).items():
            rows = _dealt(bits, **_counted(key, context))
            yield {"length": np.full(len(rows["part"]), length), **rows}

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                held.append(tokens(batch.column(0).slice(at, 1024))[0])
                size += len(held[-1])
                if size > _HELD:
                    yield from found(held)
                    held, size = [], 0
        if held:
            yield from found(held)

    def whole(group, table):
        length = group[1].as_py()
        sums = _counted(_numbers(table["key"]), _numbers(table["context"]), _numbers(table["n"], np.int64))
        kept = sums["n"] >= (1 if length == 1 else LEAST)
        cuts = np.array([0, np.count_nonzero(kept)])
        return pa.table({"part": group[:1], "length": group[1:], **{name: _binary(values[kept], cuts) for name, values in sums.items()}})

    schema = {"part": "long", "length": "long", "key": "binary", "context": "binary", "n": "binary"}
    return materialize(map_batches(texts, run, schema).groupBy("part", "length").applyInArrow(
        whole, ", ".join(f"{name} {kind}" for name, kind in schema.items())), "lm-sequences")


def key_filter(keys: DataFrame) -> np.ndarray:
    """One bit for each number in the rows of ``key``, by its first bits, in whole numbers of 64 bits."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                bit = np.sort(_numbers(batch.column(0).slice(row, 1))) >> _FILTER
                at = bit >> np.uint64(6)
                first = _firsts(at)
                yield {"at": at[first].astype(np.int32), "bits": np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(63)), first).view(np.int64)}

    table = np.zeros(1 << (58 - int(_FILTER)), np.uint64)
    found = collected(map_batches(keys.select("key").where(F.octet_length("key") > 0), run, {"at": "int", "bits": "long"}))
    for batch in found.to_batches():  # the parts of a table share few numbers, so there are hardly more rows than the filter has
        np.bitwise_or.at(table, batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64))
    return table


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are not in a filter; others may pass too."""
    bit = keys >> _FILTER
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def learn(texts: DataFrame, bits: int) -> tuple[DataFrame, Unigrams]:
    """The automaton as a written table, and the chances of single words.

    A row holds the words and sequences whose keys begin with the ``bits`` bits of ``part``, in the
    order of ``key``.  ``n`` is how often each occurs.  ``after`` is the sum of the discounted
    counts of the kept sequences that go on from it: above 0, it is a state.
    """
    def short(words):
        before, pairs, _ = sequences(words)
        return {1: (words, np.zeros_like(words)), 2: (pairs, before)}  # a word has no context

    counts = _count_sequences(texts, bits, short)
    twice = texts.sparkSession.sparkContext.broadcast(key_filter(counts.where("length = 2")))

    def long(words):
        before, pairs, triples = sequences(words)
        kept = passes(twice.value, pairs)  # both pairs of a triple occur as often as it does, or more
        kept[1:] &= kept[:-1]
        at = np.flatnonzero(kept & (before != END))
        return {3: (triples[at], pairs[at - 1])}

    triples = _count_sequences(texts, bits, long)
    twice.destroy()

    def kinds(batches):
        for batch in batches:
            n = _numbers(batch.column(0), np.int64)
            yield {"n": [n.sum()], "kinds": [len(n)], **{f"n{k}": [np.count_nonzero(n == k)] for k in (1, 2, 3, 4)}}

    names = ["n", "kinds", "n1", "n2", "n3", "n4"]
    sums = map_batches(counts.where("length = 1").select("n"), kinds, dict.fromkeys(names, "long")).agg(*map(F.sum, names)).first()

    def follow(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                context, n = (_numbers(batch.column(c).slice(row, 1), kind) for c, kind in enumerate((np.uint64, np.int64)))
                sums = _counted(context, context, n - DISCOUNT)
                yield _dealt(bits, key=sums["key"], after=sums["n"])

    def whole(group, table, later):
        parts = _numbers(table["key"]), _numbers(later["key"])
        key, n, after = np.concatenate(parts), _numbers(table["n"], np.int64), _numbers(later["after"], np.float64)
        order = np.argsort(key)
        first = _firsts(key[order])
        n, after = np.append(n, np.zeros(len(after), np.int64)), np.append(np.zeros(len(n)), after)
        cuts = np.array([0, len(first)])
        return pa.table({"part": group, "key": _binary(key[order[first]], cuts), "n": _binary(np.add.reduceat(n[order], first), cuts),
                         "after": _binary(np.add.reduceat(after[order], first), cuts)})

    every = counts.unionAll(triples)
    later = map_batches(every.where("length > 1").select("context", "n"), follow, {"part": "long", "key": "binary", "after": "binary"})
    arcs = materialize(every.select("part", "key", "n").groupBy("part").cogroup(later.groupBy("part"))
                       .applyInArrow(whole, "part long, key binary, n binary, after binary"), "lm-arcs")
    discard(counts, triples)
    return arcs, Unigrams.of(sums[0] or 0, *(v or 0 for v in sums[1:]))


def _common(arcs: DataFrame, least: float) -> list[np.ndarray]:
    """``key``, ``n`` and ``after`` of the words and sequences that occur ``least`` times, in order."""
    def run(batches):
        for batch in batches:
            key, n, after = (_numbers(batch.column(c), kind) for c, kind in enumerate((np.int64, np.int64, np.float64)))
            kept = n >= least
            yield {"key": key[kept], "n": n[kept], "after": after[kept]}

    found = collected(map_batches(arcs.select("key", "n", "after"), run, {"key": "long", "n": "long", "after": "double"}))
    key, n, after = (found[c].to_numpy() for c in ("key", "n", "after"))
    order = np.argsort(key.view(np.uint64))
    return [key.view(np.uint64)[order], n[order], after[order]]


def _arcs(known: np.ndarray, words: np.ndarray, keys: pd.Index, n: np.ndarray, after: np.ndarray,
          single: Unigrams) -> tuple[np.ndarray, list[np.ndarray]]:
    """How often each word occurs, and what a walk needs at each token.

    These are the log-chances on the arcs from the start, from the word before and
    from the pair before (NaN where there is none), those on the failure arcs of that
    word and pair, and how many words the state after the token stands for.
    """
    def look(wanted):
        count, follow = np.zeros(len(wanted)), np.zeros(len(wanted))
        at = np.flatnonzero(passes(known, wanted))
        place = keys.get_indexer(wanted[at])
        at, place = at[place >= 0], place[place >= 0]
        count[at], follow[at] = n[place], after[place]
        return count, follow

    before, pairs, triples = sequences(words)
    (one, after_one), (two, after_two), (three, _) = map(look, (words, pairs, triples))
    three[before == END] = 0
    start = look(np.array([END]))
    previous = lambda values, first: np.concatenate((first, values[:-1]))
    chance = single.chance(one)
    weights, failures = [np.log10(chance)], []
    for count, whole, follow in ((two, previous(one, start[0]), previous(after_one, start[1])),
                                 (three, previous(two, [0.0]), previous(after_two, [0.0]))):
        left = 1 - follow / np.maximum(whole, 1)
        chance = np.where(count > 0, (count - DISCOUNT) / np.maximum(whole, 1), 0) + left * chance
        weights.append(np.where(count > 0, np.log10(chance), np.nan))
        failures.append(np.log10(left))
    state = np.where((after_two > 0) & (words != END), 2, np.where(after_one > 0, 1, 0))
    return one, [*weights, *failures, state]


def walk(steps: list[np.ndarray]) -> float:
    """The log-chance of a text: one pass from left to right that carries the state."""
    total, state = 0.0, 1
    for root, from_word, from_pair, fail_word, fail_pair, following in zip(*(s.tolist() for s in steps)):
        if state == 2:
            if from_pair == from_pair:
                total += from_pair
                state = following
                continue
            total += fail_pair
            state = 1
        if state == 1:
            if from_word == from_word:
                total += from_word
                state = following
                continue
            total += fail_word
        total += root
        state = following
    return total


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                share: float = SHARE, chunk: int = CHUNK) -> DataFrame:
    """Learn from the rows of ``training`` and score every text.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    found in training), ``train_tokens``, ``base_score`` (add-one smoothed single
    words) and ``score``, the log-chance by the automaton; both to base 10.  A null or
    empty text is its end alone.  Repeated rows and null ids are scored like
    others, an empty table gives an empty result, and without training texts
    both scores are 0.  Words are told apart by 64-bit hashes.
    """
    context = docs.sparkSession.sparkContext
    text = F.col(text_col).cast("binary").alias("text")
    chunks = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // chunk + 1
    bits = chunks.bit_length()  # the keys are dealt into about as many parts as the texts
    arcs, single = learn(docs.where(training).select(text), bits)
    held = context.broadcast(_common(arcs, max(1.0, share * single.total)))
    known = context.broadcast(key_filter(arcs))
    texts = docs.select(F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(chunks)).alias("chunk"),
                        F.col(id_col).cast("long").alias("doc_id"), text)
    base = float(np.log10(single.total + single.kinds + 1))

    def needed(texts):
        """Keys that the tokens of some texts need and that are not held in memory, each once and in order."""
        found = []
        for words in texts:
            keys = np.concatenate((words, *sequences(words)[1:]))
            found.append(keys[passes(known.value, keys)])
        keys = np.sort(np.concatenate(found))
        keys = keys[_firsts(keys)]
        common = held.value[0]
        if len(common):
            keys = keys[common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] != keys]
        return keys

    def wanted(key, table):
        rows = _dealt(bits, key=needed([tokens(batch.column(0))[0] for batch in table.select(["text"]).to_batches(1024)]))
        return pa.table({"chunk": np.full(len(rows["part"]), key[0].as_py()), **rows})

    def answered(_, asked, own):
        keys, wanted = _numbers(own["key"]), _numbers(asked["key"])
        place = np.searchsorted(keys, wanted)
        hit = place < len(keys)
        hit[hit] = keys[place[hit]] == wanted[hit]
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(asked["key"]).to_numpy() // 8)))
        cuts = np.concatenate(([0], np.cumsum(hit)))[ends]
        place = place[hit]
        return pa.table({"chunk": asked["chunk"], "part": asked["part"], "hit": _binary(hit, ends),
                         "n": _binary(_numbers(own["n"], np.int64)[place], cuts), "after": _binary(_numbers(own["after"], np.float64)[place], cuts)})

    def scored(key, table, own):
        batches = table.to_batches(1024)
        read = [tokens(batch.column("text")) for batch in batches]
        own = own.sort_by("part")
        asked = needed([words for words, _ in read])[_numbers(own["hit"], bool)]
        keys, n, after = (np.concatenate(pair) for pair in zip(held.value, (asked, _numbers(own["n"], np.int64), _numbers(own["after"], np.float64))))
        keys = pd.Index(keys)
        found = []
        for batch, (words, ends) in zip(batches, read):
            count, steps = _arcs(known.value, words, keys, n, after, single)
            starts = np.concatenate(([0], ends[:-1] + 1))
            found.append(pa.table({
                "doc_id": batch.column("doc_id"), "n_tokens": ends + 1 - starts,
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(ends), single.total),
                "base_score": np.add.reduceat(np.log10(count + 1) - base, starts),
                "score": [walk([s[a:b + 1] for s in steps]) for a, b in zip(starts, ends)]}))
        return pa.concat_tables(found)

    def turn(number):
        dealt = texts.where(F.col("chunk") % TURNS == number).repartition("chunk")
        asked = dealt.groupBy("chunk").applyInArrow(wanted, "chunk long, part long, key binary")
        found = asked.groupBy("part").cogroup(arcs.groupBy("part")).applyInArrow(
            answered, "chunk long, part long, hit binary, n binary, after binary")
        return materialize(dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
            scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "lm-scores")

    found = reduce(DataFrame.unionAll, map(turn, range(min(TURNS, chunks))))
    discard(arcs)
    return found
