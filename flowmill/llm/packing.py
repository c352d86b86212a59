"""Packing of tokenised documents into training windows by non-negative least squares.

Each document is cut into whole windows and a rest.  The histogram of the rests
is met by repeating shallow combinations of lengths that fill a window exactly:
least squares with non-negative repeat counts says how often to use each.  The
counts are rounded to what the histogram still holds, and the few lengths left
over are packed greedily, the largest first.  Only counts by length take part
in this plan, so its size is fixed by the window.  Documents then find their
place by their rank among the pieces of the same length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flowmill.llm.batches import map_batches, materialize

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Equal lengths that a combination repeats before its last piece fills the window.
DEPTH = 3
#: Words remembered by a Python worker before it starts afresh.
WORDS_KEPT = 500_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: Words whose normal form is their lower case, with one mark behind them at most.
_PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u024f]+)([.,]?)")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + at): b for at, b in enumerate(other)}


class WordTokenizer:
    """A tokenizer that drops white space: words between blanks are encoded once and remembered.

    Its vocabulary marks the last letter of a word.  Plain words are merged
    together in one call, each with a line break in that mark's place; all other
    words go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.inner = None

    def __getstate__(self):
        return {"definition": self.definition, "inner": None}

    def _open(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.inner, self.words = Tokenizer.from_str(self.definition), {}
        model, letters = json.loads(self.definition)["model"], byte_letters()
        suffix = model["end_of_word_suffix"]
        special = {t["content"] for t in json.loads(self.definition)["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t.removesuffix(suffix))) + b"\n" * t.endswith(suffix): i
                 for t, i in model["vocab"].items() if t not in special}
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.last = np.zeros(max(ranks.values()) + 1, bool)
        self.last[[i for t, i in ranks.items() if t.endswith(b"\n")]] = True

    def _learn(self, words: list[bytes]) -> None:
        plain, parts, rest = [], [], []
        for word in words:
            if found := _PLAIN.fullmatch(text := word.decode()):
                plain.append(word)
                parts.append(found[1] + "\n" + (found[2] and found[2] + "\n"))
            else:
                rest.append((word, text))
        if plain:
            ids = self.merger.encode_to_numpy("".join(parts).lower()).astype("<u4")
            stops = np.flatnonzero(self.last[ids]) + 1
            ends = stops[np.cumsum([p.count("\n") for p in parts]) - 1].tolist()
            packed = ids.tobytes()
            self.words.update({w: packed[4 * s:4 * e] for w, s, e in zip(plain, [0, *ends], ends)})
        if rest:
            found = self.inner.encode_batch_fast([text for _, text in rest], add_special_tokens=False)
            self.words.update({w: np.array(e.ids, "<u4").tobytes() for (w, _), e in zip(rest, found)})

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.inner is None:
            self._open()
        parts = text.encode().split()
        known = list(map(self.words.get, parts))
        if None in known:
            unseen = list({w for w, k in zip(parts, known) if k is None})
            if len(self.words) + len(unseen) > WORDS_KEPT:
                self.words.clear()
                unseen = list(set(parts))
            self._learn(unseen)
            known = map(self.words.__getitem__, parts)
        return b"".join(known)


def cut_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, add the end id and cut it into whole windows and a rest.

    Beside the piece's place and the CRC-32 of its ids, ``part`` and ``nth``
    count the pieces of one length within a task.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))
    last = int(end_id).to_bytes(4, "little")
    names = ("start", "length", "ids_crc32", "doc_tokens", "nth")

    def run(batches):
        from pyspark import TaskContext

        tokenizer, seen, part = shared.value, Counter(), TaskContext.get().partitionId()
        for batch in batches:
            ids, rows = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packed = tokenizer.encode(text or "") + last
                total = len(packed) // 4
                for start in range(0, total, window):
                    piece = packed[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    ids.append(doc_id)
                    rows.append((start, length, zlib.crc32(piece), total, seen[length]))
                    seen[length] += 1
            if rows:
                yield {"doc_id": ids, "part": np.full(len(rows), part), **dict(zip(names, np.array(rows, np.int64).T))}

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), run,
                       {"doc_id": "long", "part": "long", **dict.fromkeys(names, "long")})


def combinations(window: int, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """Lengths that fill a window exactly: one length up to ``depth`` times, and the piece that is left.

    The shallowest come first, so that they take most of a histogram.
    """
    found = {tuple(sorted((*[size] * times, window - times * size), reverse=True))
             for times in range(1, depth + 1) for size in range(1, window) if times * size < window}
    return sorted(found, key=lambda c: (len(c), c))


def repeat_counts(histogram: dict[int, int], combos: list[tuple[int, ...]], rounds: int = 60) -> np.ndarray:
    """Non-negative repeat counts whose pieces come closest to the histogram, by coordinate descent."""
    left, counts = dict(histogram), np.zeros(len(combos))
    columns = [(Counter(c), sum(n * n for n in Counter(c).values())) for c in combos]
    for _ in range(rounds):
        moved = 0.0
        for at, (column, norm) in enumerate(columns):
            step = max(-counts[at], sum(n * left[size] for size, n in column.items()) / norm)
            if abs(step) > 1e-9:
                counts[at] += step
                moved = max(moved, abs(step))
                for size, n in column.items():
                    left[size] -= n * step
        if moved < 0.25:
            break
    return counts


def plan_windows(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often each is used; every counted piece is placed once."""
    left = Counter({size: n for size, n in histogram.items() if n})
    plan = [((window,), left.pop(window))] if left[window] else []
    combos = [c for c in combinations(window) if all(left[size] for size in c)]
    for combo, count in sorted(zip(combos, repeat_counts(left, combos)), key=lambda x: -x[1]):
        times = min([int(count + 0.5), *(left[size] // n for size, n in Counter(combo).items())])
        if times > 0:
            plan.append((combo, times))
            left.subtract({size: n * times for size, n in Counter(combo).items()})
    left = +left
    while left:
        combo, room, spare = [], window, dict(left)
        while fits := [size for size, n in spare.items() if n and size <= room]:
            size = max(fits)
            combo.append(size)
            room -= size
            spare[size] -= 1
        times = min(left[size] // n for size, n in Counter(combo).items())
        plan.append((tuple(combo), times))
        left.subtract({size: n * times for size, n in Counter(combo).items()})
        left = +left
    return plan


def slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: first rank, first sequence and offset of each run of places."""
    found, used, sequence = {}, Counter(), 0
    for combo, times in plan:
        offset = 0
        for size in combo:
            found.setdefault(size, []).append((used[size], sequence, offset))
            used[size] += times
            offset += size
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in found.items()}


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return every piece of every document with its sequence and offset there.

    The pieces of a sequence lie gapless from offset 0 and hold at most
    ``window`` tokens.  A null or empty text is the end id alone.  Repeated
    rows and null ids are packed like others, an empty table gives an empty
    result, and other columns of ``docs`` are not read.
    """
    pieces = materialize(cut_documents(docs, tokenizer_path, window, end_id, id_col, text_col), "packing-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(slots(plan_windows(histogram, window)))
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def place(batches):
        places = shared.value
        for batch in batches:
            size, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
            order = np.argsort(size, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else []:
                runs = places[int(size[rows[0]])]
                run = runs[np.searchsorted(runs[:, 0], rank[rows], "right") - 1]
                sequence[rows], offset[rows] = run[:, 1] + rank[rows] - run[:, 0], run[:, 2]
            yield {**{c: batch.column(c) for c in kept}, "sequence_id": sequence, "offset": offset}

    kept = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    ranked = pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("first") + F.col("nth"))
    return map_batches(ranked.select(*kept, "rank"), place, dict.fromkeys((*kept, "sequence_id", "offset"), "long"))
