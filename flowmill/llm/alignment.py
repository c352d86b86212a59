"""Alignment of two tokenizers' tokens over a corpus.

Byte offsets where tokens of both end cut a text into groups; tokens of one
group are linked.  Texts are aligned batch by batch in Arrow: token lists are
flattened, sums of token sizes give the end of every token within its document,
and a hash join of the ends finds the borders of groups.  A second join links
the tokens of each group.  Tasks count in how many documents each pair of ids is
linked, Spark adds the counts up, and every text is then measured against them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import map_batches, materialize
from flowmill.llm.packing import byte_letters

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
#: Share of all linked pairs of all documents from which a pair's count is held in memory; results do not depend on it.
HELD_SHARE = 2e-6
#: Bytes of text aligned at once, pairs counted at once, and bytes of words remembered by a Python worker.
_TEXT, _PAIRS, _WORDS = 1 << 20, 1 << 21, 1 << 26
_MARK = "▁"
_BREAK = re.compile(r"(?<=\S)(?= )")
#: Texts in which a blank follows white space, or ends the text; RE2 has no class for all white space.
_BLANKS = r"^ |[\s\x0b\x1c-\x1f\x{85}\p{Z}] | $"
#: Words of letters, digits and marks whose classes are the same in every version of Unicode.
_PLAIN = re.compile("[!-~\u00a1-\u024f]+")
#: How byte-level merges cut a text before they join bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenPair:
    """Both tokenizers: byte-level merges of a blank and the text, and pieces of the text, which put the blank there.

    Neither joins a word to a blank after it, so words are encoded once and remembered.
    """

    def __init__(self, first: str, second: bytes):
        self.first, self.second, self.ready = first, second, False

    def __getstate__(self):
        return {"first": self.first, "second": self.second, "ready": False}

    def open(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.merges = Tokenizer.from_str(self.first)
        self.merges.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.second)
        self.blank = self.pieces.piece_to_id(_MARK)
        definition, letters = json.loads(self.first), byte_letters()
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in definition["model"]["vocab"].items() if t not in special}
        self.plain_merges = tiktoken.Encoding("plain", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})
        names = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        entries = [names.get(i, b"") for i in range(max(names) + 1)]
        shown = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        pieces = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(_MARK, " ").encode() for i, p in enumerate(shown)]
        #: Bytes of every token, and what the text form of groups shows for it within and at the end of its side of a group.
        self.surfaces = pa.array(entries, pa.binary()), pa.array(pieces, pa.binary())
        self.labels = pa.array([f"{i}{mark}" for n, marks in ((len(entries), ",|"), (len(pieces), ",;")) for mark in marks for i in range(n)])
        self.sizes = [pc.binary_length(s).to_numpy() for s in self.surfaces]
        self.words: dict[str, tuple[bytes, bytes]] = {}
        self.room = _WORDS
        self.ready = True

    def _merged(self, words: list[str]) -> list[bytes]:
        """Packed ids of words with a blank before them, by the byte-level merges."""
        plain = [w for w in words if _PLAIN.fullmatch(w)]
        ids = self.plain_merges.encode_to_numpy("".join(" " + w for w in plain)).astype("<u4") if plain else np.zeros(0, "<u4")
        edges = np.searchsorted(np.cumsum(self.sizes[0][ids]), np.cumsum([len(w.encode()) + 1 for w in plain])) + 1 if plain else []
        packed = ids.tobytes()
        found = {w: packed[4 * s:4 * e] for w, s, e in zip(plain, [0, *edges], edges)}
        rest = [w for w in words if w not in found]
        for word, ids in zip(rest, self.merges.encode_batch_fast([" " + w for w in rest], add_special_tokens=False) if rest else ()):
            found[word] = np.array(ids.ids, "<u4").tobytes()
        return [found[w] for w in words]

    def _learn(self, words: list[str]) -> None:
        pieces = [ids if word else [self.blank] for word, ids in zip(words, self.pieces.encode(words, num_threads=1))]
        packed, edges = np.fromiter(chain.from_iterable(pieces), "<u4").tobytes(), list(accumulate(map(len, pieces)))
        self.words.update(zip(words, zip(self._merged(words), (packed[4 * s:4 * e] for s, e in zip([0, *edges], edges)))))

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """Ids of every text by both tokenizers; an empty text has none."""
        column = pa.array(texts, pa.string())
        odd = pc.match_substring_regex(column, _BLANKS).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(column.filter(pa.array(~odd)), " ")
        broken = pa.array([[w[1:] for w in _BREAK.split(" " + texts[i])] for i in np.flatnonzero(odd)], words.type)
        words = pa.concat_arrays([words, broken]).take(pa.array(np.argsort(np.argsort(odd, kind="stable"))))
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        known = list(map(self.words.get, different))
        if None in known:
            unseen = [w for w, k in zip(different, known) if k is None]
            self.room -= sum(map(len, unseen)) + 100 * len(unseen)
            if self.room < 0:
                self.words, self.room, unseen = {}, _WORDS, different
            self._learn(unseen)
            known = list(map(self.words.__getitem__, different))
        full = pc.binary_length(column).to_numpy() > 0
        found = []
        for packed in zip(*known) if known else ((), ()):
            ids = pa.array(packed, pa.large_binary()).take(coded.indices)
            edges = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[words.offsets.to_numpy()] // 4 if len(ids) else np.zeros(len(texts) + 1)
            data = np.frombuffer(ids.buffers()[2] or b"", np.int32) if len(ids) else np.zeros(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(data[:int(edges[-1])]))
            found.append(lists if full.all() else _where(full, lists))
        return found


def _where(kept: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """The lists, emptied where they are not kept."""
    return pc.if_else(pa.array(kept), lists, pa.scalar([], lists.type))


def _joined_bytes(lists: pa.ListArray, surfaces: pa.Array) -> list[memoryview]:
    """Every document's tokens as one string of bytes."""
    taken = surfaces.take(lists.flatten())
    if not len(taken):
        return [memoryview(b"")] * len(lists)
    edges = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1)[lists.offsets.to_numpy()]
    data = memoryview(taken.buffers()[2] or b"").cast("B")
    return [data[s:e] for s, e in zip(edges, edges[1:])]


def token_ends(lists: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """A key for every token: its document's number in the high bits and the byte after it in the low 40."""
    document = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    total = np.concatenate(([0], np.cumsum(sizes[lists.flatten().to_numpy()])))
    return (document << 40) + total[1:] - total[lists.offsets.to_numpy()][document]


def _totals(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums between edges."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[edges])


def align(first: pa.ListArray, second: pa.ListArray, first_sizes: np.ndarray, second_sizes: np.ndarray) -> dict:
    """Group of every token, and linked pairs of ids with their number of links, by document.

    A pair is the first id in the high 32 bits and the second in the low ones.
    Where both sides of a group have several tokens, equal ids are counted before
    the join, so a long group gives at most one row for each pair of different ids.
    """
    ends = token_ends(first, first_sizes), token_ends(second, second_sizes)
    here, there = (pa.table({"end": e}) for e in ends)
    borders = np.sort(here.join(there, "end", join_type="inner", use_threads=False)["end"].to_numpy())
    groups = [np.searchsorted(borders, e) for e in ends]
    wide = np.logical_and(*(np.bincount(g, minlength=len(borders)) > 1 for g in groups))
    sides = []
    for name, ids, group in zip("ab", (first, second), groups):
        many, columns = wide[group], ["group", name, f"n_{name}"]
        side = pa.table([pa.array(group), ids.flatten(), pa.array(np.ones(len(group), np.int64))], columns)
        counted = side.filter(pa.array(many)).group_by(columns[:2], use_threads=False).aggregate([([], "count_all")])
        sides.append(pa.concat_tables([side.filter(pa.array(~many)), counted.rename_columns(columns)]))
    linked = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
    a, b, n_a, n_b, group = (linked[c].to_numpy().astype(np.int64) for c in ("a", "b", "n_a", "n_b", "group"))
    pairs = (pa.table({"document": borders[group] >> 40, "pair": (a << 32) + b, "links": n_a * n_b})
             .group_by(["document", "pair"], use_threads=False).aggregate([("links", "sum")]).sort_by("document"))
    return {"groups": groups, "borders": borders, "pairs": pairs}


def _group_texts(first: pa.ListArray, second: pa.ListArray, groups: list[np.ndarray], labels: pa.Array, width: int) -> list[str]:
    """SHA-256 of every document's groups as text: first ids, a bar and second ids, groups apart by semicolons."""
    a, b = groups
    place = np.arange(len(a)) + np.searchsorted(b, a), np.arange(len(b)) + np.searchsorted(a, b, "right")
    last = [np.append(np.diff(g) > 0, True)[:len(g)].astype(np.int64) for g in groups]
    shown = np.empty(len(a) + len(b), np.int64)
    shown[place[0]] = first.flatten().to_numpy() + last[0] * width
    shown[place[1]] = second.flatten().to_numpy() + 2 * width + last[1] * (len(labels) // 2 - width)
    text = _joined_bytes(pa.ListArray.from_arrays(pa.array(first.offsets.to_numpy() + second.offsets.to_numpy()), pa.array(shown)), labels)
    return [hashlib.sha256(t[:-1]).hexdigest() if len(t) else "" for t in text]


_ALIGNED = {"row": "long", "doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
            "groups_sha256": "string", "pairs": "array<long>", "links": "array<long>"}


def aligned_documents(docs: DataFrame, first_path: str | None = None, second_path: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token, group and link numbers of every document, and its linked pairs with how often each is linked."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(first_path or os.path.join(folder, FIRST_FILE), encoding="utf-8") as one, \
            open(second_path or os.path.join(folder, SECOND_FILE), "rb") as other:
        shared = docs.sparkSession.sparkContext.broadcast(TokenPair(one.read(), other.read()))

    def measured(tokens: TokenPair, row: int, ids: list, texts: list[str]) -> dict:
        lists = tokens.encode(texts)
        plain = [(" " + t).encode() if t else b"" for t in texts]
        joined = [_joined_bytes(side, surface) for side, surface in zip(lists, tokens.surfaces)]
        same = np.array([a == p == b for p, a, b in zip(plain, *joined)])
        if not same.all():
            lists = [_where(same, side) for side in lists]
        found = align(*lists, *tokens.sizes)
        count = len(texts)
        pairs = found["pairs"]
        edges = np.searchsorted(pairs["document"].to_numpy(), np.arange(count + 1)).astype(np.int32)
        links = pairs["links_sum"].combine_chunks()
        return {"row": row + np.arange(count), "doc_id": ids, "n_a": pc.list_value_length(lists[0]).cast(pa.int64()),
                "n_b": pc.list_value_length(lists[1]).cast(pa.int64()),
                "n_groups": np.bincount(found["borders"] >> 40, minlength=count), "n_links": _totals(links.to_numpy(), edges),
                "groups_sha256": _group_texts(*lists, found["groups"], tokens.labels, len(tokens.surfaces[0])),
                "pairs": pa.ListArray.from_arrays(pa.array(edges), pairs["pair"].combine_chunks()),
                "links": pa.ListArray.from_arrays(pa.array(edges), links)}

    def run(batches):
        from pyspark import TaskContext

        tokens, row = shared.value, TaskContext.get().partitionId() << 40
        if not tokens.ready:
            tokens.open()
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                if size > _TEXT:
                    yield measured(tokens, row, ids, texts)
                    row += len(ids)
                    ids, texts, size = [], [], 0
            if ids:
                yield measured(tokens, row, ids, texts)
                row += len(ids)

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``documents``, the number of documents in which the pair is linked."""
    def counted(held: list[pa.Array]) -> dict:
        found = pa.table({"pair": pa.chunked_array(held)}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        return {"pair": found["pair"].combine_chunks(), "documents": found["count_all"].combine_chunks()}

    def run(batches: Iterator[pa.RecordBatch]):
        held, size = [], 0
        for batch in batches:
            held.append(pc.list_flatten(batch.column(0)))
            size += len(held[-1])
            if size > _PAIRS:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    return map_batches(aligned.select("pairs"), run, {"pair": "long", "documents": "long"}).groupBy("pair").agg(
        F.sum("documents").alias("documents"))


def align_tokenizers(docs: DataFrame, first_path: str | None = None, second_path: str | None = None,
                     held_share: float = HELD_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return every document's tokens, groups and links, and how usual its links are.

    ``n_best`` counts links whose pair is linked in as many documents as any
    pair of its first id, and ``count_sum`` adds up the documents of the pairs
    over all links.  ``groups_sha256`` is the hash of the groups as text.

    Null and empty texts, and those that a tokenizer does not give back byte by
    byte, have no tokens: all numbers are 0 and the hash is empty.  Repeated
    rows count each, null ids stay, an empty table gives an empty result, and
    other columns are not read.  The second tokenizer must put a blank before
    the text and leave it as it is otherwise.
    """
    spark = docs.sparkSession
    aligned = materialize(aligned_documents(docs, first_path, second_path, id_col, text_col), "aligned")
    counts = materialize(pair_counts(aligned), "pair-counts")
    # One row for each id of the first vocabulary at most.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("highest"))
    rated = counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    least = held_share * (counts.agg(F.sum("documents")).first()[0] or 0)
    common = rated.where(F.col("documents") >= least).toPandas().sort_values("pair")  # 1 / held_share rows at most
    shared = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "documents", "best")))

    def looked_up(batch: pa.RecordBatch):
        known, documents, best = shared.value
        pairs, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
        edges = np.concatenate(([0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())))
        at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
        return pairs, links, edges, at, known[at] == pairs if len(known) else np.zeros(len(pairs), bool), documents, best

    def usual(batches):
        for batch in batches:
            _, links, edges, at, held, documents, best = looked_up(batch)
            held_links = np.where(held, links, 0)
            value = lambda column: held_links * column[at] if len(column) else held_links
            yield {**{c: batch.column(c) for c in kept}, "n_best": _totals(value(best), edges), "count_sum": _totals(value(documents), edges)}

    def unusual(batches):
        for batch in batches:
            pairs, links, edges, _, held, _, _ = looked_up(batch)
            row = np.repeat(batch.column("row").to_numpy(), np.diff(edges))
            yield {"pair": pairs[~held], "links": links[~held], "row": row[~held]}

    kept = ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    heads = map_batches(aligned, usual, {c: _ALIGNED[c] for c in kept} | {"n_best": "long", "count_sum": "long"})
    rare = (map_batches(aligned.select("row", "pairs", "links"), unusual, {"pair": "long", "links": "long", "row": "long"})
            .join(rated.where(F.col("documents") < least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("_best"),
                 F.sum(F.col("links") * F.col("documents")).alias("_sum")))
    more = lambda name, other: (F.col(name) + F.coalesce(other, F.lit(0))).alias(name)
    return heads.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", more("n_best", "_best"), more("count_sum", "_sum"), "groups_sha256")
