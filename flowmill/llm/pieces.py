"""SentencePiece encoding that keeps source offsets, and decoding.

A text is normalised first: the longest source string of the model's compiled
character map that begins at a position is replaced by its target, and each
normalised byte remembers the source bytes it came from.  Merges never join a
character to a following word mark, so the words of the normalised text are
encoded one by one and remembered.  The bytes of every piece are then projected
through the alignment to a span of the original text.
"""

from __future__ import annotations

import codecs
import os
import re
from itertools import accumulate, chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from flowmill.llm.batches import map_batches

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words remembered by a Python worker before it starts afresh.
WORDS_KEPT = 500_000
#: New words encoded as one text.
WORDS_TOGETHER = 4096
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class CharacterMap:
    """The compiled character map: a double-array trie and its target strings."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.targets = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and target of the longest source string at a position.

        A unit holds the label of its incoming byte (low 8 bits), a flag for a
        value below it (bit 8) and the offset to its children (from bit 10, or
        eight times as far when bit 9 is set).
        """
        if not self.units:
            return None
        jump = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = jump(self.units[0]), None
        for place in range(at, len(text)):
            node ^= text[place]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[place]:
                break
            unit = self.units[node]
            node ^= jump(unit)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = place + 1 - at, self.targets[start:self.targets.index(b"\0", start)]
        return found


class PieceCodec:
    """Encoder and decoder of one model; workers keep it between tasks."""

    def __init__(self, model: bytes):
        self.model = model
        self.ready = False

    def __getstate__(self):
        return {"model": self.model, "ready": False}

    def _open(self) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model)
        rule = proto.normalizer_spec
        self.map = CharacterMap(rule.precompiled_charsmap)
        self.prefix, self.squeeze, self.escape = rule.add_dummy_prefix, rule.remove_extra_whitespaces, rule.escape_whitespaces
        texts = [p.piece for p in proto.pieces]
        self.user = sorted((p.piece for p in proto.pieces if p.type == _USER), key=len, reverse=True)
        self.whole = bool(self.user) or any(MARK in t.lstrip(MARK) for t in texts) or not self.escape
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        surface = {_CONTROL: lambda t: b"", _BYTE: lambda t: bytes([int(t[3:5], 16)]),
                   _UNKNOWN: lambda t: proto.trainer_spec.unk_surface.encode()}
        self.surfaces = [surface.get(p.type, lambda t: t.replace(MARK, " ").encode())(p.piece) for p in proto.pieces]
        self.sizes = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.marked = np.array([p.piece.startswith(MARK) and p.type != _UNKNOWN for p in proto.pieces])
        rule.name, rule.precompiled_charsmap = "identity", b""
        rule.add_dummy_prefix = rule.remove_extra_whitespaces = rule.escape_whitespaces = False
        self.inner = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.bos, self.eos = self.inner.bos_id(), self.inner.eos_id()
        self.words: dict[str, bytes] = {}
        self.ready = True

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes where its source begins; the text's length comes last."""
        if not self.ready:
            self._open()
        data = text.encode()
        mark = MARK if self.escape else " "
        if not data:
            return "", np.zeros(1, np.int64)
        if not self.map.units and not self.squeeze and not self.user:
            at = np.arange(len(data) + 1)
            if self.escape:
                at = np.repeat(at, np.append(np.where(np.frombuffer(data, np.uint8) == 32, 3, 1), 1))
            if self.prefix:
                at = np.concatenate((np.zeros(len(mark.encode()), np.int64), at))
            return (mark if self.prefix else "") + text.replace(" ", mark), at
        out, source, at = [], [], 0
        while at < len(data):
            own = next((u for u in map(str.encode, self.user) if data.startswith(u, at)), None)
            size = 1 if data[at] < 192 else 2 if data[at] < 224 else 3 if data[at] < 240 else 4
            size, target = (len(own), own) if own else self.map.longest(data, at) or (size, data[at:at + size])
            for place, letter in enumerate(target.decode()):
                if letter == " " and self.squeeze and (not out or out[-1] == " "):
                    continue
                out.append(letter)
                source.append(at)
            at += size
        while self.squeeze and out and out[-1] == " ":
            out.pop()
            at = source.pop()
        if not out:
            return "", np.array([at])
        if self.prefix:
            out.insert(0, " ")
            source.insert(0, source[0])
        result = "".join(out).replace(" ", mark)
        widths = [len(x.encode()) for x in result]
        return result, np.append(np.repeat(source, widths), at)

    def _learn(self, words: list[str]) -> None:
        """Encode words together and remember each one's packed ids.

        No piece reaches over a following mark.  So words whose only mark is their first
        letter are encoded as one text, and every marked piece begins a word.
        """
        plain = [w for w in words if w.rfind(MARK) == 0]
        for at in range(0, len(plain), WORDS_TOGETHER):
            some = plain[at:at + WORDS_TOGETHER]
            ids = np.array(self.inner.encode("".join(some)), "<u4")
            starts = np.flatnonzero(self.marked[ids]).tolist()
            if len(starts) == len(some):
                self._remember(some, ids, [*starts, len(ids)])
        if rest := [w for w in words if w not in self.words]:
            found = self.inner.encode(rest, num_threads=1)
            self._remember(rest, np.fromiter(chain.from_iterable(found), "<u4"), [0, *accumulate(map(len, found))])

    def _remember(self, words: list[str], ids: np.ndarray, cuts: list[int]) -> None:
        packed = ids.tobytes()
        for word, start, end in zip(words, cuts, cuts[1:]):
            self.words[word] = packed[4 * start:4 * end]

    def _sizes(self, ids: np.ndarray, words: list[str]) -> np.ndarray:
        """Normalised bytes of each piece; an unknown piece is as long as what it stands for."""
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            shown = [len(s.encode()) for w in words for s in self.inner.encode(w, out_type=str)]
            sizes = np.where(ids == self.unknown, shown, sizes)
        return sizes

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end marks, and the first and last source byte (exclusive) of every piece."""
        normal, source = self.normalize(text)
        if self.whole:
            words = [normal] if normal else []
        elif MARK + MARK in normal or not normal.startswith(MARK) or normal.endswith(MARK):
            words = re.findall(f"{MARK}+[^{MARK}]*|[^{MARK}]+", normal)
        else:
            words = normal.replace(MARK, "\0" + MARK).split("\0")[1:] if "\0" not in normal else \
                re.findall(f"{MARK}[^{MARK}]*", normal)
        known = list(map(self.words.get, words))
        if None in known:
            unseen = list({w for w, k in zip(words, known) if k is None})
            if len(self.words) + len(unseen) > WORDS_KEPT:
                self.words.clear()
                unseen = list(set(words))
            self._learn(unseen)
            known = map(self.words.__getitem__, words)
        ids = np.frombuffer(b"".join(known), "<u4")
        stops = np.cumsum(self._sizes(ids, words))
        edges = source[np.concatenate(([0], stops))]
        last = source[-1:]
        return (np.concatenate(([self.bos], ids, [self.eos])).astype("<u4"),
                np.concatenate(([0], edges[:-1], last)), np.concatenate(([0], edges[1:], last)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: marks become blanks, the mark put before the text goes, byte pieces join into characters."""
        if not self.ready:
            self._open()
        inside = ids[int(len(ids) > 0 and ids[0] == self.bos):len(ids) - int(len(ids) > 1 and ids[-1] == self.eos)]
        if marks := np.flatnonzero((inside == self.bos) | (inside == self.eos)).tolist():  # bytes never join across one
            parts = np.split(inside, marks)
            return self.decode(parts[0]) + "".join(self._text(part) for part in parts[1:])
        found = b"".join(map(self.surfaces.__getitem__, ids.tolist()))
        shown = ids[(ids != self.bos) & (ids != self.eos)][:1]
        if (self.prefix or self.squeeze) and self.marked[shown].any():
            found = found[1:]
        return self._readable(found)

    def _text(self, ids: np.ndarray) -> str:
        return self._readable(b"".join(map(self.surfaces.__getitem__, ids.tolist())))

    @staticmethod
    def _readable(found: bytes) -> str:
        try:
            return found.decode()
        except UnicodeDecodeError:
            codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))
            return found.decode(errors="each-byte")


def encode_documents(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     columns: tuple[str, ...] = ("ids", "starts", "ends")) -> DataFrame:
    """Encode every text, with begin and end ids, and decode it again.

    ``columns`` chooses what is returned beside ``doc_id``: ``ids``, and
    ``starts`` and ``ends``, the source bytes of each piece (arrays);
    ``packed``, the ids as little-endian unsigned 32-bit integers; ``decoded``,
    the text of the ids; ``covered``, the source bytes within spans.  A null
    text counts as empty and has the two marks only.  Repeated rows and null
    ids stay as they are, an empty table gives an empty result, and other
    columns of ``docs`` are not read.
    """
    with open(model_path or default_model(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(PieceCodec(file.read()))
    kinds = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>", "packed": "binary",
             "decoded": "string", "covered": "long"}

    def run(batches):
        codec = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = {name: [] for name in columns}
                for text in part.column(1).to_pylist():
                    ids, first, last = codec.encode(text or "")
                    row = {"ids": ids, "starts": first, "ends": last, "packed": ids,
                           "covered": int((last - first).sum()) if "covered" in out else 0}
                    for name in columns:
                        out[name].append(codec.decode(ids) if name == "decoded" else
                                         ids.tobytes() if name == "packed" else row[name])
                yield {"doc_id": part.column(0), **out}

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
                       run, {"doc_id": "long", **{name: kinds[name] for name in columns}})
