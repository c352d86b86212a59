"""Language identification by segmentation-marginalised unigrams.

A language is a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, which a
forward pass over its letters gives without listing them.  Expectation
maximisation fits the piece probabilities to word counts of labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmill.llm.batches import map_batches, materialize
from flowmill.llm.pieces import MARK, default_model

UNKNOWN = "und"
#: Labelled texts of each language that the probabilities are fitted to, about.
FIT_TEXTS = 1500
ROUNDS = 3
LONGEST_PIECE = 16
#: Longer runs of letters are scored in stretches of this length.
LONGEST_WORD = 32
WORDS_KEPT = 500_000
_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters in a text."""
    return _LETTERS.findall((text or "").lower())


def _letters_only(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def prefix_steps(pieces: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Steps from one beginning of a piece to the next, by letter, and the piece that ends there (-1: none).

    A step is the number of the beginning so far, 0 for none, and the letter's
    code point in the lowest 21 bits.  The steps are in order, and the step at
    place i leads to the beginning numbered i + 1.
    """
    steps, ends, level = [], [], {"": 0}
    for length in range(1, LONGEST_PIECE + 1):
        begun = {p[:length] for p in pieces if length <= len(p) <= LONGEST_PIECE}
        ordered = sorted((level[b[:-1]] << 21 | ord(b[-1]), b) for b in begun)
        level = {b: at for at, (_, b) in enumerate(ordered, len(steps) + 1)}
        steps += [step for step, _ in ordered]
        ends += [pieces.get(b, -1) for _, b in ordered]
    return np.array(steps, np.int64), np.array(ends, np.int64)


def _stretches(word: str) -> list[str]:
    """A word's letters in stretches of limited length, the first one marked."""
    letters = _letters_only(word)
    return [(MARK if not start else "") + letters[start:start + LONGEST_WORD] for start in range(0, len(letters), LONGEST_WORD)]


class PieceModel:
    """Piece probabilities of several languages over one vocabulary."""

    def __init__(self, pieces: dict[str, int], languages: list[str], chance: np.ndarray):
        self.pieces, self.languages, self.chance = pieces, languages, chance
        self.steps, self.ends = prefix_steps(pieces)
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(languages)))

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "scores": np.zeros((1024, len(self.languages)))}

    def lattice(self, words: list[str]) -> np.ndarray:
        """Piece ids by word, start and length, for marked words of one length; -1 where no piece fits."""
        size, other = len(words[0]), len(self.pieces)
        letters = np.array(words, f"<U{size}").view(np.uint32).reshape(len(words), size).astype(np.int64)
        out = np.full((len(words), size, min(size, LONGEST_PIECE) + 1), -1)
        row, start = np.divmod(np.arange(letters.size), size)
        prefix = np.zeros(letters.size, np.int64)
        for length in range(1, out.shape[2]):  # only beginnings of pieces go on to the next letter
            step = prefix << 21 | letters[row, start + length - 1]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            fits = self.steps[at] == step
            out[row[fits], start[fits], length] = self.ends[at[fits]]
            fits &= start + length < size
            row, start, prefix = row[fits], start[fits], at[fits] + 1
        out[:, :, 1] = np.where(out[:, :, 1] < 0, other, out[:, :, 1])  # a letter without a piece
        return out

    def forward(self, ids: np.ndarray, chance) -> np.ndarray:
        """Sums over all segmentations of each prefix."""
        total = np.zeros((ids.shape[0], ids.shape[1] + 1, *chance(ids[:, 0, 1]).shape[1:]))
        total[:, 0] = 1
        for end in range(1, ids.shape[1] + 1):
            for start in range(max(0, end - LONGEST_PIECE), end):
                rows = np.flatnonzero(ids[:, start, end - start] >= 0)
                if len(rows):
                    total[rows, end] += total[rows, start] * chance(ids[rows, start, end - start], rows)
        return total

    def learn(self, words: set[str]) -> None:
        """Score new words in every language, by stretches of limited length."""
        stretches: dict[int, list[tuple[str, int]]] = {}
        first = len(self.known)
        for at, word in enumerate(words, first):
            self.known[word] = at
            for part in _stretches(word):
                stretches.setdefault(len(part), []).append((part, at))
        if len(self.known) > len(self.scores):
            self.scores = np.concatenate((self.scores[:first], np.zeros((len(self.known) + 65536 - first, self.scores.shape[1]))))
        self.scores[first:len(self.known)] = 0
        for group in stretches.values():
            for at in range(0, len(group), 4096):
                part, rows = zip(*group[at:at + 4096])
                last = self.forward(self.lattice(part), lambda i, rows=None: self.chance[i])[:, -1]
                np.add.at(self.scores, list(rows), np.log(np.maximum(last, np.finfo(float).tiny)))  # a product may vanish

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its probability among those learned."""
        words = [words_of(t) for t in texts]
        every = set().union(*words)
        unseen = every.difference(self.known)
        if len(self.known) + len(unseen) > WORDS_KEPT:
            self.known.clear()
            unseen = every
        if unseen:
            self.learn(unseen)
        return [self._best([self.known[w] for w in own]) if self.languages and any(map(_letters_only, own))
                else (UNKNOWN, 0.0) for own in words]

    def _best(self, rows: list[int]) -> tuple[str, float]:
        total = self.scores[rows].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def read_pieces(model_path: str | None = None) -> dict[str, int]:
    """The ordinary pieces of a SentencePiece vocabulary, numbered in its order."""
    from sentencepiece import sentencepiece_model_pb2

    with open(model_path or default_model(), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    return {p: i for i, p in enumerate(dict.fromkeys(x.piece for x in proto.pieces if x.type == 1))}


def fit(docs: DataFrame, training: Column, model_path: str | None = None, texts: int = FIT_TEXTS, rounds: int = ROUNDS,
        text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> PieceModel:
    """Fit piece probabilities to about ``texts`` labelled texts of each language.

    Rows outside ``training`` or without a label are not used.  The texts of a
    language are chosen by a hash of their ids.
    """
    spark = docs.sparkSession
    rows = docs.where(training & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages, pieces = sorted(sizes), read_pieces(model_path)
    chance = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    if not languages:
        return PieceModel(pieces, languages, chance)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(texts / sizes[lang]))])
    sample = rows.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 20)) < share[F.col(lang_col)] * (1 << 20))
    index = {lang: i for i, lang in enumerate(languages)}

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                for word, n in Counter(words_of(text)).items():
                    for part in _stretches(word):
                        seen[index[lang], part] += n
            yield {"lang": [k[0] for k in seen], "word": [k[1] for k in seen], "n": list(seen.values())}
            seen.clear()

    counts = materialize(
        map_batches(sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), count,
                    {"lang": "int", "word": "string", "n": "long"})
        .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    for _ in range(rounds):
        model = spark.sparkContext.broadcast(PieceModel(pieces, languages, chance))
        expected = map_batches(counts, _expect(model), {"piece": "int", "lang": "int", "n": "double"})
        total = np.full(chance.shape, 0.01)
        for r in expected.groupBy("piece", "lang").agg(F.sum("n").alias("n")).toLocalIterator():
            total[r.piece, r.lang] += r.n
        chance = total / total.sum(axis=0)
    return PieceModel(pieces, languages, chance)


def _expect(shared):
    """How often each piece is used, over all segmentations of the counted words."""
    def run(batches):
        model = shared.value
        used = np.zeros(model.chance.shape)
        for batch in batches:
            langs, words, times = (np.array(c.to_pylist()) for c in batch.columns)
            sizes = np.char.str_len(words) if len(words) else []
            for size in np.unique(sizes):
                group = np.flatnonzero(sizes == size)
                for at in range(0, len(group), 4096):
                    rows = group[at:at + 4096]
                    lang, ids = langs[rows], model.lattice(words[rows].tolist())
                    own = lambda i, r=slice(None): model.chance[i, lang[r]]
                    ahead = model.forward(ids, own)
                    back = np.zeros_like(ahead)
                    back[:, -1] = times[rows] / ahead[:, -1]
                    for start in range(ids.shape[1] - 1, -1, -1):
                        for length in range(1, min(LONGEST_PIECE, ids.shape[1] - start) + 1):
                            hit = np.flatnonzero(ids[:, start, length] >= 0)
                            if len(hit):
                                piece = ids[hit, start, length]
                                step = own(piece, hit) * back[hit, start + length]
                                back[hit, start] += step
                                np.add.at(used, (piece, lang[hit]), ahead[hit, start] * step)
        piece, lang = np.nonzero(used)
        yield {"piece": piece.astype(np.int32), "lang": lang.astype(np.int32), "n": used[piece, lang]}

    return run


def identify(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Return ``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or holds no letter is ``und`` with score 0, as is every
    text when no language was learned.  Of equally likely languages the first
    in alphabetical order is taken.  Repeated rows are judged alike, and columns
    named like the two results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("lang_pred", "score")
    schema = T.StructType([*rest.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    place = rest.columns.index(text_col)

    def run(batches):
        import pyarrow as pa

        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                langs, scores = zip(*model.predict(part.column(place).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    return rest.mapInArrow(run, schema)
