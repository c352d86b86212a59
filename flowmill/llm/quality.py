"""Quality scores from a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics.  Each class is a
normal distribution whose covariance is shrunk towards a sphere; the score
compares the two log-densities, computed from Mahalanobis distances with the
covariances' Cholesky factors.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import map_batches

#: Weight of the sphere in each class's covariance.
SHRINKAGE = 0.1
#: Score from which a text is predicted to be good.
THRESHOLD = 0.3

_CLASS = np.full(256, 5)  # bytes of letters beyond ASCII
_CLASS[:128] = 4  # symbols
for _at, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r")):
    _CLASS[list(_members)] = _at
_POINTS = tuple(b".,;:'\"!?-()")


def statistics(text: bytes | None) -> list[float]:
    """Statistics of a text, as logarithms and square roots of shares; an empty text has its own."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(_CLASS, counts, minlength=6)
    seen, n, size = Counter(words), max(1, len(words)), max(1, len(text) - int(kinds[3]))
    part = counts[counts > 0] / max(1, len(text))
    points = int(counts[list(_POINTS)].sum())
    return [
        np.log1p(len(words)), np.log(size / n), -float((part * np.log(part)).sum()),
        np.sqrt(kinds[1] / size), np.sqrt(kinds[2] / size), np.sqrt((kinds[4] - points) / size), np.sqrt(points / size),
        np.sqrt(sum(map(eq, words, words[1:])) / n), np.sqrt(max(seen.values(), default=0) / n),
        np.log((len(seen) + 1) / (len(words) + 1)), np.log1p(len(words) / max(1, len(lines))),
        np.sqrt(1 - len(set(lines)) / max(1, len(lines))),
    ]


WIDTH = len(statistics(b""))


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log-weights of the two classes."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = np.stack([w - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1)
                            for m, f, w in zip(self.means, self.factors, self.weights)])
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` of every text."""
    def run(batches):
        for batch in batches:
            yield {"doc_id": batch.column(0), "stats": [statistics(t) for t in batch.column(1).to_pylist()]}

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")),
                       run, {"doc_id": "long", "stats": "array<float>"})


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit the two classes to rows with ``stats`` and ``label`` (0 or 1).

    Only sums of the statistics and of their products leave the tasks.  A class
    without rows makes all scores equal to one half.
    """
    size = 1 + WIDTH + WIDTH * WIDTH

    def run(batches):
        total = np.zeros((2, size))
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist())
            rows = np.array(batch.column(0).to_pylist(), float).reshape(-1, WIDTH)
            for label in (0, 1):
                own = rows[labels == label]
                total[label] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        yield {"label": np.repeat([0, 1], size).astype(np.int32), "at": np.tile(np.arange(size, dtype=np.int32), 2),
               "value": total.ravel()}

    sums = np.zeros((2, size))
    moments = map_batches(labelled.where(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("int")), run,
                          {"label": "int", "at": "int", "value": "double"})
    for r in moments.groupBy("label", "at").agg(F.sum("value").alias("value")).collect():
        sums[r.label, r.at] = r.value
    n = sums[:, 0]
    if (n == 0).any():
        return Discriminant(np.zeros((2, WIDTH)), np.zeros((2, WIDTH, WIDTH)), np.zeros(2))
    means = sums[:, 1:WIDTH + 1] / n[:, None]
    spread = sums[:, WIDTH + 1:].reshape(2, WIDTH, WIDTH) / n[:, None, None] - means[:, :, None] * means[:, None, :]
    every = (n[:, None, None] * spread).sum(axis=0) / n.sum()
    scale = np.sqrt(np.maximum(np.diag(every), 1e-6))
    factors, weights = [], []
    for own, count in zip(spread, n):
        own = own / np.outer(scale, scale)
        own = (1 - shrinkage) * own + shrinkage * max(np.trace(own) / WIDTH, 1e-3) * np.eye(WIDTH)
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower) / scale)
        weights.append(np.log(count / n.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(weights))


def score(measured: DataFrame, model: Discriminant, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (higher: class 1 likelier) and ``predicted`` to measured texts."""
    def run(batches):
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), float).reshape(-1, WIDTH)
            found = model.score(rows)
            yield {"doc_id": batch.column(0), "score": found, "predicted": (found >= threshold).astype(np.int32)}

    return map_batches(measured.select("doc_id", "stats"), run, {"doc_id": "long", "score": "double", "predicted": "int"})
