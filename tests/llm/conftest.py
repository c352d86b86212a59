"""Small made-up documents with the odd cases every operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, fingerprint string"


def prose(seed: int, words: int, syllables: str = "ta re mi so la ni ko fu") -> str:
    rng = random.Random(seed)
    parts = ["".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(p.capitalize() + "." if i % 9 == 8 else p for i, p in enumerate(parts))


ODD = [
    (900, None, "aa", None, None, None, None), (901, "", None, "s", 0, None, None), (902, " \n\t ", "bb", "s", 4, 0.5, "x"),
    (903, "word", None, None, 4, None, None), (904, "1234 -- 5", "aa", "s", 9, None, None),
    (905, "Ünïcödé 日本語 👍 done", "aa", "s", 19, None, None), (906, "same " * 3000, "bb", "s", 15000, None, None),
    (None, "a row without an id", "aa", "s", 19, None, None), (None, None, None, None, None, None, None),
    (903, "word", None, None, 4, None, None),
]


@pytest.fixture(scope="session")
def rows():
    plain = [(i, prose(i, 60 + i), "aa" if i % 2 else "bb", "s", None, None, None) for i in range(40)]
    near = [(100 + i, prose(7, 400) + f" Note {i % 5}.", "aa", "s", None, None, None) for i in range(12)]
    return plain + near + ODD


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
