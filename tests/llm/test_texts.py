"""Encoding, digests, rules, licences and models against plain versions and held-out texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from flowmill.llm import digest, language, licenses, lm, pieces, quality, rules
from tests.llm.conftest import SCHEMA, prose

ODD_TEXTS = ["", " ", "  two  blanks ", "▁mark", "<s> </s> <unk> <0x0A>", "日本語 ｱｲｳ ① ﬁne ½", "é a b　c", "\x00\n\n.", "x" * 500,
             "ガギグ — “quotes” … 👍🏽", "tab\tand\r\nlines"]


@pytest.fixture(scope="module")
def models():
    """The vocabulary with its own character map and with a Unicode-folding one."""
    with open(pieces.default_model(), "rb") as file:
        plain = file.read()
    folding = sentencepiece_model_pb2.ModelProto.FromString(plain)
    rule = sentencepiece_model_pb2.ModelProto.FromString(
        sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec
    folding.normalizer_spec.CopyFrom(rule)
    return plain, folding.SerializeToString()


@pytest.mark.parametrize("which", [0, 1])
def test_ids_and_text_equal_the_library(models, which):
    codec, library = pieces.PieceCodec(models[which]), sentencepiece.SentencePieceProcessor(model_proto=models[which])
    for text in [*ODD_TEXTS, prose(1, 300)]:
        ids, first, last = codec.encode(text)
        want = library.encode(text, add_bos=True, add_eos=True)
        assert ids.tolist() == want and codec.decode(ids) == library.decode(want)
        assert (first <= last).all() and (np.diff(first) >= 0).all() and last[-1] <= len(text.encode())


def test_spans_point_into_the_text(models):
    codec = pieces.PieceCodec(models[0])
    text = "Some  words é 日本"
    ids, first, last = codec.encode(text)
    data = text.encode()
    assert b"".join(data[a:b] for a, b in zip(first, last)) == data
    assert codec.surfaces[ids[-3]] == data[first[-3]:last[-3]]


@pytest.mark.parametrize("together", [1, 7, pieces.WORDS_TOGETHER])
def test_new_words_are_encoded_as_one_text(models, monkeypatch, together):
    """Words keep the ids that each has alone, and a text costs few calls however many new words it has."""
    monkeypatch.setattr(pieces, "WORDS_TOGETHER", together)
    codec, asked = pieces.PieceCodec(models[0]), []
    codec.normalize("")
    whole = codec.inner
    codec.inner = SimpleNamespace(encode=lambda given, **how: asked.append(given) or whole.encode(given, **how))
    codec.encode(prose(3, 400))
    assert 0 < len(asked) <= 400 // together + 1 and all(isinstance(given, str) for given in asked)
    for text in [*ODD_TEXTS, "☃ ☃☃ a☃", "\0 a\0 b"]:
        codec.encode(text)
    assert all(np.frombuffer(ids, "<u4").tolist() == whole.encode(word) for word, ids in codec.words.items())


def test_encode_documents(docs, rows, empty):
    got = pieces.encode_documents(docs, columns=("ids", "ends", "packed", "decoded")).collect()
    assert Counter((r.doc_id, r.decoded) for r in got) == Counter((r[0], r[1] or "") for r in rows)
    assert all(np.frombuffer(r.packed, "<u4").tolist() == r.ids and len(r.ends) == len(r.ids) for r in got)
    assert pieces.encode_documents(empty).count() == 0


def test_digests_follow_the_order_of_ids(docs, rows, empty):
    got = digest.compare_with_next(docs).toPandas()
    assert len(got) == len(rows)
    known = got.dropna(subset="doc_id").drop_duplicates("doc_id").set_index("doc_id")
    ordered = sorted((r for r in rows if r[0] is not None and r[0] < 900), key=lambda r: -r[0])
    for (i, text, *_), (_, after, *_) in zip(ordered, ordered[1:]):
        third = len(text) // 3
        assert known.edited_sha256[i] == hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).digest()
        assert known.fingerprint[i] == digest.fingerprint(text.encode())
        assert i >= 40 or known.near_edited[i] > known.near_next[i]
    assert got.near_edited.between(0, 1).all() and got.near_next.between(0, 1).all()
    assert digest.compare_with_next(empty).count() == 0


def test_an_only_document_follows_itself(spark):
    row = digest.compare_with_next(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")).first()
    assert row.near_next == 1 and row.edited_sha256 == hashlib.sha256(b"abcdab").digest()


def test_short_texts_have_digests_of_their_own():
    texts = [b"", b"a", b"b", b"ab", b"ba", b"cat", b"dog", b"ninebytes", b"ninebytez", b"tenletters", b"tinletters"]
    assert len({digest.fingerprint(t) for t in texts}) == len(texts)
    assert digest.likeness(digest.fingerprint(b"ninebytes"), digest.fingerprint(b"ninebytez")) < 1


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places, lines = defaultdict(list), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    covered = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_rule_measures(spark, rows, empty):
    block = prose(3, 20)
    texts = [r[1] for r in rows] + [f"{block}\n{block}\n{prose(4, 90)} $5 | #", "a b c d e f g h\n" * 2 + prose(5, 70)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for r in rules.apply_rules(frame).collect():
        assert plain_measures(texts[r.doc_id]) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert not (r.kept and r.base_failed)
    assert rules.apply_rules(empty).count() == 0


def test_language_of_held_out_texts(spark, docs, empty):
    kinds = {"aa": "ta re mi so la", "bb": "schu grö ein ver keit"}
    rows = [(i, prose(i, 30, kinds[lang]), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(frame, F.col("doc_id") < 60)
    got = language.identify(frame.where("doc_id >= 60"), model)
    assert got.where("lang <> lang_pred").count() == 0 and got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    odd = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0) for i in (900, 901, 902, 904))
    assert odd[903].lang_pred in kinds and 0 < odd[906].score <= 1
    unlearned = language.fit(empty, F.lit(True))
    assert {r.lang_pred for r in language.identify(docs, unlearned).collect()} == {"und"}


def test_long_words_of_unknown_letters_have_a_score():
    model = language.PieceModel({"a": 0}, ["aa", "bb"], np.full((2, 2), 1e-12))
    assert model.predict(["ж" * 300]) == [("aa", 0.5)]


def test_forward_sums_every_segmentation():
    vocabulary = {"▁": 0, "▁a": 1, "a": 2, "b": 3, "ab": 4, "▁ab": 5}
    chance = np.array([.1, .2, .15, .25, .05, .05, .2])[:, None]
    model = language.PieceModel(vocabulary, ["x"], chance)
    got = model.forward(model.lattice(["▁ab"]), lambda i, rows=None: chance[i])[0, -1, 0]
    assert math.isclose(got, .1 * .15 * .25 + .1 * .05 + .2 * .25 + .05)


def test_pieces_are_found_wherever_they_fit():
    pieces = ["▁", "▁a", "a", "b", "ab", "abab", "ba", "bab", "é", "éa", "日本", "𐐀a", "ab" * 8, "ab" * 8 + "a"]
    vocabulary = {piece: at for at, piece in enumerate(pieces)}
    model = language.PieceModel(vocabulary, ["x"], np.ones((len(pieces) + 1, 1)))
    for words in (["▁abab", "▁éabz", "▁日本ab", "▁𐐀aba", "zzzzz"], ["b"], ["▁" + "ab" * 10, "▁" + "a" * 20]):
        found = model.lattice(words)
        for row, word in enumerate(words):
            for start in range(len(word)):
                for length in range(1, found.shape[2]):
                    piece = word[start:start + length]
                    fits = vocabulary.get(piece, -1) if len(piece) == length else -1
                    assert found[row, start, length] == (len(pieces) if length == 1 and fits < 0 else fits)


def test_long_runs_of_letters_are_learned_to_their_end(spark):
    """Made-up languages whose runs of letters begin alike."""
    rows = [(i, "ab" * 16 + ("the" if i % 2 else "und") * 12, "aa" if i % 2 else "bb") for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify(frame, language.fit(frame, F.lit(True)))
    assert got.where("lang = lang_pred and score > 0.9").count() == len(rows)


def test_quality_of_held_out_texts(spark, docs, empty):
    rows = [(i, prose(i, 80) if i % 2 else f"{prose(i, 2)} " * 40 + "| ### $$$", i % 2) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    measured = quality.measure(frame)
    model = quality.fit(measured.join(frame.select("doc_id", "label"), "doc_id").where("doc_id < 120"))
    got = quality.score(measured, model).join(frame, "doc_id").where("doc_id >= 120")
    assert got.where("label <> predicted").count() == 0
    assert quality.score(quality.measure(docs), model).where("score between 0 and 1").count() == docs.count()
    unlearned = quality.fit(quality.measure(empty).withColumn("label", F.lit(1)))
    assert {r.score for r in quality.score(measured, unlearned).collect()} == {0.5}


def test_single_word_scores(docs, rows, empty):
    training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    got = lm.score_texts(docs, training).collect()
    words = lambda t: (t or "").encode().lower().split() + [b"\n"]
    counts = Counter(w for r in rows if r[0] is None or r[0] % 3 for w in words(r[1]))
    total, kinds = sum(counts.values()), len(counts)
    want = Counter((r[0], len(words(r[1])), sum(w in counts for w in words(r[1])), total,
                    round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words(r[1])), 6)) for r in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert lm.score_texts(empty, F.lit(True)).count() == 0


def chances(texts):
    """Chance of a word after up to two others by plain counting, from lists of words with an end before and after."""
    words = Counter(w for t in texts for w in t[1:])
    pairs, triples = ({k: n for k, n in Counter(s for t in texts for s in zip(*(t[i:] for i in range(size)))).items() if n > 1}
                      for size in (2, 3))
    kinds = Counter(words.values())
    single = lm.Unigrams.of(sum(words.values()), len(words), *(kinds[k] for k in (1, 2, 3, 4)))

    def chance(word, *before):
        if not before:
            return float(single.chance(np.array([words[word]]))[0])
        kept, whole = (pairs, words[before[0]]) if len(before) == 1 else (triples, pairs.get(before, 0))
        shorter = chance(word, *before[1:])
        if not whole:
            return shorter
        follow = sum(n - lm.DISCOUNT for k, n in kept.items() if k[:-1] == before)
        return max(0, kept.get((*before, word), 0) - lm.DISCOUNT) / whole + (1 - follow / whole) * shorter

    return chance, words, single


def test_chances_after_every_context_sum_to_one():
    texts = [["\n", *prose(i, 40, "ta re mi").split(), "\n"] for i in range(20)]
    chance, words, single = chances(texts)
    unseen = 1 - sum(chance(w) for w in words)
    for before in {t[i:i + size] for t in map(tuple, texts[:2]) for size in (1, 2) for i in range(len(t) - size)}:
        others = chance("never seen", *before) / single.unseen * unseen
        assert math.isclose(sum(chance(w, *before) for w in words) + others, 1, abs_tol=1e-9)


def test_word_hashes():
    """Blocks, borders of texts and long words do not change the hash of a word."""
    long = "X" * 1_200_000
    texts = [None, "", "one two", "three ONE", f" two\t{long} one ", "one " * 300_000, "\x1cone\u00a0two", long.lower(), "Élan élan"]
    found, ends = lm.tokens(pa.array([t and t.encode() for t in texts], pa.binary()))
    want = [w for t in texts for w in [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), b"\n"]]
    assert len(found) == len(want) and (found[ends] == lm.END).all() and len(ends) == len(texts)
    assert len(set(zip(found.tolist(), want))) == len(set(found.tolist())) == len(set(want))


def test_automaton_has_one_row_a_part(spark):
    """Words and sequences are kept many to a row, in order, each once."""
    rows = [(prose(i, 150, "ta re mi").encode(),) for i in range(40)]
    arcs, _ = lm.learn(spark.createDataFrame(rows, "text binary"), 2)
    found = {r.part: np.frombuffer(r.key, np.uint64) for r in arcs.collect()}
    assert arcs.count() == len(found) <= 4
    assert all((keys[1:] > keys[:-1]).all() and set((keys >> np.uint64(62)).tolist()) <= {part} for part, keys in found.items())
    texts = [["\n", *t.decode().lower().split(), "\n"] for t, in rows]
    kept = [{k for k, n in Counter(s for t in texts for s in zip(*(t[i:] for i in range(size)))).items() if n > 1} for size in (2, 3)]
    assert sum(map(len, found.values())) == len({w for t in texts for w in t}) + sum(map(len, kept))


def test_sequences_raise_the_score_of_familiar_texts(spark):
    phrase = "one two three four five six"
    rows = [(i, f"{phrase} {prose(i, 5)}") for i in range(60)] + [(100, phrase), (101, "six two five one four three")]
    got = {r.doc_id: r.score for r in lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 60,
                                                     share=0.01).collect()}
    assert got[100] > got[101] + 3


@pytest.mark.parametrize("share, chunk", [(2e-6, lm.CHUNK), (0.01, 2000), (1.1, 500)])
def test_every_repeated_sequence_counts(spark, share, chunk):
    """Whatever is held in memory or walked together, scores are those of all pairs and triples seen twice."""
    rows = [(i, prose(i, 150, "ta re mi")) for i in range(40)]
    got = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 30, share=share, chunk=chunk).collect()
    texts = [["\n", *t.lower().split(), "\n"] for _, t in rows]
    chance, *_ = chances(texts[:30])
    assert sorted(r.doc_id for r in got) == list(range(40))
    for r in got:
        text = texts[r.doc_id]
        want = sum(math.log10(chance(text[i], *text[max(0, i - 2):i])) for i in range(1, len(text)))
        assert math.isclose(r.score, want, abs_tol=1e-6)


def test_answers_name_no_keys(spark, docs, monkeypatch):
    """A chunk finds the keys it asked for again, so they travel one way; odd texts score the same in one chunk or many."""
    plans = []
    written = lm.materialize
    monkeypatch.setattr(lm, "materialize", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or written(df, name))
    scores = lambda chunk: Counter((r.doc_id, r.n_tokens, r.n_known, round(r.score, 6)) for r in lm.score_texts(docs, F.lit(True), share=0.01, chunk=chunk).collect())
    assert scores(lm.CHUNK) == scores(2000)
    answers = [line for plan in plans for line in plan.splitlines() if "CoGroups" in line and "answered(" in line]
    assert answers and not any("key" in line.rsplit("[", 1)[1] for line in answers)


def test_license_notices(spark, docs, empty):
    rows = [(1, f"{prose(1, 50)}\nLicensed under the Apache License, Version 2.0.\nAll rights reserved."),
            (2, dict(licenses.TEMPLATES)["MIT"]), (3, "the license of this text is unknown"), (4, "RELEASED under the MIT licence")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].licenses == ["Apache-2.0", "all-rights-reserved"] and got[2].license == "MIT" and got[2].score == 1
    assert got[3].license is None and got[3].licenses == [] and got[3].score == 0
    assert licenses.scan_licenses(docs).where("license is null").count() == docs.count()
    assert licenses.scan_licenses(empty).count() == 0


def test_notices_within_other_text():
    """Notices with blank lines, and with other words on their line; the names are made up for the test."""
    known, notices = licenses.Templates(), [("MIT", "Copyright (c) 2021 Jane Roe. Released under the MIT License.")]
    for name, text in licenses.TEMPLATES:
        words = text.split()
        notices.append((name, "\n\n".join(" ".join(words[i:i + 25]) for i in range(0, len(words), 25))))
    for name, notice in notices:
        found = known.scan(f"{prose(1, 300)} {notice} {prose(2, 300)}")
        assert (1.0, name) in found and {n for _, n in found} <= {name, "all-rights-reserved"}


@pytest.mark.parametrize("name, begins", [
    ("BSD-2-Clause", "Redistribution and use in source"), ("BSD-3-Clause", "Redistribution and use in source"),
    ("GPL-2.0", "This program is free software"), ("LGPL-2.1", "This library is free software"),
    ("AGPL-3.0", "This program is free software"), ("EPL-2.0", "This program and the accompanying"),
    ("Unlicense", "This is free and unencumbered"), ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2"), ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3")])
def test_common_licences_are_told_apart(name, begins):
    """Each with a few words changed, in the middle of a longer document."""
    text = next(t for n, t in licenses.TEMPLATES if n == name and " ".join(t.split()).startswith(begins)).split()
    text[len(text) // 2] = "another"
    found = licenses.Templates().scan(f"{prose(3, 200)}\n\n{' '.join(text)}\n\n{prose(4, 200)}")
    assert {n for _, n in found} == {name}


def test_size_bounds_never_hide_a_match():
    known = licenses.Templates()
    for _, text in licenses.TEMPLATES:
        own = licenses.bigrams(" ".join(text.split()[:-1]))
        best = max(2 * len(own & b) / (len(own) + n) for n, _, b in known.known)
        assert (known.match(" ".join(text.split()[:-1])) is not None) == (best >= known.threshold)
