"""Near-duplicate groups, components, repeated passages and packing against plain versions."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from flowmill.llm import components, packing, rules, simhash, spans
from tests.llm.conftest import SCHEMA, prose


def roots(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 430)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    linked = {x for e in edges if e[0] != e[1] for x in e}
    assert {r.node: r.root for r in got.collect()} == roots(linked, [e for e in edges if e[0] != e[1]])


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    got = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = roots(range(len(rows)), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[group[i]] = min(r[0], least.get(group[i], r[0]))
    want = Counter((r[0], f"{prints[i]:016x}", least.get(group[i])) for i, r in enumerate(rows))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == want


@pytest.mark.parametrize("block", [4096, 16])
def test_crowded_anchors_lose_no_link(spark, block):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for centre in (0, rng.getrandbits(64)):  # dense groups, and steps of three bits between them
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 6))) for _ in range(150)}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    edges = simhash.link_fingerprints(spark.createDataFrame([(s,) for s in signed], "fp long"), block=block).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 3 for r in edges)
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert roots(signed, [(r.a, r.b) for r in edges]) == roots(signed, close)


def test_repeated_passage_stays_once(spark):
    passage = prose(50, 60)
    rows = [(i, f"{prose(60 + i, 30)}.\n{passage}\n{prose(90 + i, 30)}.", None, None, None, None, None) for i in (3, 1, 2)]
    rows.append((4, f"{passage}\nShort end.\n{passage}", None, None, None, None, None))
    got = {r.doc_id: r.text for r in spans.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == rows[1][1] and passage not in got[2] + got[3] + got[4]
    assert got[2].startswith(prose(62, 30)) and got[2].endswith(prose(92, 30) + ".") and got[4].strip() == "Short end."


def test_passages_go_up_to_their_last_sentence(spark):
    sentence = lambda seed, words: prose(seed, words).replace(".", "") + "."
    passage = " ".join(sentence(*x) for x in ((400, 30), (440, 10), (460, 20)))
    rows = [(i, f"{sentence(i, 25)} {passage} {sentence(900 + i, 25)}", None, None, None, None, None) for i in range(3)]
    got = {r.doc_id: r.text for r in spans.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: rows[0][1]} | {i: f"{sentence(i, 25)} {sentence(900 + i, 25)}" for i in (1, 2)}


def test_passages_at_any_word_are_caught(spark):
    rng, rows, places = random.Random(8), [], {}
    texts = [[w + "," * (rng.random() < 0.15) for w in prose(7000 + i, 300).split()] for i in range(120)]
    for i, words in enumerate(texts[:60]):
        size, at, to = rng.randint(51, 90), rng.randrange(200), rng.randrange(1, 299)
        places[60 + i] = words[at:at + size]
        rows += [(i, " ".join(words)), (60 + i, " ".join(texts[60 + i][:to] + words[at:at + size] + texts[60 + i][to:]))]
    got = {r.doc_id: r for r in spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    left = lambda i: sum(" ".join(places[i][k:k + 25]) in got[i].text for k in range(len(places[i]) - 24))
    assert sum(left(i) == 0 for i in places) >= 0.95 * len(places)
    assert all(len(got[i].text) == len(dict(rows)[i]) for i in range(60))
    assert all(got[i].removed_chars <= len(" ".join(places[i])) + 1 for i in places)


def test_texts_without_repeats_stay(docs, rows, empty):
    got = spans.remove_repeats(docs)
    assert got.count() == len(rows) and got.columns == [*docs.columns, "removed_chars"]
    kept = {r.doc_id: r.text for r in got.where("removed_chars = 0").collect()}
    assert all(kept[r[0]] == r[1] for r in rows if r[0] is not None and (r[0] < 40 or r[0] in (900, 901, 902, 903, 905)))
    assert spans.remove_repeats(empty).count() == 0


def test_clashing_columns_stay_as_they_are(spark):
    rows = [(i, prose(2, 90), "kept", "too", "here", 1, "and", i) for i in range(3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _spans string, _text_key string, _words string, _lines int, _hashes string, row_key int")
    for found in (spans.remove_repeats(frame), rules.apply_rules(frame), corpus_pipeline.one_of_each_group(spark, frame, "")):
        assert {(r._spans, r._text_key, r._words, r._lines, r._hashes, r.row_key == r.doc_id) for r in found.collect()} == {
            ("kept", "too", "here", 1, "and", True)}


def test_packing_places_every_id_once(docs, rows, empty):
    from tokenizers import Tokenizer

    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    got = packing.pack_documents(docs, window=256).toPandas()
    want = Counter()
    for r in rows:
        ids = np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4")
        for at in range(0, len(ids), 256):
            want[r[0], at, zlib.crc32(ids[at:at + 256].tobytes()), len(ids)] += 1
    assert Counter((None if x.doc_id != x.doc_id else int(x.doc_id), x.start, x.ids_crc32, x.doc_tokens)
                   for x in got.itertuples()) == want
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert packing.pack_documents(empty).count() == 0


def test_words_are_encoded_as_by_the_tokenizer():
    from tokenizers import Tokenizer

    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    own, library = packing.WordTokenizer(definition), Tokenizer.from_str(definition)
    latin = "".join(map(chr, range(0xC0, 0x250)))
    texts = [prose(1, 500), "It's 3.14, WORLD... naïve Öl. İstanbul ŉ ǅ <|endoftext|> x\u00a0y a\x1cb", latin, " ".join(latin), ",", "a,. b.,",
             " ".join(latin[i:i + 3] + "." for i in range(0, len(latin), 3)), "the quick brown fox's jumps over-under lazy dogs"]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_plan_wastes_little():
    rng = random.Random(5)
    sizes = Counter(rng.randrange(1, 2048) for _ in range(60000))
    plan = packing.plan_windows(sizes)
    used = Counter()
    for combo, times in plan:
        assert sum(combo) <= 2048 and times > 0
        used.update({size: n * times for size, n in Counter(combo).items()})
    assert used == sizes
    least = max(sum(s * n for s, n in sizes.items()) / 2048, sum(n for s, n in sizes.items() if s > 1024))
    assert sum(t for _, t in plan) < 1.02 * least
