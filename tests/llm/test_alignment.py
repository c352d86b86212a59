"""Alignment of two tokenizers against plain loops over their own encodings."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from flowmill.llm import alignment
from flowmill.llm.packing import byte_letters
from tests.llm.conftest import SCHEMA, prose

TEXTS = [" ", "  ", " lead", "trail ", "two  blanks", "a\n b", "a \n  b\t\tc", "line\nline\n\n  indent", "▁mark", "a▁b", "<s> </s> <unk> <0x0A>",
         "<|endoftext|> stays", "日本語 ｱｲｳ ① ﬁne ½", "a　b　 c", "\x00\n\n. \x1c x \x85 y", "x" * 700, "ab" * 300, "👍🏽 👍 done", "1234567 89",
         "don't we'll I'M", "\r\n\r\n", "a  ", "ガギグ — “quotes” …", "ñ" * 50 + " ü"]


def plain_groups(text, merges, pieces, letters):
    a = merges.encode(" " + text, add_special_tokens=False)
    sides = [[(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)], []]
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        sides[1].append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return [], 0, 0
    ends = []
    for side in sides:
        at = 0
        ends.append([at := at + len(t) for _, t in side])
    both = sorted(set(ends[0]) & set(ends[1]))
    groups = [tuple([i for (i, _), e in zip(side, end) if low < e <= high] for side, end in zip(sides, ends))
              for low, high in zip([0, *both], both)]
    return groups, len(sides[0]), len(sides[1])


@pytest.mark.parametrize("share", [2e-6, 0.001, 2.0])
def test_alignment_equals_plain_loops(spark, rows, share):
    folder = os.environ["TOKENIZER_DIR"]
    merges = Tokenizer.from_file(os.path.join(folder, alignment.FIRST_FILE))
    merges.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.SECOND_FILE))
    table = [(r[0], r[1]) for r in rows] + [(5000 + i, t) for i, t in enumerate([*TEXTS, *TEXTS[3:6], prose(3, 2000)])]
    found = [(i, *plain_groups(t or "", merges, pieces, byte_letters())) for i, t in table]
    linked = [Counter((a, b) for first, second in groups for a in first for b in second) for _, groups, _, _ in found]
    count = Counter(pair for links in linked for pair in links)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    show = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    want = Counter((i, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if count[p] == best[p[0]]),
                    sum(n * count[p] for p, n in links.items()), hashlib.sha256(show(groups).encode()).hexdigest() if groups else "")
                   for (i, groups, n_a, n_b), links in zip(found, linked))
    frame = spark.createDataFrame([(i, t, None, None, 1, None, None) for i, t in table], SCHEMA).repartition(3)
    got = Counter(map(tuple, alignment.align_tokenizers(frame, held_share=share).collect()))
    assert got == want


def test_an_empty_table_has_no_alignment(empty):
    assert alignment.align_tokenizers(empty).count() == 0
