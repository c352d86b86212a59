"""Mixes against their targets, and the steps against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from flowmill.llm import mixing
from tests.llm.conftest import SCHEMA, prose


def test_targets_stop_at_twice_the_size():
    aims = mixing.target_sizes([100, 100, 1000, 0], [5, 2, 1, 5])
    assert aims == [200, 200, 1400, 0] and sum(aims) == Fraction(3, 2) * 1200
    assert mixing.target_sizes([10, 10], [1, 1]) == [15, 15]
    assert mixing.target_sizes([], []) == [] and mixing.target_sizes([0], [5]) == [0]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 1000])
def test_permutations_hit_every_place_once(size):
    found = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 3))
    assert sorted(found) == list(range(size))
    assert size < 64 or (found != mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 4))).any()


def test_shards_take_all_places():
    counts = mixing.shard_counts(np.array([0, 5, 900, 100]), 7, 1)
    assert counts.sum(0).tolist() == [0, 5, 900, 100] and np.ptp(counts.sum(1)) <= 1
    assert mixing.shard_counts(np.zeros(0, int), 3, 1).shape == (3, 0)


@pytest.fixture(scope="module")
def sourced(spark, rows):
    more = [(2000 + i, prose(i, 30 + i % 90), "aa", ("hot", "b", "ü", None)[(i % 7) // 2], None, None, None) for i in range(600)]
    return spark.createDataFrame(rows + more, SCHEMA), rows + more


def test_words_taken_meet_the_targets(sourced):
    frame, rows = sourced
    got = mixing.words_taken(frame.repartition(3), block=16).collect()
    count = lambda t: len((t or "").encode().split())
    assert Counter((r.doc_id, r.source, r["size"]) for r in got) == Counter((r[0], r[3], count(r[1])) for r in rows)
    taken, sizes, aims = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        aims[r.source] = r.target, r.source_size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = mixing.target_sizes([sizes[s] for s in names], [(5, 2, 1)[i % 3] for i in range(len(names))])
    for name, want in zip(names, wanted):
        assert aims[name] == (float(want), sizes[name]) and abs(taken[name] - want) <= 16
    again = mixing.words_taken(frame.repartition(6), block=16).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_slots_are_filled_without_gaps(sourced):
    placed = mixing.placed_documents(sourced[0]).cache()
    plan = mixing.source_plan(placed, block=16)
    slots = defaultdict(list)
    for r in mixing.mix_pieces(placed, plan, block=16, shards=5).collect():
        slots[r.shard, r.slot].append((r.offset, r.length, r.number))
    for pieces in slots.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:i]) for i in range(len(pieces))] and len({p[2] for p in pieces}) == 1
    for shard in range(5):
        held = [slot for s, slot in slots if s == shard]
        assert sorted(held) == list(range(len(held)))
    assert len(slots) == sum(p["places"] for p in plan)


def test_an_empty_table_gives_an_empty_mix(empty):
    assert mixing.words_taken(empty).count() == 0
