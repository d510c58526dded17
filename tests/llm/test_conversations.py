"""The prefix trie against a brute-force one, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwise.llm import conversations
from shelfwise.llm.conversations import SpillingQueue, conversation_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth int"


def _trie(turns: list[tuple], without_turns: list[int]) -> dict[tuple[int, int], tuple]:
    ordered = defaultdict(list, {c: [] for c in without_turns})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            ordered[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(ordered):
        way = tuple(x[2:] for x in sorted(ordered[conv_id]))
        for k in range(len(way) + 1):
            members[way[:k]].append(conv_id)
        ends[way].append(str(conv_id))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for way in sorted(members, key=len, reverse=True):
        leaves[way] = leaves[way] or 1
        saved[way] += (len(members[way]) - 1) * len(way[-1][1]) if way else 0
        if way:
            children[way[:-1]] += 1
            leaves[way[:-1]] += leaves[way]
            saved[way[:-1]] += saved[way]
    return {
        (own[0], len(way)): (
            members[way[:-1]][0] if way else None, len(own), children[way], leaves[way], saved[way],
            hashlib.sha256(",".join(ends[way]).encode()).hexdigest(),
        )
        for way, own in members.items()
    }


@pytest.mark.parametrize("small_node", [1, 6, 1000])
def test_trie(spark, monkeypatch, small_node):
    monkeypatch.setattr(conversations, "SMALL_NODE", small_node)
    rng = random.Random(small_node)
    turns = []
    for conv_id in range(5, 400):
        # Every third conversation is a copy of the same one.
        length = 4 if conv_id % 3 == 0 else rng.randint(1, 7)
        for turn in range(length):
            text = f"turn {turn}" if conv_id % 3 == 0 else rng.choice(["yes", "no é", None, ""])
            turns.append((conv_id, turn or None, ["user", "assistant", None][turn % 3], text, "x", 1))
    turns.append((None, 1, "user", "no conversation", None, None))
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    without = spark.createDataFrame([(3,), (401,)], "conv_id int")
    found = conversation_trie(table, without).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == _trie(turns, [3, 401])


def test_repeated_turn_numbers_and_no_turns(spark):
    turns = [(1, 1, "user", "a", None, 0), (1, 1, "user", "a", None, 0), (2, 1, "user", "a", None, 0)]
    table = spark.createDataFrame(turns, SCHEMA)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in conversation_trie(table).collect()} == _trie(turns, [])
    assert conversation_trie(table.where("conv_id > 2")).collect() == []


def test_queue_keeps_its_order_beyond_memory():
    rng = random.Random(4)
    queue, held = SpillingQueue(limit=50), []
    for step in range(20_000):
        if held and rng.random() < 0.4:
            first = min(held)
            held.remove(first)
            assert queue.pop_if((first[0] + 1,)) is None
            assert queue.pop_if(first[:1]) == first
        elif len(held) < 2_000:
            item = (rng.randint(0, 10_000), step)
            held.append(item)
            queue.push(item)
    while held:
        first = min(held)
        held.remove(first)
        assert queue.pop_if(()) == first
    assert queue.pop_if(()) is None
