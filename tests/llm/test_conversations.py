"""The trie of conversation beginnings against one built in memory from invented turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from stayrank.llm.conversations import COLUMNS, conversation_trie, skeleton

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows: list[tuple], ids: set[int] = frozenset()) -> set[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *ids}}
    members, children = defaultdict(set), defaultdict(list)
    for conv_id, path in whole.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, found = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        size = len(path[-1][1].encode()) if path else 0
        saved[path] = size * (len(members[path]) - 1) + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(whole[c]) == len(path))
        found.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                   len(below), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def invented(rng: random.Random, conversations: int) -> list[tuple]:
    """Turns made up for the test: few different words, so that many conversations begin alike."""
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.choice([1, 1, 2, 3, 5])):
            rows.append((conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["hé", "a", "bb " * 9]), "clash"))
    # A third of all are copies of one conversation, one is very long, and one text is.
    rows += [(10_000 + c, turn, "user", "same", "clash") for c in range(conversations // 3) for turn in range(3)]
    rows += [(20_000, turn, "user", "same", None) for turn in range(1500)] + [(20_001, 0, "user", "long " * 100_000, None)]
    return rows


def test_equals_a_trie_built_in_memory(spark):
    rows = invented(random.Random(11), 400)
    rng = random.Random(2)
    rng.shuffle(rows)
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == COLUMNS
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows)


def test_null_repeated_and_missing_turns(spark):
    rows = [(5, None, None, None, None), (5, 1, "user", None, None), (5, 1, "user", "", None), (None, 0, "user", "x", None),
            (7, 0, "", "", None), (-3, 2, "user", "x", None), (-3, 2, "user", "x", None)]
    ids = spark.createDataFrame([(9,), (5,), (9,), (None,)], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert {tuple(r) for r in got.collect()} == plain_trie(rows, {9})


@pytest.mark.parametrize("ids", [[], [(4,), (12,)]])
def test_without_turns(spark, ids):
    got = conversation_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame(ids, "conv_id long"))
    assert got.columns == COLUMNS
    assert {tuple(r) for r in got.collect()} == (plain_trie([], {4, 12}) if ids else set())


def test_skeleton_holds_what_crosses_a_border():
    a, b, c = (bytes([n]) * 22 for n in (1, 2, 3))
    trie = skeleton([(0, a, a + b), (2, a + b, a + b + c), (3, a + c, b)])
    assert {key: (border.first, border.last) for key, border in trie.items()} == {
        (-1, b""): (0, 3), (0, a): (0, 3), (1, b): (0, 2)}
