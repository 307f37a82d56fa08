"""The tree of openings against one built turn by turn in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from aerolake.llm import prefix_trie as trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return {
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    }


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented turns: shared openings, a very common conversation, a long one, and some without turns."""
    rng, found = random.Random(9), {}
    for conv in range(400):
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no  way", "a b\tc"])) for _ in range(rng.randrange(6))]
        found[conv * 7 % 401] = turns if rng.random() < 0.6 else [("user", "hi there"), ("assistant", "yes")]
    found[1000] = [("user", f"turn {i}") for i in range(300)]
    found[1001] = found[1000][:250] + [("user", "other")]
    return found


@pytest.mark.parametrize("shard_turns", [150, 1000, 100_000])
def test_matches_a_dictionary(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "IDS_PER_PART", 3)
    conversations = made_up_conversations()
    rows = [(conv, i or None, role or None, text or None, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.prefix_trie(turns, ids).collect()
    expected = brute_force(conversations)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_empty_and_single(spark):
    turns = spark.createDataFrame([(5, 0, "user", "a b")], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(turns.limit(0)).count() == 0
    assert {tuple(r)[:7] for r in trie.prefix_trie(turns).collect()} == {(5, 0, None, 1, 1, 1, 0), (5, 1, 5, 1, 0, 1, 0)}


def test_closing_parentheses_are_found():
    rng = np.random.default_rng(3)
    for size in (1, 2, 40, 3000):
        signs, depth = [], 0
        for _ in range(size):
            step = 1 if depth <= 1 or rng.random() < 0.5 + 0.3 * np.sin(len(signs) / 300) else -1
            signs.append(step)
            depth += step
        signs += [-1] * depth
        stack, closes = [], {}
        for at, sign in enumerate(signs):
            if sign == 1:
                stack.append(at)
            else:
                closes[stack.pop()] = at
        opens = np.flatnonzero(np.array(signs) == 1)
        assert trie.find_close(np.cumsum(signs), opens).tolist() == [closes[o] for o in opens.tolist()]
