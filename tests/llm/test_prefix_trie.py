"""Tries of small made-up conversations against a plain version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from metalore.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children(node),
                     sum(children(n) == 0 for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=repr)


def table(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Made up for the tests: few different turns, so that many conversations begin alike; one long chain."""
    draw = random.Random(4)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["hé", "so", ""]))
    talks = {i: [turn() for _ in range(draw.randint(1, 5))] for i in range(-3, 40)}
    chain = [turn() for _ in range(60)]
    return talks | {100: chain, 101: chain[:50], 102: chain[:50], 103: [*chain[:30], ("user", "other")]}


@pytest.mark.parametrize("tree_nodes", [5, 40, 50_000], ids=["split by joins", "both", "split in tasks"])
def test_matches_plain_version(spark, conversations, tree_nodes):
    got = prefix_trie.roll_up_conversations(table(spark, conversations), tree_nodes=tree_nodes)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(conversations)


def test_long_conversations_are_hashed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_BLOCK", 4)
    turns = [("user", f"turn {i % 3}") for i in range(30)]
    conversations = {1: turns, 2: turns[:17], 3: [*turns[:9], ("user", "else"), *turns[10:]], 9: turns}
    got = prefix_trie.roll_up_conversations(table(spark, conversations))
    assert sorted(map(tuple, got.collect()), key=repr) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 5, "user", "a"), (3, 1, "user", "a"), (3, 1, "user", "a"), (None, 0, "user", "a")]
    ids = spark.createDataFrame([(1,), (7,), (None,)], "conv_id long")
    got = prefix_trie.roll_up_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "2 as first"), ids)
    alike = [("", ""), ("user", "a")]
    assert sorted(map(tuple, got.collect()), key=repr) == plain({1: alike, 2: alike, 3: [("user", "a")] * 2, 7: []})
    assert prefix_trie.roll_up_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_totals_of_random_trees():
    draw = random.Random(8)
    for n in (1, 2, 30, 300):
        parents = [draw.randint(max(-1, i - 4), i - 1) for i in range(n)]
        own = [draw.randint(0, 9) for _ in range(n)]
        expected, weights = list(own), [1] * n
        for i in reversed(range(n)):
            if parents[i] >= 0:
                expected[parents[i]] += expected[i]
                weights[parents[i]] += weights[i]
        assert prefix_trie.tree_totals(parents, weights, [own, own]) == [expected, expected]
