"""Prefix trie against a brute-force version. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from flowsift.llm import prefix_trie


def expected(rows):
    nodes, turns_of = defaultdict(list), []
    for conv_id, turns in rows:
        if conv_id is not None:
            turns = tuple((role or "", text or "") for role, text in turns or [])
            turns_of.append((conv_id, turns))
            for depth in range(len(turns) + 1):
                nodes[turns[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(nodes, key=len, reverse=True):
        own = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
    out = []
    for node, convs in nodes.items():
        ends = ",".join(str(c) for c, t in sorted(turns_of) if t == node)
        out.append((min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def chats(seed, n, longest=7):
    rng = random.Random(seed)
    opening = [("system", "Be brief."), ("user", "Hello")]
    rows = [(i, (opening if rng.random() < 0.6 else []) + [("user" if t % 2 else "assistant", rng.choice(["yes", "no", "é 🙂"])) for t in range(rng.randint(0, longest))]) for i in range(n)]
    rows += [(n + i, opening * 3 + [("user", "same")]) for i in range(n // 3)]  # a third are copies
    rows += [(2 * n + i, [("user", "step")] * i) for i in range(20)]  # each extends the one before
    return rows + [(-5, None), (3 * n, []), (3 * n + 1, [(None, "a"), ("a", None)]), (3 * n + 2, [("", "a"), ("a", "")]), (3 * n + 3, [("ab", "c")]), (3 * n + 4, [("a", "bc")]), (None, opening), (5, [("user", "again")])]


@pytest.mark.parametrize("limit", [4, 60, 10_000])
def test_nodes_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(prefix_trie, "CONTAINER_TURNS", limit)
    rows = chats(limit, 60)
    got = prefix_trie.prefix_nodes(spark.createDataFrame([(i, turns, "own", 1) for i, turns in rows], "conv_id long, turns array<struct<role string, text string>>, sequence string, depth int"))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_no_conversations(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>")).count() == 0
