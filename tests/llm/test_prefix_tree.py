"""The prefix tree of conversations compared with plain nested counting."""

import hashlib
from collections import defaultdict

import numpy as np

from citaflow.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string, depth long, key string"


def plain(conversations):
    """Rows of the tree from a mapping of id to turns."""
    members = defaultdict(list)
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:depth])].append(i)
    result = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        result.append((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=lambda r: r[:2])


def found(result):
    return sorted(map(tuple, result.collect()), key=lambda r: r[:2])


def test_tree_matches_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(tree, "SHARD", 16)
    generator = np.random.default_rng(2)
    texts, conversations = ["", "hola", "sí", "a:b", "no"], {}
    for i in range(150):
        conversations[7 * i - 30] = [("user" if k % 2 else "bot", texts[generator.integers(0, 2 + k % 4)])
                                     for k in range(generator.integers(0, 6))]
    for i in range(2000, 2080):
        conversations[i] = [("user", "hola"), ("bot", "same"), ("user", "for all")]
    conversations[5000] = [("user", "long")] * 90
    rows = [(i, None if k == 0 else k, role, text or None, 1, "clash")
            for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no id", 1, None))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert found(tree.prefix_tree(turns, ids)) == plain(conversations)


def test_odd_turns(spark):
    """Null roles and texts are empty; a repeated row is a turn of its own."""
    rows = [(1, 1, None, None, 1, None), (2, 1, "", "", 1, None), (3, 1, "a", "b", 1, None), (3, 1, "a", "b", 1, None)]
    assert found(tree.prefix_tree(spark.createDataFrame(rows, SCHEMA))) == plain(
        {1: [("", "")], 2: [("", "")], 3: [("a", "b")] * 2})
    assert tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
