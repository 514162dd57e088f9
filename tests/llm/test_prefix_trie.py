"""Subtree sums and the trie of conversations against plain recursion. Conversations are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from relweave.llm import prefix_trie


def test_sums_over_chains_stars_and_random_trees(spark):
    rng = random.Random(11)
    parents = {0: None} | {i: i - 1 for i in range(1, 60)} | {i: 7 for i in range(60, 90)}
    parents |= {i: rng.randrange(i) for i in range(90, 200)} | {200: None, 300: None, 301: 300}
    values = {n: (rng.randint(0, 9), 1) for n in parents}
    expected = defaultdict(lambda: [0, 0])
    for node in parents:
        above = node
        while above is not None:
            expected[above] = [a + b for a, b in zip(expected[above], values[node], strict=True)]
            above = parents[above]
    tree = spark.createDataFrame([(n, p, *values[n]) for n, p in parents.items()], "node long, parent long, size long, nodes long")
    got = prefix_trie.subtree_sums(tree, ["size", "nodes"]).collect()
    assert len(got) == len(parents) and {r.node: [r.size, r.nodes] for r in got} == expected
    assert prefix_trie.subtree_sums(tree.limit(0), ["size"]).count() == 0


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for prefix, convs in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                  sum(len(p) == len(prefix) + 1 for p in under), sum(not any(len(q) > len(p) and q[:len(p)] == p for q in under) for p in under),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def test_trie_of_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_A_LIST", 8)
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", "", "u"]), rng.choice(["", "é", "ser", "long text"])) for _ in range(rng.randint(0, 5))]
                     for c in range(60)}
    conversations |= {c: [("user", "hi"), ("assistant", "ho")] * 3 for c in range(100, 160)} | {-5: []}
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x")], "conv_id long, turn long, role string, text string").withColumn("node", F.lit(1))
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None, 3]], "conv_id long")
    got = prefix_trie.prefix_trie(turns, everyone, [F.col("turn")]).collect()
    assert {tuple(r) for r in got} == plain_trie(conversations) and len(got) == len(plain_trie(conversations))
    assert prefix_trie.prefix_trie(turns.limit(0), everyone.limit(0), [F.col("turn")]).count() == 0
    only_root = prefix_trie.prefix_trie(turns.limit(0), everyone, [F.col("turn")]).collect()
    assert len(only_root) == 1 and only_root[0].n_convs == len(conversations)


def test_repeated_turns_and_ties(spark):
    turns = spark.createDataFrame([(1, None, "b", "x"), (1, None, "a", "x"), (1, 0, "a", "x"), (2, 1, "a", "x"), (2, 1, "a", "x"), (2, 2, "b", "x")],
                                  "conv_id long, turn long, role string, text string")
    got = prefix_trie.prefix_trie(turns, turns, [F.col("turn").asc_nulls_first()]).collect()
    assert {tuple(r) for r in got} == plain_trie({1: [("a", "x"), ("b", "x"), ("a", "x")], 2: [("a", "x"), ("a", "x"), ("b", "x")]})
