"""The prefix trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

from ledgerlark.llm.prefix_trie import end_digests, prefix_trie, trie_report

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Nodes from {conv_id: [(role, text), ...]} by definition."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(o[:-1] == other for o in members if o)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    rows = [(i, n, *turn) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def found(trie):
    return sorted(map(tuple, trie_report(trie).select(COLUMNS).collect()), key=str)


def test_trie_equals_turn_by_turn(spark):
    # made up for the test: few words, so that many conversations begin alike
    pick = random.Random(4)
    conversations = {i * 7 % 301: [(pick.choice("ab"), pick.choice(["", "ü", "words"])) for _ in range(pick.randrange(1, 6))] for i in range(150)}
    conversations |= {1000 + i: [("a", "same"), ("b", "copy")] for i in range(80)}  # a large group of copies
    conversations[2000] = [("a", "long")] * 300
    turnless = {3000: [], 3001: []}
    ids = spark.createDataFrame([(i,) for i in [*conversations, *turnless, 3000]], "conv_id long")
    expected = sorted(brute_force(conversations | turnless), key=str)
    assert found(prefix_trie(table(spark, conversations).selectExpr("*", "1 as depth", "2 as node"), ids)) == expected
    assert found(prefix_trie(table(spark, conversations))) == sorted(brute_force(conversations), key=str)


def test_nulls_and_repeated_rows(spark):
    # made-up turns
    rows = [(1, None, "a", "first"), (1, 0, None, None), (2, 5, "a", "first"), (2, 6, "", ""), (2, 6, "", ""), (None, 1, "a", "first")]
    nodes = {(r.depth, r.n_convs, r.conv_id) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()}
    assert nodes == {(0, 3, 1), (1, 3, 1), (2, 2, 1), (3, 1, 2)}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie_report(prefix_trie(empty)).count() == 0
    alone = prefix_trie(empty, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert found(alone) == sorted(brute_force({3: [], 4: []}), key=str)


def test_digests_over_many_batches(spark):
    ends = spark.range(30_000).selectExpr("named_struct('a', id % 2, 'b', 0L) as node", "id as conv_id")
    digests = {r.node.a: r.ends_sha256 for r in end_digests(ends).collect()}
    assert digests == {a: hashlib.sha256(",".join(map(str, range(a, 30_000, 2))).encode()).hexdigest() for a in (0, 1)}
