"""The conversation trie against one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from navpanel.llm import tries
from navpanel.llm.tries import SpillingQueue, id_list_digests, prefix_trie


def _expected(conversations):
    """Nodes of the trie: least member, depth, parent's least member, members, children, leaves, bytes saved."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node]))
    return rows


@pytest.mark.parametrize("in_memory, branches", [(200_000, 1000), (2, 3)])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, in_memory, branches):
    monkeypatch.setattr(SpillingQueue.__init__, "__defaults__", (in_memory,))
    monkeypatch.setattr(tries, "BRANCHES", branches)
    chance = random.Random(branches)
    said = lambda: (chance.choice(["user", "tool", ""]), chance.choice(["", "é", "yes", "no, not at all"]))  # made-up chat turns
    common = tuple(said() for _ in range(6))
    conversations = {i: common[: chance.randrange(7)] + tuple(said() for _ in range(chance.randrange(5))) for i in range(150)}
    conversations |= {1000 + i: common for i in range(100)} | {2000: (), 2001: tuple(said() for _ in range(300))}
    rows = [(i, None if turn == 0 else turn, role or None, text or None, 0) for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    trie = prefix_trie(turns, spark.createDataFrame([(2000,), (0,)] + [(i,) for i, t in conversations.items() if not t], "conv_id long"))
    found = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()
    assert len(found) == len({r["conv_id"] * 1000 + r["depth"] for r in found})
    assert {tuple(r) for r in found} == _expected(conversations)
    assert trie.ends.count() == len(conversations)


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(empty).nodes.count() == 0


def test_repeated_turns_follow_each_other(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    found = prefix_trie(turns).nodes.select("depth", "n_convs", "n_leaves").collect()
    assert {tuple(r) for r in found} == {(0, 1, 1), (1, 1, 1), (2, 1, 1)}


def test_spilling_queue_gives_items_in_order():
    chance, queue = random.Random(1), SpillingQueue(in_memory=10)
    items = [(chance.randrange(50), i) for i in range(500)]
    for item in items:
        queue.push(item)
    assert queue.first() == min(items)
    assert [queue.pop() for _ in items] == sorted(items)
    assert queue.first() is None


def test_digests_of_id_lists(spark, monkeypatch):
    monkeypatch.setattr(tries, "PIECE", 3)
    lists = {b"a": [5], b"b": list(range(100, 0, -1)), b"c": [-1, 10, 9]}
    rows = [(key, value) for key, values in lists.items() for value in values]
    found = id_list_digests(spark.createDataFrame(rows, "node binary, conv_id long"), "node", "conv_id").collect()
    assert {bytes(r["node"]): r["sha256"] for r in found} == {
        key: hashlib.sha256(",".join(map(str, sorted(values))).encode()).hexdigest() for key, values in lists.items()}
