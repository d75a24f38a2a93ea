"""The prefix trie against a brute-force one. All turns are made up for the tests."""

import collections
import hashlib
import random

from tidings.llm.conversation_trie import build_trie, gather_turns

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, n_convs string"


def brute_force(conversations):
    members, children, nodes = collections.defaultdict(list), collections.defaultdict(list), {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [nodes[child] for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        nodes[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                       sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(nodes.values(), key=str)


def test_every_node_equals_brute_force(spark):
    rng = random.Random(1)
    said = [("user", "hi"), ("user", ""), ("", "user"), ("bot", "é"), ("bot", "well, well")]
    conversations = {i * 777: tuple(rng.choices(said, weights=[9, 1, 1, 2, 1], k=rng.randrange(6))) for i in range(300)}
    conversations |= {5: (said[0],) * 400, 6: (said[0],) * 399 + (said[3],)}
    table = spark.createDataFrame([(c, list(t), "x") for c, t in conversations.items()] + [(None, [said[0]], "x")], SCHEMA)
    found = build_trie(table)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(conversations)


def test_no_conversations_give_no_node(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order_with_nulls_first(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, "0"), (1, 1, "a", None), (2, 1, "a", "x"), (2, 1, "a", "x")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {
        1: [("", "0"), ("a", ""), ("b", "2")], 2: [("a", "x"), ("a", "x")]}
