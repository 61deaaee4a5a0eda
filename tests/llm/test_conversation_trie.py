"""The trie of conversations against dictionaries of all prefixes, over chat turns that are made up for the test."""

import hashlib
import random

import pytest

from hygrolake.llm import conversation_trie

SCHEMA = "conv_id long, place long, role string, text string, key string, depth int"


def plain_nodes(conversations):
    members, lowest = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    parents = {node[:-1] for node in members if node}
    lowest = {node: min(ids) for node, ids in members.items()}
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        yield (
            lowest[node],
            len(node),
            lowest[node[:-1]] if node else None,
            len(ids),
            sum(len(other) == len(node) + 1 for other in below),
            sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )


@pytest.mark.parametrize("cells", [conversation_trie.SLICE_CELLS, 20])
def test_every_prefix_is_a_node(spark, cells):
    """With many shards, and slices of one or a few conversations, so that most nodes lie at an edge."""
    made = random.Random(9)
    turns = [(made.choice(["user", "bot", ""]), made.choice(["", "hi", "é🙂", "longer text"])) for _ in range(5)]
    conversations = {i: made.choices(turns[: made.randint(1, 5)], k=made.randint(0, 5)) for i in range(-20, 150)}
    conversations |= {900: turns * 12, 901: turns * 12, 902: turns * 11, 903: []}
    rows = [(i, None, None, None, "clash", 0) for i in conversations]
    rows += [(i, 3 * p, role or None, text or None, "clash", 0) for i, own in conversations.items() for p, (role, text) in enumerate(own)]
    rows.append((None, 1, "user", "no conversation", None, None))
    found = conversation_trie.conversation_nodes(spark.createDataFrame(rows, SCHEMA).repartition(6), slice_cells=cells).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_nodes(conversations), key=str)


def test_no_conversations(spark):
    assert conversation_trie.conversation_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
