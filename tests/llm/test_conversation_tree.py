"""The tree of shared beginnings against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from cuadra.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id bigint, turn int, role string, text string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Rows of the tree, from the set of all beginnings."""
    starts = {tuple(turns[:n]) for turns in conversations.values() for n in range(len(turns) + 1)}
    members = {s: sorted(c for c, turns in conversations.items() if tuple(turns[:len(s)]) == s) for s in starts}
    rows = []
    for start in starts:
        subtree = [s for s in starts if s[:len(start)] == start]
        ends = [str(c) for c in members[start] if len(conversations[c]) == len(start)]
        rows.append((members[start][0], len(start), members[start[:-1]][0] if start else None, len(members[start]),
                     sum(len(s) == len(start) + 1 for s in subtree),
                     sum(not any(t[:-1] == s for t in subtree if t) for s in subtree),
                     sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in subtree if s),
                     hashlib.sha256(",".join(ends).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("list_arcs", [10 ** 6, 60])
def test_tree_equals_all_beginnings(spark, list_arcs):
    draw = random.Random(11)
    conversations = {c: [(draw.choice("ua"), draw.choice(["", "sí", "no"])) for _ in range(draw.randint(1, 5))]
                     for c in range(60)}
    conversations[70] = [("u", "sí")] * 40
    conversations[71] = conversations[70][:30]
    rows = [(c, n, role or None, text or None, "own") for c, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "u", "belongs to none", None))
    conversations[99] = []
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(99,), (0,)], "conv_id int"), list_arcs)
    assert sorted(map(tuple, got.collect()), key=str) == expected(conversations)


def test_single_and_no_conversation(spark):
    turns = spark.createDataFrame([(5, None, "u", "x" * 2_000_000, None), (5, 1, None, None, None)], SCHEMA)
    got = prefix_tree(turns).orderBy("depth").collect()
    assert [(r.conv_id, r.parent_conv_id, r.n_children, r.n_leaves, r.saved_bytes) for r in got] == [
        (5, None, 1, 1, 0), (5, 5, 1, 1, 0), (5, 5, 0, 1, 0)]
    assert prefix_tree(turns.limit(0)).count() == 0
