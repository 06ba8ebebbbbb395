"""The prefix tree against a tree built in memory. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from pyroframe.llm import prefix_tree as tree

ROWS = "conv_id bigint, turn bigint, role string, text string, path string, words int, shard string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    children, leaves, saved = Counter(path[:-1] for path in nodes if path), Counter(), Counter()
    for path, convs in nodes.items():
        words = len(re.findall(tree.WORD, path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * words
    return sorted(((convs[0], len(path), nodes[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path],
                    hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(path)).encode()).hexdigest())
                   for path, convs in nodes.items()), key=str)


def drawn(seed: int, number: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations of few different turns; a third of them are equal."""
    draw = random.Random(seed)
    same = [("user", "how are you"), ("assistant", "well, thank you"), ("user", "")]
    return {draw.randrange(10**9) * 2 - 10**9: same if draw.random() < 0.34 else [(draw.choice(["user", ""]), draw.choice(["a b", "a  b c", "ab", ""])) for _ in range(draw.randrange(6))]
            for _ in range(number)}


@pytest.mark.parametrize("sampled, ids", [(20, 50_000), (1, 3)])
def test_nodes_equal_a_tree_in_memory(spark, monkeypatch, sampled, ids):
    monkeypatch.setattr(tree, "SAMPLED", sampled)
    monkeypatch.setattr(tree, "PIECE_IDS", ids)
    conversations = drawn(1, 400)
    rows = [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in conversations.items()]
    found = tree.prefix_tree(spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_walk_of_one_shard_with_any_separators():
    conversations = drawn(2, 120)
    digest = {turn: hashlib.md5(repr(turn).encode()).digest() for turns in conversations.values() for turn in turns}
    rows = sorted((b"".join(digest[t] for t in turns), c, [1] * len(turns)) for c, turns in conversations.items())
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    for points in ([], [rows[60][:2]], [r[:2] for r in rows[::7]]):
        skeleton = tree.Skeleton(points)
        found = Counter(row[0] for row in tree.walk([(c, path, words) for path, c, words in rows], skeleton))
        assert found["node"] + len(skeleton.parents) == len(nodes) and found["count"] <= len(skeleton.parents)


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 1, "user", "x"), (2, None, None, None)]
    found = tree.in_turn_order(spark.createDataFrame([(*r, "p", 1, "s") for r in rows], ROWS))
    assert {r[0]: [tuple(t) for t in r[1]] for r in found.collect()} == {1: [("", "a"), ("user", ""), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("", "")]}


def test_no_conversations_give_no_nodes(spark):
    assert tree.prefix_tree(tree.in_turn_order(spark.createDataFrame([], ROWS))).count() == 0


def test_long_conversation(spark):
    conversations = {k: [("user", f"turn {i}") for i in range(3000 + k)] for k in range(3)}
    rows = [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in conversations.items()]
    found = tree.prefix_tree(spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>")).collect()
    assert len(found) == 3003 and {(r["depth"], r["n_convs"]) for r in found if r["depth"] > 2999} == {(3000, 3), (3001, 2), (3002, 1)}
