"""The trie of conversation beginnings against one built in a dictionary, on made-up chats with odd turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from feedkeeper.llm import prefix_trie

#: The extra columns carry names that the operator uses itself.
TURNS = "conv_id long, turn long, role string, text string, part string, shard string, steps string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, found in members.items():
        words = len(path[-1][1].encode().split()) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(found) - 1) * words
    ends = {path: ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(path)) for path, found in members.items()}
    return {(min(found), len(path), min(members[path[:-1]]) if path else None, len(found), children.get(path, 0), leaves[path],
             saved[path], hashlib.sha256(ends[path].encode()).hexdigest()) for path, found in members.items()}


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: shared beginnings, many copies of one, one that is long, and null roles and texts."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a b c", "d", "e f", "", None, "ü ü"]))
    found = {k: [turn() for _ in range(rng.randint(1, 6))] for k in range(300)}
    copied = [("user", "hello there"), ("assistant", "hi")]
    found |= {1000 + k: copied for k in range(200)}
    found[5000] = [turn() for _ in range(400)]
    found[5001] = found[5000][:-1]
    return found


@pytest.mark.parametrize("shard_size", [1_000_000, 40, 7])
def test_nodes(spark, monkeypatch, chats, shard_size):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard_size)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 9)
    rows = [(c, k or None, role, text, "x", "x", "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "x", "x")], TURNS).repartition(4)
    got = [tuple(r) for r in prefix_trie.prefix_nodes(prefix_trie.folded(turns)).collect()]
    want = plain_trie({c: [(role or "", text or "") for role, text in turns] for c, turns in chats.items()})
    assert len(got) == len(want) and set(got) == want


def test_conversations_without_turns_are_members_of_the_root(spark):
    steps = "conv_id long, steps array<struct<key: string, words: int>>"
    rows = [(4, []), (3, []), (9, [("0" * 32, 5)])]
    got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, steps)).orderBy("depth").collect()
    assert [(r.conv_id, r.n_convs, r.n_leaves) for r in got] == [(3, 3, 1), (9, 1, 1)]
    assert got[0].ends_sha256 == hashlib.sha256(b"3,4").hexdigest()


def test_equal_turn_numbers_and_repeated_rows_have_a_fixed_order(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "system", "c"), (1, None, "system", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    first, again = (prefix_trie.folded(t).first().steps for t in (turns, turns.orderBy("text")))
    assert first == again and len(first) == 4 and first[0] == first[1]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], TURNS).write.parquet(f"{tmp_path}/conversations.parquet")
    assert prefix_trie.conversation_trie(spark, str(tmp_path)).count() == 0
