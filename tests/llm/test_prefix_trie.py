"""Shared beginnings of conversations against plain counting; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from flowlens.llm import prefix_trie
from flowlens.llm.prefix_trie import Path, ZFastTrie, prefix_nodes


def plainly(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(set)
    for conversation, turns in conversations.items():
        ends[tuple(turns)].add(conversation)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conversation)
    children, leaves, spare = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            spare[node[:depth]] += (len(convs) - 1) * words
    return sorted(
        (len(node), min(convs), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], spare[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, convs in members.items()
    )


def found(nodes) -> list[tuple]:
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes.collect())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    says = [("user", "hi there"), ("assistant", "hello"), ("user", ""), ("user", "what is  this?\n"), ("", "x")]
    out = {i: [rng.choice(says[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([1, 2, 3, 5, 9, 40]))] for i in range(300)}
    out |= {1000 + i: list(out[7]) for i in range(60)}
    out[2000] = [says[i % 2] for i in range(500)]
    out[2001] = out[2000][:300] + [("user", "other")] * 5
    return out


@pytest.mark.parametrize("size, gathered, chunk", [(1024, 1 << 20, 1 << 20), (7, 50, 20)])
def test_nodes_equal_plain_counting(spark, conversations, monkeypatch, size, gathered, chunk):
    for name, value in (("SLICE", size), ("TRIE_TURNS", gathered), ("CHUNK", chunk)):
        monkeypatch.setattr(prefix_trie, name, value)
    rows = [(c, turn or None, role or None, text or None, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(7)
    assert found(prefix_nodes(turns)) == plainly(conversations)
    ids = spark.createDataFrame([(5,), (9000,), (9001,)], "conv_id long")
    assert found(prefix_nodes(turns, ids)) == plainly(conversations | {9000: [], 9001: []})


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert prefix_nodes(nothing).collect() == []
    alone = spark.createDataFrame([(3,)], "conv_id int")
    assert found(prefix_nodes(nothing, alone)) == plainly({3: []})


def test_fat_search_finds_the_longest_shared_beginning():
    rng, trie, known = random.Random(4), ZFastTrie(), []
    for number in range(500):
        letters = "".join(rng.choice("ab" if rng.random() < 0.9 else "abc") for _ in range(rng.choice([1, 3, 8, 30])))
        path = Path(b"".join(hashlib.md5(letters[: i + 1].encode()).digest() for i in range(len(letters))), 0, 0)
        shared = max((next((i for i, (a, b) in enumerate(zip(letters, k)) if a != b), min(len(letters), len(k))) for k in known), default=0)
        assert trie.exit(path)[0] == shared
        trie.insert(path, number)
        known.append(letters)
    assert sum(c.here for c in trie.chains() if not c.up) == 500
