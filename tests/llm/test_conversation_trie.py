"""The tree of shared beginnings against one built with a dictionary. All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from timeledger.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    """Rows of the tree for conversation id -> list of (role, text)."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return sorted(((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()), key=str)


def rows_of(conversations):
    return [(c, k if k else None, role or None, text or None, "x", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def found(spark, conversations, parts=4):
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(parts)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    result = trie.conversation_trie(turns, ids)
    assert result.columns == COLUMNS
    return sorted((tuple(r) for r in result.collect()), key=str)


@pytest.mark.parametrize("seed, at_once", [(1, 200_000), (2, 1), (3, 12), (4, 40)])
def test_equals_plain_tree(spark, monkeypatch, seed, at_once):
    # Small stretches, so that many nodes are counted in parts.
    monkeypatch.setattr(trie, "NODES_AT_ONCE", at_once)
    monkeypatch.setattr(trie, "ID_BITS", 2)
    random.seed(seed)
    some = [("user", "a"), ("user", "é🙂"), ("", ""), ("u", "ser"), ("us", "er")]
    conversations = {c: random.choices(some, [9, 3, 1, 1, 1], k=random.choice([0, 1, 2, 3, 6])) for c in range(400)}
    assert found(spark, conversations) == plain(conversations)


def test_few_long_and_no_conversations(spark):
    for conversations in ({5: []}, {5: [("r", "t")]}, {7: [], 3: []}, {1: [("r", "t")] * 20_000, 2: [("r", "t")] * 15_000 + [("s", "t")]}):
        expected = plain(conversations) if max(map(len, conversations.values())) < 9 else None
        rows = found(spark, conversations)
        if expected:
            assert rows == expected
        else:
            assert len(rows) == 20_002 and max(r[6] for r in rows) == 15_000 and max(r[5] for r in rows) == 2
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    assert trie.conversation_trie(spark.createDataFrame([(None, 1, "r", "t", "", 1)], SCHEMA)).collect() == []


def test_blocks_find_the_first_low_value():
    import numpy as np
    values = np.random.default_rng(5).integers(0, 50, 333)
    blocks, starts = trie.Minima(values), np.arange(300)
    limits = np.array([values[s:].min() + s % 3 for s in starts])
    assert [s + int(np.argmax(values[s:] <= t)) for s, t in zip(starts, limits)] == blocks.first_at_most(starts, limits).tolist()
    assert [values[s:s + 1 + s % 33].min() for s in starts] == blocks.between(starts, starts + 1 + starts % 33).tolist()
