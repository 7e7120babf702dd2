"""The conversation trie compared with one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tractpanel.llm import turn_trie

FIELDS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """Node (smallest id, depth) to its parent's id, members, children, leaves, saved characters and ends."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        turns = tuple(turns)
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = (leaves, own + sum(below[c][1] for c in children[node]))
    return {
        (min(ids), len(node)): (
            min(members[node[:-1]]) if node else None,
            len(ids),
            len(children[node]),
            *below[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def rows_of(df) -> dict[tuple[int, int], tuple]:
    found = {}
    for r in df.collect():
        assert (r["conv_id"], r["depth"]) not in found
        found[r["conv_id"], r["depth"]] = tuple(r[c] for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
    return found


@pytest.mark.parametrize("shard_turns", [1_000_000, 60])
def test_like_a_trie_built_turn_by_turn(spark, monkeypatch, shard_turns):
    """Made-up turns: half of the conversations are alike, one is long, some have no turns; in one shard and in many."""
    monkeypatch.setattr(turn_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(3)
    said = [("user", "hi"), ("user", "h"), ("", "ié"), ("assistant", "")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randint(0, 5))] for c in range(150)}
    conversations |= {c: [said[0], said[3], said[0]] for c in range(150, 300)} | {300: [said[0]] * 45, 301: [said[0]] * 44 + [said[1]]}
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "of nobody")], FIELDS).repartition(7).selectExpr("*", "1 AS key", "2 AS ids")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id bigint")
    assert rows_of(turn_trie.prefix_trie(turns, ids)) == plain_trie(conversations)


def test_turn_order_and_empty_tables(spark):
    rows = [(7, 2, "b", "y"), (7, None, "a", "x"), (8, 0, "a", "x")]
    got = rows_of(turn_trie.prefix_trie(spark.createDataFrame(rows, FIELDS)))
    assert got == plain_trie({7: [("a", "x"), ("b", "y")], 8: [("a", "x")]})
    assert turn_trie.prefix_trie(spark.createDataFrame([], FIELDS)).count() == 0


def test_sorted_order_of_long_rows():
    rng = random.Random(4)
    rows = sorted({tuple(rng.randint(0, 1) for _ in range(rng.randint(0, 40))) for _ in range(300)} | {(0,) * n for n in range(0, 60, 7)})
    mixed = rng.sample(rows, len(rows))
    lengths = np.array([len(r) for r in mixed])
    order = turn_trie.sorted_order(np.array([x for r in mixed for x in r]), np.cumsum(lengths) - lengths, lengths)
    assert [mixed[i] for i in order] == rows
