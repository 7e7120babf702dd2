"""A prefix trie over conversations: what many of them share from the first turn on.

Turns become numbers, and each distinct conversation a row of numbers. Rows
are dealt to shards by range, so that conversations with a common beginning
lie together. A shard sorts its rows as a padded matrix. Walking through the
columns, a row that differs from the one above it, in this column or an
earlier one, starts a node, and all of a column's nodes are summed up at once.

Only the nodes on the paths of a shard's first and last row can go on in
other shards. These few are put together in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import prepare_workers

#: Turns that one shard sorts in memory, and columns of the matrix that it sorts at a time.
SHARD_TURNS = 1_000_000
WIDTH = 16
NOTHING = hashlib.sha256(b"").hexdigest()

NUMBERS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "chars")
NODE_FIELDS = {**dict.fromkeys(NUMBERS, pa.int64()), "ends_sha256": pa.string(), "key": pa.binary(), "parent_key": pa.binary()}
NODES = ", ".join([*(f"{n} bigint" for n in NUMBERS), "ends_sha256 string", "key binary", "parent_key binary"])


def sorted_order(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The lexicographic order of distinct rows of numbers; a row comes before those that it begins.

    The matrix is sorted ``WIDTH`` columns at a time, and only rows that are
    still equal go on, so one very long row doesn't widen it for all.
    """
    rank, tied, begin = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(tied) > 1:
        places = begin + np.arange(WIDTH)
        inside = places < lengths[tied][:, None]
        matrix = np.where(inside, turns[np.where(inside, starts[tied][:, None] + places, 0)], -1) if len(turns) else np.full(inside.shape, -1)
        order = np.lexsort((*matrix.T[::-1], rank[tied]))
        tied, matrix = tied[order], matrix[order]
        old = rank[tied]
        new_tie = np.r_[True, old[1:] != old[:-1]]
        new_row = new_tie | np.r_[True, (matrix[1:] != matrix[:-1]).any(axis=1)]
        place = np.arange(len(tied))
        within = place - np.maximum.accumulate(np.where(new_tie, place, 0))
        first = np.maximum.accumulate(np.where(new_row, place, 0))
        rank[tied] = old + within[first]
        alone = new_row & np.r_[new_row[1:], True]
        tied, begin = tied[~alone], begin + WIDTH
    return np.argsort(rank, kind="stable")


def path_keys(turns: np.ndarray) -> list[bytes]:
    """A digest for each beginning of one conversation's turns (two numbers each), from none to all."""
    state, keys = hashlib.blake2b(digest_size=16), [b""]
    for turn in turns:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return keys


def shard_nodes(ids: np.ndarray, chars: np.ndarray, lengths: np.ndarray, n: np.ndarray, first: np.ndarray, ends: np.ndarray) -> pa.Table:
    """The trie nodes of distinct conversations that lie next to each other.

    ``ids`` (two numbers a turn) and ``chars`` hold all turns one after the
    other. Nodes that may go on in other shards have a ``key``, and lack what
    other such nodes add to them.
    """
    _, turns = np.unique(ids.view([("a", np.int64), ("b", np.int64)]).ravel(), return_inverse=True) if len(ids) else (None, np.empty(0, np.int64))
    starts = np.cumsum(lengths) - lengths
    order = sorted_order(turns, starts, lengths)
    starts, lengths, n, first, ends = (x[order] for x in (starts, lengths, n, first, ends))
    last = len(order) - 1
    keys = [path_keys(ids[starts[r] : starts[r] + lengths[r]]) for r in (0, last)]

    # Column by column: ``node`` is each row's node so far, so a change in an earlier column counts too.
    alive, node, levels = np.arange(len(order)), np.zeros(len(order), np.int64), []
    turn = np.zeros(len(order), np.int64)
    depth = 0
    while len(alive):
        changed = np.r_[True, (turn[1:] != turn[:-1]) | (node[1:] != node[:-1])]
        at = np.flatnonzero(changed)
        key = np.full(len(at), None, object)
        if alive[0] == 0:
            key[0] = keys[0][depth]
        if alive[-1] == last:
            key[-1] = keys[1][depth]
        row = alive[at]
        levels.append(
            {
                "conv_id": np.minimum.reduceat(first[alive], at),
                "n_convs": np.add.reduceat(n[alive], at),
                "parent": node[at],
                "chars": chars[starts[row] + depth - 1] if depth else np.zeros(1, np.int64),
                "ends_sha256": np.where(lengths[row] == depth, ends[row], None),
                "key": key,
                **{c: np.zeros(len(at), np.int64) for c in ("n_children", "n_leaves", "saved_tokens")},
            }
        )
        node = np.cumsum(changed) - 1
        longer = lengths[alive] > depth
        alive, node = alive[longer], node[longer]
        turn = turns[starts[alive] + depth] if len(alive) else alive
        depth += 1

    out = []
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        whole = np.equal(level["key"], None)
        level["n_leaves"][whole & (level["n_children"] == 0)] = 1
        level["saved_tokens"][whole] += ((level["n_convs"] - 1) * level["chars"])[whole]
        parent = level.pop("parent")
        upper = levels[depth - 1] if depth else None
        if upper:
            for column, amount in (("n_children", 1), ("n_leaves", level["n_leaves"][whole]), ("saved_tokens", level["saved_tokens"][whole])):
                np.add.at(upper[column], parent[whole], amount)
            level["parent_key"] = upper["key"][parent]
            level["parent_conv_id"] = np.where(np.equal(level["parent_key"], None), upper["conv_id"][parent], None)
        level["depth"] = np.full(len(parent), depth)
        out.append(pa.table({c: pa.array(level.get(c, [None] * len(parent)), t) for c, t in NODE_FIELDS.items()}))
    return pa.concat_tables(out)


def joined_nodes(parts: pa.Table) -> pa.Table:
    """Nodes that lie in several shards put together from their parts, with what they add to each other."""
    nodes: dict[bytes, dict] = {}
    for part in parts.to_pylist():
        node = nodes.setdefault(part["key"], part)
        if node is not part:
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            node["ends_sha256"] = node["ends_sha256"] or part["ends_sha256"]
            for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[column] += part[column]
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if node["depth"]:
            parent = nodes[node["parent_key"]]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    for node in nodes.values():
        node["parent_conv_id"] = nodes[node["parent_key"]]["conv_id"] if node["depth"] else None
    return pa.Table.from_pylist(list(nodes.values()), pa.schema(list(NODE_FIELDS.items())))


def ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ``conv_id`` of each run of equal ``k1`` and ``k2``, read as a stream of sorted rows."""
    key, state = None, None
    for batch in batches:
        k1, k2, ids = (batch[c].to_numpy() for c in ("k1", "k2", "conv_id"))
        cuts = np.flatnonzero((k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])) + 1
        done = []
        for begin, end in zip([0, *cuts], [*cuts, len(ids)]):
            if begin == end:
                continue
            text = ",".join(map(str, ids[begin:end].tolist())).encode()
            if (k1[begin], k2[begin]) == key:
                state.update(b"," + text)
                continue
            if key:
                done.append((*key, state.hexdigest()))
            key, state = (k1[begin], k2[begin]), hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["k1", "k2", "ends"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*map(int, key), state.hexdigest())], ["k1", "k2", "ends"])


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns once: ``ids``, ``chars``, the number of conversations, the smallest id and ``ends``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    numbers = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"))
    each = turns.select("conv_id", F.struct("turn", numbers.alias("id"), F.length(text).cast("bigint").alias("chars")).alias("t")).where("conv_id is not null")
    rows = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        rows = conversations.select("conv_id").where("conv_id is not null").distinct().join(rows, "conv_id", "left")
    ids = F.coalesce("t.id", F.array().cast("array<struct<a: bigint, b: bigint>>"))
    rows = rows.select("conv_id", ids.alias("ids"), F.coalesce("t.chars", F.array().cast("array<bigint>")).alias("chars"))
    rows = rows.withColumns({"k1": F.xxhash64("ids"), "k2": F.xxhash64(F.lit(1), "ids")}).checkpoint()
    ends = rows.select("k1", "k2", "conv_id").repartition("k1", "k2").sortWithinPartitions("k1", "k2", "conv_id")
    ends = ends.mapInArrow(ends_digests, "k1 bigint, k2 bigint, ends string")
    counted = rows.groupBy("k1", "k2", "ids", "chars").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    return counted.join(ends, ["k1", "k2"]).drop("k1", "k2")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by number, null first, and repeated
    numbers by a hash of what they hold. A null role or text is empty, and a
    row with a null ``conv_id`` is left out. ``conversations`` may name all
    ids, so that those without turns count too. No conversations give no rows.

    A node is named by its smallest member's ``conv_id`` and its depth.
    ``n_convs`` conversations begin with it, ``n_leaves`` counts the nodes
    without children below it, and ``saved_tokens`` the characters of its
    subtree that a shared prefix saves. ``ends_sha256`` covers the
    conversations that end there.
    """
    prepare_workers()
    rows = distinct_conversations(turns, conversations).checkpoint()
    total = rows.agg(F.coalesce(F.sum(F.size("ids") + 1), F.lit(0))).first()[0]

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids, chars = (table[c].combine_chunks() for c in ("ids", "chars"))
        pairs = np.stack([ids.flatten().field(i).to_numpy() for i in (0, 1)], axis=1) if len(ids.flatten()) else np.empty((0, 2), np.int64)
        lengths = np.diff(ids.offsets.to_numpy()).astype(np.int64)
        n, first, ends = (table[c].to_numpy() for c in ("n", "first", "ends"))
        yield from shard_nodes(np.ascontiguousarray(pairs), chars.flatten().to_numpy(), lengths, n, first, ends).to_batches()

    nodes = rows.repartitionByRange(1 + total // SHARD_TURNS, "ids").mapInArrow(sort_shard, NODES).checkpoint()
    shared = nodes.where("key is not null").groupBy().applyInArrow(joined_nodes, NODES).checkpoint()
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    inner = nodes.where("key is null").join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    columns = [c for c in NODE_FIELDS if c not in ("chars", "key", "parent_key", "ends_sha256")]
    both = inner.select(*columns, "ends_sha256").union(shared.select(*columns, "ends_sha256"))
    return both.select(*columns, F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
