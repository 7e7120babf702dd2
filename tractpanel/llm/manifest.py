"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs under it.

The rows of each group (such as a source) form a tree of their own, and the
roots of these trees form the top tree. Nodes are joined in runs of three.

Proofs are made for many rows at once. Rows that lie close together share
most of what their proofs need, so each block of rows first lists the smallest
set of nodes that it can't derive, gets them in one join, derives the nodes in
between from its own rows, and writes out the single proofs. Blocks and the
steps between them are bounded, however many rows one group holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import prepare_workers
from tractpanel.operators.ordering import running_total

RUN = 3
#: Levels that one task adds above a block of nodes, and the number of nodes in such a block.
LEVELS = 7
BLOCK = RUN**LEVELS

NODES = "tree string, level int, place bigint, size bigint, hash string"
PATH = "array<struct<before: string, after: string>>"
PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of values written as ``-`` if null, else as byte length, colon and text, so that no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def joined(hashes: Iterable[str]) -> str:
    """The node above some nodes: the digest of their digests as text."""
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def above(size: int) -> int:
    """The number of nodes one level above ``size`` nodes."""
    return -(-size // RUN)


def missing(places: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, give all of these leaves' proofs."""
    known, level = set(places), 0
    while size > 1:
        runs = {p // RUN for p in known}
        for run in sorted(runs):
            yield from ((level, p) for p in range(run * RUN, min(run * RUN + RUN, size)) if p not in known)
        known, size, level = runs, above(size), level + 1


def proofs(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> dict[int, list[tuple[str, str]]]:
    """Per leaf and level the text before and after its node in their run, from the leaves and what :func:`missing` asks for."""
    paths: dict[int, list[tuple[str, str]]] = {p: [] for p in leaves}
    nodes, level = leaves, 0
    while size > 1:
        upper, sides = {}, {}
        for run in {p // RUN for p in nodes}:
            places = range(run * RUN, min(run * RUN + RUN, size))
            hashes = [nodes.get(p) or fetched[level, p] for p in places]
            upper[run] = joined(hashes)
            sides.update((p, ("".join(hashes[:i]), "".join(hashes[i + 1 :]))) for i, p in enumerate(places))
        reach = RUN**level
        for leaf, path in paths.items():
            path.append(sides[leaf // reach])
        nodes, size, level = upper, above(size), level + 1
    return paths


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``order``, ``hash``, ...) with their ``place`` in the tree, from 0, and its ``size``; equal ones in any order."""
    one = leaves.withColumn("one", F.lit(1)).checkpoint()
    numbered = running_total(one, ["tree"], "order", "one", "place").withColumn("place", F.col("place") - 1).drop("one", "order")
    sizes = one.groupBy("tree").agg(F.count("*").alias("size"))
    return numbered.join(sizes, "tree").withColumn("block", F.expr(f"place div {BLOCK}")).checkpoint()


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of all trees, the leaves at level 0; each round adds ``LEVELS`` levels to every tree that has so many."""

    def hash_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, level, place, size = (rows[c][0].as_py() for c in ("tree", "level", "place", "size"))
        hashes, out = rows["hash"].to_pylist(), []
        for _ in range(LEVELS):
            if size == 1:
                break
            hashes = [joined(hashes[i : i + RUN]) for i in range(0, len(hashes), RUN)]
            level, place, size = level + 1, place // RUN, above(size)
            out += [(tree, level, place + i, size, h) for i, h in enumerate(hashes)]
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()))]
        return pa.table(columns, ["tree", "level", "place", "size", "hash"])

    nodes = top = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "hash")
    reached = 0
    while not (top := top.where((F.col("level") == reached) & (F.col("size") > 1))).isEmpty():
        top = top.groupBy("tree", F.expr(f"place div {BLOCK}")).applyInArrow(hash_up, NODES).checkpoint()
        nodes, reached = nodes.union(top), reached + LEVELS
    return nodes


def with_paths(leaves: DataFrame, nodes: DataFrame, onward: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` and ``path``, each leaf's proof up to its tree's root and on.

    ``leaves`` may be any part of the trees' leaves. ``onward`` has the
    ``subroot`` and the rest of the path (``onward``) of every ``tree``.
    """

    def wanted(key: tuple, rows: pa.Table) -> pa.Table:
        found = list(missing(rows["place"].to_pylist(), rows["size"][0].as_py()))
        levels, places = (pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int32(), pa.int64())))
        return pa.table([*(pa.array([k] * len(found), k.type) for k in key), levels, places], ["tree", "block", "level", "place"])

    block = ["tree", "block"]
    asked = leaves.select(*block, "place", "size").groupBy(*block).applyInArrow(wanted, "tree string, block bigint, level int, place bigint")
    fetched = asked.join(nodes.select("tree", "level", "place", "hash"), ["tree", "level", "place"])
    fetched = fetched.groupBy(*block).agg(F.collect_list(F.struct("level", "place", "hash")).alias("fetched"))
    shared = leaves.select(*block).distinct().join(onward, "tree").join(fetched, block, "left")
    shared = shared.withColumnsRenamed({c: f"shared_{c}" for c in block})
    columns = leaves.columns

    def write_out(own: pa.Table, given: pa.Table) -> pa.Table:
        shared = given.slice(0, 1).to_pylist()[0]
        places, size = own["place"].to_pylist(), own["size"][0].as_py()
        known = {(f["level"], f["place"]): f["hash"] for f in shared["fetched"] or []}
        rest = [(s["before"], s["after"]) for s in shared["onward"]]
        paths = proofs(dict(zip(places, own["hash"].to_pylist())), known, size)
        steps = [step for p in places for step in (*paths[p], *rest)]
        length = len(steps) // len(places)
        sides = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
        path = pa.ListArray.from_arrays(pa.array([i * length for i in range(len(places) + 1)], pa.int32()), sides)
        subroot = pa.array([shared["subroot"]] * len(places), pa.string())
        return pa.table([*(own[c] for c in columns), subroot, path], [*columns, "subroot", "path"])

    schema = f"{leaves.schema.toDDL()}, subroot string, path {PATH}"
    return leaves.groupBy(*block).cogroup(shared.groupBy(*[f"shared_{c}" for c in block])).applyInArrow(write_out, schema)


def prove(rows: DataFrame, digest: str, group: str = "source", order: str = "doc_id", out: str = "proof") -> DataFrame:
    """``rows`` with ``out``: the ``subroot`` of the row's group, the ``root`` of all, and the ``path`` between row and root.

    ``digest`` names the column with each row's digest (:func:`row_digest`).
    Groups come in the byte order of their names, a null one first, and rows
    by ``order`` and digest, nulls first; rows may be repeated. ``out``
    replaces a column of that name. Every column travels with its row, so
    leave out long texts. No rows give no rows.
    """
    prepare_workers()
    name = F.col(group).cast("string")
    tree = F.coalesce(F.concat(F.lit("1"), name), F.lit("0"))
    leaves = placed(rows.select(tree.alias("tree"), F.struct(order, digest).alias("order"), F.col(digest).alias("hash"), F.struct("*").alias("row")))
    nodes = tree_nodes(leaves)
    roots = nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("order"), "hash", F.col("tree").alias("of"))
    top = placed(roots)
    top_nodes = tree_nodes(top)
    root = top_nodes.where("size = 1").select("hash").first()
    none = F.lit(None).cast("string")
    end = top.sparkSession.range(1).select(F.lit("").alias("tree"), none.alias("subroot"), F.array().cast(PATH).alias("onward"))
    onward = with_paths(top, top_nodes, end).select(F.col("of").alias("tree"), F.col("hash").alias("subroot"), F.col("path").alias("onward")).checkpoint()
    proof = F.struct("subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "path").alias(out)
    return with_paths(leaves, nodes, onward).select(*[F.col(f"row.{c}") for c in rows.columns if c != out], proof)


def proof_digest(path: Column) -> Column:
    """One digest of all that a proof holds, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path; another one than stored if the row has changed."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
