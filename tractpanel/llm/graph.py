"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import prepare_workers

#: Edges that one task holds. The steps below move few edges many times, and each file costs more than its rows.
TASK_EDGES = 1_000_000


def _stars(edges: pa.Table) -> pa.Table:
    """Edges (``a``, ``b``) that join the same nodes, from each node to the smallest one connected to it."""
    nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).unique()
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = (pc.index_in(edges[name], nodes).to_numpy() for name in ("a", "b"))
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b]))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.table({"a": nodes.take(pa.array(leaves)), "b": nodes.take(pa.array(parent[leaves]))})


def _stars_of_batches(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The stars of all batches, of about ``most`` edges at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= most:
            yield from _stars(pa.Table.from_batches(held)).to_batches()
            held, size = [], 0
    if size:
        yield from _stars(pa.Table.from_batches(held)).to_batches()


def _with_least(edges: DataFrame, tasks: int) -> DataFrame:
    """Edges (``a``, ``b``) with the smallest ``b`` of each ``a`` as ``least``; a node may hold any share of the edges."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).coalesce(tasks).checkpoint()
    return edges.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node connected to it, for all nodes of the links (``a``, ``b``).

    Every task turns the edges it holds into stars, which is all there is to
    do once a single task can hold them. More edges go through two steps that
    hang neighbours onto smaller nodes, again and again until every component
    is a star. The number of rounds grows with the logarithm of the longest
    path. Links of a node with itself, and null ends, are ignored.
    """
    prepare_workers()
    most = TASK_EDGES
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    size = edges.count()
    while True:
        tasks = 1 + size // most
        edges = edges.coalesce(tasks).mapInArrow(lambda batches: _stars_of_batches(batches, most), edges.schema).checkpoint()
        if tasks == 1:
            break
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both, tasks).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct().coalesce(tasks).checkpoint()
        below = _with_least(large, tasks)
        small = below.select("a", F.col("least").alias("b")).union(below.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        new = small.distinct().coalesce(tasks).checkpoint()
        before, size = size, new.count()
        if size == before and new.exceptAll(edges).isEmpty():
            break
        edges = new
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
