"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into segments. The sums and the residual norms of its
segments bound any inner product from above, which is the same as a lower
bound on the distance. Bounds are tried from one segment to many, and only
the vectors that survive them all are multiplied out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractpanel.llm.columns import prepare_workers

#: Segments per vector, coarse to fine.
RESOLUTIONS = (1, 4, 16)
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``: each component x as floor(scale * x), held as a double.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    wide = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return wide.where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & finite).select(
        "vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v")
    )


def blocks_of(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """The vectors gathered into blocks of about ``rows`` vectors of one length; also the number of blocks per length."""
    n = max(1, math.ceil(vectors.count() / rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    gathered = vectors.groupBy(F.size("v").alias("size"), block.alias(f"{name}_block")).agg(
        F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("v")).alias(f"{name}_values")
    )
    return gathered, n


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row and segment, the sum over the root of the length, then the norm of what the mean leaves."""
    parts = [p for p in np.array_split(x, min(segments, x.shape[1]), axis=1)]
    sums = [p.sum(1) / np.sqrt(p.shape[1]) for p in parts]
    rest = [np.sqrt(np.maximum(0, (p * p).sum(1) - s * s)) for p, s in zip(parts, sums, strict=True)]
    return np.stack(sums + rest, axis=1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def search_block(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its ``k`` best vectors in the block, itself left out."""
    if max(np.abs(q).max(), 1) * max(np.abs(v).max(), 1) * v.shape[1] >= 2**53:  # beyond exact doubles
        exact = [[int(x) for x in row] for row in v]
        for name, row in zip(query_ids, q, strict=True):
            own = [int(x) for x in row]
            scores = [(-sum(a * b for a, b in zip(own, other, strict=True)), i) for other, i in zip(exact, ids, strict=True) if i != name]
            top = sorted(scores)[:k]
            yield name, np.array([i for _, i in top], np.int64), np.array([max(-(2**63), min(2**63 - 1, -s)) for s, _ in top], np.int64)
        return
    of_q, of_v = ([statistics(x, n) for n in RESOLUTIONS] for x in (q, v))
    for at, name in enumerate(query_ids):
        bound = of_v[0] @ of_q[0][at]
        others = ids != name
        first = np.argpartition(bound, -min(4 * k, len(bound)))[-min(4 * k, len(bound)) :]
        seen = np.sort((v[first] @ q[at])[others[first]])
        least = seen[-k] if len(seen) >= k else -np.inf
        left = np.flatnonzero(others & (bound >= least - 1e-6 * (1 + abs(least)) if np.isfinite(least) else others))
        for fine_v, fine_q in zip(of_v[1:], of_q[1:], strict=True):
            if np.isfinite(least):
                left = left[fine_v[left] @ fine_q[at] >= least - 1e-6 * (1 + abs(least))]
        scores = v[left] @ q[at]
        top = best(scores, ids[left], k)
        yield name, ids[left][top], scores[top].astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 8_192, query_rows: int = 1_024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs come from :func:`whole_vectors`. Queries are compared with
    vectors of the same length, except the one with their own id; ties go
    to the smaller id. A query with fewer than ``k`` others returns them all.
    Ids should be unique: repeated ones are ranked row by row.

    Every block of queries meets every block of vectors in one task, which
    returns at most ``k`` rows per query. Scores are exact; they stop at the
    ends of the long range.
    """
    rows, _ = blocks_of(vectors, block_rows, "v")
    asked, n = blocks_of(queries, query_rows, "q")
    pairs = rows.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(asked, ["size", "q_block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, v, query_ids, q = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("v_ids", "v_values", "q_ids", "q_values")
                )
                found = list(search_block(query_ids, q.reshape(len(query_ids), -1), ids, v.reshape(len(ids), -1), k))
                names = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
                columns = [names, *(np.concatenate([f[j] for f in found]) for j in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    prepare_workers()
    found = pairs.select("v_ids", "v_values", "q_ids", "q_values").mapInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
