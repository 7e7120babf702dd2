"""Manifests compared with trees built in plain Python; proofs of changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tractpanel.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_and_proofs(leaves: list[str]) -> tuple[str, list[str]]:
    """The root over some leaves, and per leaf the text of its siblings from bottom to top."""
    nodes, members, proofs = list(leaves), [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for p in run:
                for leaf in members[p]:
                    proofs[leaf] += "".join(nodes[q] for q in run if q != p)
        members = [[m for p in run for m in members[p]] for run in runs]
        nodes = [sha("".join(nodes[p] for p in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [7, 1])
def test_like_a_tree_built_in_plain_python(spark, monkeypatch, levels):
    """Groups of many sizes, a null one, repeated rows and null ids; with whole trees in one block and with small blocks."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {None: 5, "": 1, "a": 1, "b": 2, "c": 10, "z": 100, "é": 28}
    rows = [(i if i else None, s, f"text {i}") for s, n in sizes.items() for i in range(n)] + [(3, "b", "twice"), (3, "b", "twice")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(5)
    df = df.select("*", manifest.row_digest("doc_id", "text").alias("leaf"), F.lit("own").alias("tree"), F.lit(1).alias("place"))
    got = manifest.prove(df, "leaf").select("*", manifest.proof_digest(F.col("proof.path")).alias("digest"), manifest.folded(F.col("leaf"), F.col("proof.path")).alias("up"))

    groups = []
    for source in sizes:
        own = sorted(((i, t) for i, s, t in rows if s == source), key=lambda r: (r[0] is not None, r[0] or 0))
        groups.append([sha((f"{len(str(i))}:{i}" if i is not None else "-") + f"{len(t)}:{t}") for i, t in own])
    roots, below = zip(*map(tree_and_proofs, groups))
    root, upper = tree_and_proofs(list(roots))
    want = sorted((leaf, r, sha(p + u)) for leaves, r, ps, u in zip(groups, roots, below, upper) for leaf, p in zip(leaves, ps))
    found = got.collect()
    assert sorted((r["leaf"], r["proof"]["subroot"], r["digest"]) for r in found) == want
    assert {(r["up"], r["proof"]["root"]) for r in found} == {(root, root)} and found[0]["tree"] == "own"


def test_a_changed_row_does_not_fit(spark):
    df = spark.range(50).selectExpr("id AS doc_id", "'s' AS source", "sha2(string(id), 256) AS leaf")
    seen = F.when(F.col("doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    proven = manifest.prove(df, "leaf")
    assert [r[0] for r in proven.where(manifest.folded(seen, F.col("proof.path")) != F.col("proof.root")).select("doc_id").collect()] == [7]


def test_one_row_and_none(spark):
    one = spark.sql("SELECT 1 AS doc_id, 's' AS source, 'aa' AS leaf")
    (row,) = manifest.prove(one, "leaf").collect()
    assert row["proof"].asDict(True) == {"subroot": "aa", "root": "aa", "path": []}
    assert manifest.prove(one.where("doc_id = 2"), "leaf").count() == 0


def test_only_missing_nodes_are_asked_for():
    assert list(manifest.missing(range(27), 27)) == []
    assert list(manifest.missing([0, 1], 9)) == [(0, 2), (1, 1), (1, 2)]
    assert list(manifest.missing([9], 10)) == [(2, 0)]
