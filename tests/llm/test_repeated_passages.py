"""Removal of repeated byte windows against a brute-force version, on texts made up here."""

from __future__ import annotations

import random

import pytest

from tractpanel.llm import repeated_passages


def brute(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - size + 1):
            seen[d[i : i + size]] = seen.get(d[i : i + size], 0) + 1
    out = []
    for d in data:
        covered = [False] * len(d)
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                covered[i : i + size] = [True] * size
        spans = sum(c and not b for b, c in zip([False, *covered], covered))
        out.append((len(d), sum(covered), spans, bytes(b for b, c in zip(d, covered, strict=True) if not c)))
    return out


def texts(seed):
    rng = random.Random(seed)

    def fresh(n):
        return "".join(rng.choice("abcdéf ") for _ in range(n))

    shared = [fresh(rng.randrange(10, 90)) for _ in range(6)]
    out = [None, "", "x", "ab" * 40, "ab" * 30 + "c" + "ab" * 20]
    for _ in range(40):
        out.append("".join(rng.choice(shared) if rng.random() < 0.6 else fresh(rng.randrange(1, 40)) for _ in range(rng.randrange(1, 7))))
    for _ in range(10):
        copy = list(rng.choice(out[5:]))
        if len(copy) > 3:
            copy[rng.randrange(len(copy))] = "Z"
        out.append("".join(copy))
    return out + out[6:9]


@pytest.mark.parametrize(("seed", "size", "stretch"), [(1, 20, 1 << 18), (2, 20, 64), (3, 7, 1 << 18)])
def test_removal_matches_brute_force(spark, monkeypatch, seed, size, stretch):
    rows = texts(seed)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(5)
    monkeypatch.setattr(repeated_passages, "STRETCH", stretch)
    got = repeated_passages.remove_repeated(docs, size=size).orderBy("doc_id").collect()
    assert [(r[1], r[2], r[3], bytes(r[4])) for r in got] == brute(rows, size)


def test_copies_are_found_when_a_later_scan_has_other_batches(spark):
    rows = ["the same passage in every text " + str(i) * 9 for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1000")
        removed = repeated_passages.remove_repeated(docs, size=20)
        spark.conf.set(setting, "1")
        got = removed.orderBy("doc_id").collect()
    finally:
        spark.conf.set(setting, before)
    assert [(r[1], r[2], r[3], bytes(r[4])) for r in got] == brute(rows, 20)


def test_stretches_cover_every_window_once(monkeypatch):
    monkeypatch.setattr(repeated_passages, "STRETCH", 50)
    data = " ".join(map(str, range(300))).encode()
    windows = [w for run in repeated_passages.runs_of(data, 20) for a, b in zip(run[2], run[3], strict=True) for w in range(a, b)]
    assert windows == list(range(len(data) - 19))


def test_empty_table(spark):
    assert repeated_passages.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
