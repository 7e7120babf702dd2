"""Corpus jobs over whole table folders, each against a plain version that looks at every row."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest

from tractpanel.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def digest(values) -> str:
    return hashlib.sha256(",".join(values).encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def read(spark, folder: str, table: str, *columns: str) -> list[tuple]:
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def collected(result, *columns: str) -> Counter:
    return Counter(tuple(r) for r in result.select(*columns).collect())


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_benchmark_contamination(spark, folder):
    windows: dict[tuple, set] = {}
    for item, text in read(spark, folder, "benchmark", "item_id", "text"):
        own = words(text)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at : at + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    expected = Counter()
    for doc, text in read(spark, folder, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                found = windows.get(tuple(own[at : at + size]))
                if found:
                    hit.update(range(at, at + size))
                    items |= found - {None}
        expected[doc, len(own), len(hit), len(items), digest(sorted(map(str, items))), bool(hit)] += 1
    result = jobs.benchmark_contamination(spark, folder)
    assert collected(result, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_document_secrets(spark, folder):
    expected, fixed = Counter(), {}
    for doc, text in read(spark, folder, "documents", "doc_id", "text"):
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(SECRETS.items()):
            found = [m for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in found]
        names = [name for _, _, name in sorted(spans)]
        counts = [sum(n.startswith(kind) for n in names) for kind in SECRETS]
        expected[doc, *counts, digest(names)] += 1
        fixed.setdefault(doc, []).append(set(names))
    result = jobs.document_secrets(spark, folder)
    assert collected(result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected
    for doc, spans in collected(result, "doc_id", "spans"):
        assert any(names <= set(spans.split(",")) for names in fixed[doc])


def test_documents_without_repeats(spark, folder, size=200):
    docs = [(doc, (text or "").encode()) for doc, text in read(spark, folder, "documents", "doc_id", "text")]
    seen = Counter(hashlib.md5(d[i : i + size]).digest() for _, d in docs for i in range(len(d) - size + 1))
    expected = Counter()
    for doc, data in docs:
        removed = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - size + 1):
            if seen[hashlib.md5(data[i : i + size]).digest()] > 1:
                removed[i : i + size] = True
        kept = np.frombuffer(data, np.uint8)[~removed[:-1]].tobytes()
        runs = np.count_nonzero(removed[:-1] & ~removed[1:])
        expected[doc, len(data), int(removed.sum()), int(runs), hashlib.sha256(kept).hexdigest()] += 1
    result = jobs.documents_without_repeats(spark, folder)
    assert collected(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_near_duplicate_documents(spark, small_dir):
    counts = {}
    for doc, text in read(spark, small_dir, "documents", "doc_id", "text"):
        own = words(text)
        size = min(5, len(own))
        counts[doc] = Counter(tuple(own[i : i + size]) for i in range(len(own) - size + 1)) if own else Counter()
    classes = {doc: doc for doc in counts}
    for a, b in itertools.combinations(sorted(counts), 2):
        either = (counts[a] | counts[b]).total()
        if either and (counts[a] & counts[b]).total() >= 0.8 * either and classes[a] != classes[b]:
            old, new = sorted((classes[a], classes[b]), reverse=True)
            classes = {doc: new if c == old else c for doc, c in classes.items()}
    assert len(set(classes.values())) < len(classes)
    assert collected(jobs.near_duplicate_documents(spark, small_dir), "doc_id", "class_id") == Counter(classes.items())


def test_mixed_documents(spark, mid_dir):
    given = {doc: rest for doc, *rest in read(spark, mid_dir, "documents", "doc_id", "source", "text")}
    mixed = jobs.mixed_documents(spark, mid_dir).select("doc_id", "source", "text", "copy").collect()
    copies: dict[int, list[int]] = {}
    for row in mixed:
        assert given[row["doc_id"]] == [row["source"], row["text"]]
        copies.setdefault(row["doc_id"], []).append(row["copy"])
    assert all(sorted(numbers) == list(range(1, len(numbers) + 1)) for numbers in copies.values())
    before, after = (Counter(source) for source in ([s for s, _ in given.values()], [r["source"] for r in mixed]))
    weights = {source: rows**0.5 for source, rows in before.items()}
    for source, weight in weights.items():
        target = len(given) * weight / sum(weights.values())
        assert abs(after[source] - target) < 5 * target**0.5, source


def test_nearest_vectors(spark, small_dir):
    rows = [(i, v) for i, v in read(spark, small_dir, "embeddings", "vec_id", "embedding") if v and np.isfinite(np.array(v, float)).all()]
    ids = np.array([i for i, _ in rows])
    whole = np.floor(64 * np.array([v for _, v in rows], float)).astype(np.int64)
    expected = Counter()
    for at in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:20]
        expected.update((int(ids[at]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1))
    assert collected(jobs.nearest_vectors(spark, small_dir), "query_id", "rank", "vec_id", "score") == expected
