"""Operators over whole tables, against brute-force versions on small rows made up here."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tractpanel.llm import graph, jobs, mixing, near_duplicates, topk_search, url_filter


# Near duplicates


def alike(a, b, weighted=False):
    return near_duplicates.similarity(*(near_duplicates.shingle_set(t, weighted) for t in (a, b)))


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 1 << 63, 300, dtype=np.uint64)
    a, b = rng.uniform(0.2, 3, 200), rng.uniform(0.2, 3, 200)
    x, y = near_duplicates.dart_signature(items[:200], a, 2000), near_duplicates.dart_signature(items[100:], b, 2000)
    common = np.minimum(a[100:], b[:100]).sum()
    assert abs((x == y).mean() - common / (a.sum() + b.sum() - common)) < 0.05


def test_classes_match_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = prose(rng, rng.choice([4, 30, 120]))
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [texts[0].upper() + "!", None, "", "?!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class_id", F.lit("x"))
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    want = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if alike(texts[i], texts[j]) >= 0.8:
            low, high = sorted((want[i], want[j]))
            want = [low if w == high else w for w in want]
    assert got == dict(enumerate(want))


def test_no_link_of_a_chain_is_lost(spark):
    """Texts that slide over one long text: only near neighbours are alike, and together they are one class."""
    words = prose(random.Random(5), 700)
    texts = [" ".join(words[8 * i : 8 * i + 160]) for i in range(40)]
    ids = random.Random(6).sample(range(100), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    assert alike(texts[0], texts[1]) > 0.8 > alike(texts[0], texts[3])
    assert {r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()} == {min(ids)}


def test_similarity_is_jaccard_of_shingles():
    x, y = "a b c d e f".split(), "b c d e f g".split()
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (x, y)]
    want = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert alike(" ".join(x), " ".join(y)) == want
    assert alike(None, "") == 0
    assert alike("a b", "a b") == 1


def test_weighted_similarity_counts_occurrences():
    once, twice = "a b c d e", "a b c d e a b c d e"  # one shingle, and six of which the first comes twice
    assert alike(once, twice) == 1 / 5
    assert alike(once, twice, weighted=True) == 1 / 6


def test_links_that_no_pivot_shows_are_found(spark, monkeypatch):
    """Made-up texts in pairs with one word changed; pivots that are like nobody leave them all to the last comparison."""
    texts = [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t.replace("x79", "y")) for i, t in enumerate(texts)]
    monkeypatch.setattr(near_duplicates, "pivot_pairs", lambda shared, pivots: shared.select("node", F.array("node").alias("pivots")).limit(0))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i % 100 for i, _ in rows}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    got = dict(tuple(r) for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert got == want


def test_components_of_more_edges_than_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 20)
    names = [f"n{i:03}" for i in range(60)]
    links = [*zip(names, names[1:]), ("é", "z"), ("z", None)]
    got = dict(tuple(r) for r in graph.components(spark.createDataFrame(links, "a string, b string")).collect())
    assert got == {n: "n000" for n in names} | {"z": "z", "é": "z"}


def test_components_of_few_edges_take_few_jobs(spark):
    """However long a path is, edges that fit one task need no rounds of shuffles."""
    links = spark.createDataFrame([(i * 7919 % 1000, (i + 1) * 7919 % 1000) for i in range(999)], "a long, b long")
    spark.sparkContext.setJobGroup("components", "components of one long path")
    try:
        found = graph.components(links)
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("components"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r["component"] for r in found.collect()} == {0} and found.count() == 1000
    assert 0 < jobs_run <= 8


# Urls


def test_hosts_and_paths(spark):
    urls = {
        "HTTP://A.Example.NET:80/En/x?q=1#t": ("a.example.net:80", "/En/x"),
        "https://b.org": ("b.org", ""),
        "https://b.org?x=/y": ("b.org", ""),
        "x\ny://É.org/a://b#c": ("É.org", "/a://b"),
        "no scheme/path": ("", ""),
        None: ("", ""),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = df.select("url", url_filter.host_of("url").alias("h"), url_filter.path_of("url").alias("p")).collect()
    assert {r["url"]: (r["h"], r["p"]) for r in got} == urls


def test_rules_go_before_reputation(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "bad.org/ok/": "allow"}
    outcomes = [("bad.org", True)] * 40 + [("good.org", False)] * 400 + [("one.org", True), (None, True), ("good.org", None)]
    urls = ["http://x.example.net/en/1", "http://x.example.net/de/1", "http://net/a", "http://planet/a", "http://bad.org/ok/1",
            "http://bad.org/1", "http://good.org/", "http://one.org/", "http://new.org/", None]
    reputation = url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean"))
    pages = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, blocked int")
    rows = url_filter.judge_urls(pages, rules, reputation).orderBy("page_id").collect()
    assert [r["verdict"] for r in rows] == ["allow", "block", "block", "allow", "allow", "block", "allow", "allow", "allow", "allow"]
    assert [r["rule"] for r in rows][:6] == ["example.net/en/", "net/", "net/", None, "bad.org/ok/", None]


def test_reputation_shrinks_hosts_towards_their_domain(spark):
    outcomes = [(f"h{i}.bad.org", True) for i in range(60)] + [(f"h{i}.fine.org", False) for i in range(60)]
    outcomes += [("new.bad.org", False), ("new.fine.org", True)]
    got = {r["host"]: r["mean"] for r in url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert got["new.bad.org"] > 0.5 > got["new.fine.org"]
    assert url_filter.host_reputation(spark.createDataFrame([], "host string, bad boolean")).count() == 0


def test_pages_are_judged_by_what_their_hosts_hold(spark, scratch):
    # All pages and documents are made up for this test.
    fine, bad = "<p>The harbour opens at nine.</p>", "<p>WIN now!!! $$$ casino here</p>"
    rows = [(f"http://fine{i % 9}.org/{i}", fine) for i in range(300)]
    rows += [(f"http://lucky.org/{i}", bad if i % 10 else fine) for i in range(40)]
    rows += [(f"http://mixed.org/{i}", fine if i % 10 else bad) for i in range(40)]
    rows += [("http://my-casino.org/1", fine), ("http://once.org/1", bad), ("http://empty.org/", None), (None, bad)]
    tables = {
        "pages": ([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string"),
        "documents": ([(i, "Win casino $$$ now!!!" if i % 4 == 0 else "Ships leave the harbour at nine") for i in range(80)], "doc_id long, text string"),
        "labels": ([(i, int(i % 4 > 0)) for i in range(80)], "doc_id long, quality int"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{scratch}/{name}.parquet")
    judged = jobs.judged_pages(spark, scratch)
    assert judged.count() == len(rows)
    assert {r[0] for r in judged.where("verdict = 'block'").select("host").collect()} == {"lucky.org"}


def test_words_that_tell_bad_texts(spark):
    rows = [("spam *** a", True)] * 9 + [("boats and", False)] * 20 + [("rare", True), (None, True), ("boats", None)]
    weights = url_filter.word_weights(spark.createDataFrame(rows, "text string, bad boolean"), words=4)
    got = {r["word"]: r["weight"] for r in weights.collect()}
    assert set(got) == {"spam", "***", "boats", "and", ""} and got["spam"] > 0 > got["boats"]
    pages = spark.createDataFrame([(1, "<b>Spam</b>"), (2, "boats, boats"), (3, ""), (4, None)], "page_id int, html string")
    assert {r[0]: r[1] for r in url_filter.bad_by_words(pages, weights).collect()} == {1: True, 2: False, 3: False}
    assert url_filter.word_weights(spark.createDataFrame([], "text string, bad boolean")).count() == 1


def test_domains(spark):
    hosts = {"a.b.example.com": "example.com", "x.shop.co.uk": "shop.co.uk", "co.uk": "co.uk", "localhost": "localhost", "": ""}
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r[0]: r[1] for r in df.select("host", url_filter.domain_of("host")).collect()} == hosts


# Mixing


def test_mix_reaches_target_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.lit("t").alias("text"),
        F.when(F.col("id") < 20_000, "big").when(F.col("id") < 29_900, "mid").when(F.col("id") < 29_990, "small").alias("source"),
        F.lit(1).alias("__hash"),
    )
    rates = mixing.source_rates(docs, {"big": 1.0, "mid": 1.0, "small": 1.0})
    mixed = mixing.mix(docs, rates, copy="copy")
    assert mixed.columns == [*docs.columns, "copy"]
    got = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert set(got) == {"big", "mid", "small"}
    for n in got.values():
        assert abs(n - 10_000) < 500
    assert mixed.groupBy("doc_id").agg((F.max("copy") != F.count("*")).alias("gap")).where("gap").isEmpty()


def test_copies_follow_the_poisson_distribution(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("source"))
    counts = mixing.mix(docs, mixing.source_rates(docs)).groupBy("doc_id").count().groupBy("count").agg(F.count("*").alias("n"))
    got = {r["count"]: r["n"] for r in counts.collect()}
    for k in (1, 2, 3):
        want = 40_000 * math.exp(-1) / math.factorial(k)
        assert abs(got[k] - want) < 5 * math.sqrt(want)


def test_mix_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs, mixing.source_rates(docs)).count() == 0


# Top-k search


def test_search_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(24)]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)]  # ties
    rows += [(400, None), (401, [None] * 24), (402, [float("nan")] * 24), (403, [float("inf")] * 24), (404, [0.5, 1.0]), (420, [])]
    vectors = topk_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = topk_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=7, block_rows=50, query_rows=6)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    floors = {i: [math.floor(64 * x) for x in v] for i, v in rows[:340]}
    for q in range(0, 340, 20):
        scores = sorted((-sum(a * b for a, b in zip(floors[q], v, strict=True)), i) for i, v in floors.items() if i != q)
        assert found.pop(q) == [(-s, i) for s, i in scores[:7]]
    assert not found


def test_search_of_huge_components_and_an_empty_table(spark):
    rows = [(0, [1e7, 1.0]), (1, [1e7, 2.0]), (2, [1e7, 1.0]), (3, [1e300, 0.0])]
    vectors = topk_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = topk_search.top_k(vectors, vectors.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(3, 2**63 - 1), (1, 64**2 * (10**14 + 2)), (2, 64**2 * (10**14 + 1))]
    assert topk_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
