"""Stages of the corpus pipeline on small rows made up here."""

from __future__ import annotations

import random

import corpus_pipeline
from tractpanel.llm import decontamination, secret_scan


def test_repeated_and_missing_ids_lose_no_clean_text(spark, scratch):
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(5000)}" for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (5, b), (5, c), (None, d), (None, d), (None, a), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert got.columns == docs.columns
    want = [(1, a), (2, b), (5, c), (None, d), (7, None), (7, None)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_all_stages_on_small_tables(spark, small_dir):
    """Run on the given tables: ids stay known, secrets and benchmark passages go, and every stage keeps the columns."""
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir)
        assert out.columns == documents.columns, name
        assert out.select("doc_id").exceptAll(docs.select("doc_id")).distinct().join(docs, "doc_id", "left_anti").isEmpty()
        docs = out.checkpoint()
        if name == "drop contaminated":
            found = decontamination.find_passages(docs, spark.read.parquet(f"{small_dir}/benchmark.parquet"), "found")
            assert found.where("size(found.hits) > 0").isEmpty()
        if name == "redact secrets":
            assert not any(secret_scan.pattern_spans(r[0] or "") for r in docs.select("text").collect())
    assert docs.count() > 0


def test_without_language_labels_all_documents_stay(spark, small_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_languages(spark, docs, small_dir).count() == 2
