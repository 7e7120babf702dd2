"""Corpus jobs over a tables folder: each takes a SparkSession and the folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractpanel.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    secret_scan,
    token_count,
    topk_search,
    url_filter,
)
from tractpanel.llm.columns import fold
from tractpanel.sources.tables import table_path

#: Rules for crawled urls; where none fits, the host's reputation decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and the benchmark items found."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "passages.n_words",
        decontamination.hit_words("passages").alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.hits") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the class of near-duplicates it belongs to, named by the class's smallest id."""
    return near_duplicates.near_duplicate_classes(_read(spark, tables_dir, "documents"), weighted=True)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    named = language_id.identify_language(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page's url, by rule, or by what the words of the host's pages say about its reputation."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url", "html")
    labelled = quality.labelled_sample(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))
    weights = url_filter.word_weights(labelled.select("text", (F.col("quality") == 0).alias("bad")))
    hosts = pages.select("page_id", url_filter.host_of("url").alias("host")).where("host <> ''")
    outcomes = hosts.join(url_filter.bad_by_words(pages, weights), "page_id")
    judged = url_filter.judge_urls(pages.drop("html"), URL_RULES, url_filter.host_reputation(outcomes))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts and spans, those of the fixed patterns apart."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = secret_scan.fit_randomness(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, model)

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(secret_scan.spans_text("secrets", "assign", "access", "hex"), 256).alias("base_sha256"),
        secret_scan.spans_text("secrets").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how much of it lies in 200-byte strings that occur elsewhere too, and a digest of the rest."""
    cut = repeated_passages.remove_repeated(_read(spark, tables_dir, "documents"), digest=True)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", repeated_passages.hexadecimal("kept").alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Words, tokens and unknown words of every document.

    ``model_path`` is a SentencePiece model, by default ``piece_bpe_32k.model``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    pieces = token_count.read_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return token_count.count_tokens(docs, pieces).select("doc_id", "tokens.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled documents outside the held-out fifth."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = _read(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(quality.labelled_sample(docs, labels.where(~held_out)))
    scored = quality.score_quality(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in random order, small sources repeated more often than large ones."""
    docs = _read(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.source_rates(docs), copy="copy")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = topk_search.whole_vectors(_read(spark, tables_dir, "embeddings"))
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of what fixed patterns find, and all spans."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))
    fixed = F.filter("personal", lambda s: s["fixed"])

    def number(kind: str):
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, personal_data.KINDS),
        F.sha2(personal_data.spans_text(fixed), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("personal")).alias("spans"),
    )
