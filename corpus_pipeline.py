"""Clean a document table for language-model training, stage by stage.

``run(spark, tables_dir)`` applies the stages to ``documents`` and returns
the training mix. Every stage's result is stored as Parquet in the session's
shared checkpoint folder and read again, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractpanel.llm import decontamination, language_id, mixing, near_duplicates, secret_scan
from tractpanel.llm.columns import free_name, numbered_rows, stored_table
from tractpanel.session import run_dir
from tractpanel.sources.tables import table_path


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled documents teach; others go. Without any labels all stay."""
    labelled = docs.select("doc_id", "text", "lang")
    model = language_id.fit_language_model(labelled)
    if not model.trigrams:
        return docs
    return language_id.keep_identified(docs, model, language_id.fit_limits(labelled, model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id; a row without an id only if no other has one.

    Ids may repeat or be missing, so the rows are numbered by their place in the stored files.
    """
    row = free_name(docs, "row")
    rows = numbered_rows(docs, row)
    copies = near_duplicates.near_duplicate_classes(rows, row, weighted=True).where(near_duplicates.is_extra()).checkpoint()
    members = stored_table(copies.union(copies.select("class_id", "class_id").distinct()).toDF(row, "class"), "members")
    named = rows.select(row, F.col("doc_id").alias("id")).join(members, row)
    kept = named.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", row))[row].alias(row))
    extra = stored_table(members.join(kept, row, "left_anti").select(row), "extra")
    return rows.join(extra, row, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    found = free_name(docs, "passages")
    searched = decontamination.find_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")), found)
    return searched.where(F.size(F.col(found)["hits"]) == 0).drop(found)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of credentials and ``n_chars`` brought up to date."""
    clean = secret_scan.redact_secrets(docs, secret_scan.fit_randomness(secret_scan.labelled_samples(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated and shuffled so that small sources weigh more than their size."""
    return mixing.mix(docs, mixing.source_rates(docs))


STAGES = [
    ("keep languages", keep_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated", drop_contaminated),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
