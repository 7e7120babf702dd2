"""Readers for the stored input tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Readers take the folder as an argument; nothing here knows where data lives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractpanel.sources.schemas import (
    EXTRACT_WIDE_KEYS,
    PRICE_INDEX_SCHEMA,
    SCHEMAS,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_survey_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_cells")


def read_tract_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tract_list")


def read_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "state_codes")


def read_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_index")


def read_recipe_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recipe_cells")


def read_extract_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the wide extract, whose value columns depend on the cells it delivers.

    The key columns are checked against their declared types; every
    ``<code>E`` / ``<code>M`` pair must be numeric and is read as a double.
    """
    df = spark.read.parquet(table_path(tables_dir, "extract_wide"))
    types = dict(df.dtypes)
    for f in EXTRACT_WIDE_KEYS.fields:
        if f.name not in types:
            raise ValueError(f"wide extract lacks key column {f.name}")
        if types[f.name] != f.dataType.simpleString():
            raise TypeError(f"wide extract column {f.name} is {types[f.name]}, expected {f.dataType.simpleString()}")
    cols = [F.col(f.name) for f in EXTRACT_WIDE_KEYS.fields]
    for name in df.columns:
        if name in EXTRACT_WIDE_KEYS.fieldNames():
            continue
        if types[name] not in ("double", "float", "int", "bigint", "smallint", "decimal"):
            if not types[name].startswith("decimal"):
                raise TypeError(f"wide extract column {name} is not numeric")
        cols.append(F.col(name).cast(T.DoubleType()).alias(name))
    return df.select(*cols)


def read_price_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an annual price index kept as CSV with a ``year,annual_cpi`` header.

    Malformed lines fail the read rather than turning into NULLs.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .schema(PRICE_INDEX_SCHEMA)
        .csv(path)
    )


def select_survey_cells(
    cells: DataFrame,
    years: Iterable[int] | None = None,
    state_codes: Iterable[str] | None = None,
    variables: Iterable[str] | None = None,
) -> DataFrame:
    """Rows whose year, state and cell code are all in the given sets, exactly as stored.

    The sets become literal ``IN`` lists, so Parquet receives them as pushed
    filters and skips row groups that cannot match. ``None`` means no filter.
    """
    out = cells
    if years is not None:
        out = out.where(F.col("year").isin(sorted({int(y) for y in years})))
    if state_codes is not None:
        out = out.where(F.col("state_code").isin(sorted(set(state_codes))))
    if variables is not None:
        out = out.where(F.col("variable").isin(sorted(set(variables))))
    return out
