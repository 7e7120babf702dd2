"""Price-index operators: rebasing the index and restating dollars in base-year terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_price_index(price_index: DataFrame, base_year: int | None = 2010) -> None:
    """Fail on a repeated or missing year, or a missing base year.

    One small aggregate over the index, run before the panel plan is built.
    """
    row = price_index.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("year").alias("n_years"),
        F.count_if(F.col("year").isNull()).alias("n_null_year"),
        F.count_if(F.col("year") == F.lit(base_year)).alias("n_base"),
    ).first()
    if row["n_null_year"]:
        raise ValueError("price index has a row without a year")
    if row["n_years"] != row["n"]:
        raise ValueError("price index has a repeated year")
    if base_year is not None and row["n_base"] != 1:
        raise ValueError(f"price index has no row for base year {base_year}")


def rebase_price_index(price_index: DataFrame, base_year: int = 2010, strict: bool = True) -> DataFrame:
    """(year, annual_cpi, annual_cpi_<base>, ratio) with ``ratio = index(base) / index(year)``.

    Multiplying a nominal amount by ``ratio`` restates it in base-year dollars.
    A repeated year fails. So does a missing base year with ``strict``;
    otherwise the ratio is NULL then.
    """
    validate_price_index(price_index, base_year if strict else None)
    base = price_index.where(F.col("year") == F.lit(base_year)).select(F.max("annual_cpi")).scalar()
    base_col = f"annual_cpi_{base_year}"
    return price_index.select(
        "year",
        "annual_cpi",
        base.alias(base_col),
    ).withColumn("ratio", F.when(F.col("annual_cpi") != 0, F.col(base_col) / F.col("annual_cpi")))


def join_price_ratio(df: DataFrame, ratios: DataFrame) -> DataFrame:
    """Look up each row's ratio by year; a year missing from the index gets NULL."""
    return df.join(ratios.select("year", "ratio"), "year", "left")


def adjust_for_inflation(value: F.Column, ratio: F.Column) -> F.Column:
    """Nominal amount in base-year dollars; NULL when either side is NULL."""
    return value * ratio
