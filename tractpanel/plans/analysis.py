"""Analyses built on the measure engine: long-form catalog output, coverage and reliability."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.catalog import FIRST_YEAR, LAST_YEAR, Catalog
from tractpanel.functions.geography import vintage_of_year
from tractpanel.functions.uncertainty import coefficient_of_variation, reliability_class
from tractpanel.operators.geography import PANEL_KEY
from tractpanel.plans.panel import SurveyTables, tract_measures, value_columns


def catalog_measures_long(tables: SurveyTables, catalog: Catalog, years: Iterable[int] | None = None) -> DataFrame:
    """Every output of the catalog per spine tract-year in its measure's years, unrounded.

    Computed wide (one aggregate per tract-year) and then exploded, which is a
    narrow step: the long form costs no extra shuffle.
    """
    completed = tract_measures(tables, catalog, years)
    first, last = catalog.output_first_year(), catalog.output_last_year()
    entries = [
        F.when(
            F.col("year").between(first[o], last[o]),
            F.struct(F.lit(o).alias("measure"), F.col(o).alias("value"), F.col(f"{o}_moe").alias("moe")),
        )
        for o in catalog.outputs
    ]
    return (
        completed.select(*PANEL_KEY, F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*PANEL_KEY, "e.measure", "e.value", "e.moe")
    )


def measure_null_coverage(flat: DataFrame, catalog: Catalog) -> DataFrame:
    """Per year and non-key panel column: rows of the year and rows where the column is NULL."""
    cols = [c for c in flat.columns if c not in PANEL_KEY]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    per_year = flat.groupBy("year").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in cols]
    return per_year.select("year", "n_rows", F.explode(F.array(*entries)).alias("e")).select(
        "year", "e.column_name", "n_rows", "e.n_null"
    )


def panel_property_checks(flat: DataFrame, spine_yrs: DataFrame, catalog: Catalog) -> DataFrame:
    """Violation counts of the panel's stated properties; zero means the property holds."""
    year, vintage = F.col("year"), F.col("census_tract_vintage")
    vintage_ok = vintage.eqNullSafe(vintage_of_year(year)) & year.between(FIRST_YEAR, LAST_YEAR)
    fractions = [c for c in value_columns(catalog) if c.startswith("fraction_")]
    out_of_range = sum(
        (F.when(F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1)), 1).otherwise(0) for c in fractions),
        F.lit(0),
    )
    adjusted = [c for c in value_columns(catalog) if c.endswith("_2010adj")]
    adj_differs = sum(
        (
            F.when((year == 2010) & ~F.col(c).eqNullSafe(F.col(c[: -len("_2010adj")])), 1).otherwise(0)
            for c in adjusted
        ),
        F.lit(0),
    )
    early_terms = []
    for m in catalog:
        for o in m.outputs:
            present = F.col(o).isNotNull() | F.col(f"{o}_moe").isNotNull()
            early_terms.append(F.when((year < m.first_year) & present, 1).otherwise(0))
    early = sum(early_terms, F.lit(0))
    row_checks = flat.agg(
        F.count_if(~vintage_ok).cast("bigint").alias("vintage_mismatch"),
        F.sum(out_of_range).cast("bigint").alias("fraction_out_of_range"),
        F.sum(adj_differs).cast("bigint").alias("adjusted_differs_2010"),
        F.sum(early).cast("bigint").alias("early_value"),
    )
    dup = (
        flat.groupBy(*PANEL_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_key"))
    )
    missing = (
        spine_yrs.join(flat.select(*PANEL_KEY), list(PANEL_KEY), "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint").alias("missing_rows"))
    )

    def as_rows(df: DataFrame, names: list[str]) -> DataFrame:
        entries = [F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n_violations")) for n in names]
        return df.select(F.explode(F.array(*entries)).alias("e")).select("e.check_name", "e.n_violations")

    return (
        as_rows(dup, ["duplicate_key"])
        .unionByName(as_rows(row_checks, ["vintage_mismatch"]))
        .unionByName(as_rows(missing, ["missing_rows"]))
        .unionByName(as_rows(row_checks, ["fraction_out_of_range", "adjusted_differs_2010", "early_value"]))
    )


def measure_reliability(long: DataFrame) -> DataFrame:
    """Grade each tract-year measure by its coefficient of variation.

    ``long`` holds one row per tract-year and measure with unrounded ``value``
    and 95% ``moe`` (as :func:`catalog_measures_long` gives them). ``cv`` is
    the standard error (``moe / 1.96``) over the absolute value, and
    ``reliability`` its band: high (cv <= 12%), medium (<= 40%) or low. Rows
    whose value is NULL or 0 or whose margin is NULL keep NULL grades. A
    per-row projection: no shuffle beyond the measures themselves.
    """
    cv = coefficient_of_variation(F.col("value"), F.col("moe"))
    return long.select(*long.columns, cv.alias("cv")).withColumn("reliability", reliability_class(F.col("cv")))
