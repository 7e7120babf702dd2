"""Counts and shares carried from one set of tract boundaries to another with a weighted crosswalk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.catalog import DEFAULT_CATALOG, FIRST_YEAR, LAST_YEAR, Catalog
from tractpanel.functions.uncertainty import moe_of_proportion, moe_of_sum_from_parts, proportion
from tractpanel.operators.measures import long_measure_values
from tractpanel.plans.areas import count_catalog, share_catalog
from tractpanel.plans.panel import SurveyTables, build_spine, panel_cells, panel_years
from tractpanel.sources.local import local_frame

NEW_BOUNDARIES = 2020


def output_parts(values: DataFrame) -> DataFrame:
    """Measure values with one row per output: a total that a measure emits becomes a count of its own.

    ``n`` and ``d`` are a share's numerator and total; a count has ``n`` only.
    """
    fields = ("measure", "n", "mn", "d", "md", "value", "moe")

    def row(*columns: Column) -> Column:
        return F.struct(*[c.alias(name) for c, name in zip(columns, fields)])

    none = F.lit(None).cast("double")
    total, moe = F.col("total_value"), F.col("total_moe")
    outputs = F.array(
        row(*map(F.col, fields)),
        F.when(F.col("total_output").isNotNull(), row(F.col("total_output"), total, moe, none, none, total, moe)),
    )
    return values.select("GEOID", "year", F.explode(outputs).alias("o")).where("o is not null").select("GEOID", "year", "o.*")


def _weighted(value: str, moe: str) -> list[Column]:
    """Aggregates for a weighted sum of ``value`` and its margin."""
    v, m = F.col(value), F.col("weight") * F.col(moe)
    return [
        F.sum(F.col("weight") * v).alias(f"{value}_sum"),
        F.count(v).alias(f"{value}_known"),
        F.count(F.when(v.isNotNull(), m)).alias(f"{value}_margins"),
        F.sum(F.when(v != 0, m * m)).alias(f"{value}_squares"),
        F.max(F.when(v == 0, m * m)).alias(f"{value}_zero"),
    ]


def _sum_and_moe(value: str) -> tuple[Column, Column]:
    """The weighted sum and its margin; NULL unless every source tract has a value, or a margin."""
    whole = F.when(F.col(f"{value}_known") == F.col("sources"), F.col(f"{value}_sum"))
    moe = moe_of_sum_from_parts(F.col(f"{value}_squares"), F.col(f"{value}_zero"))
    return whole, F.when(F.col(f"{value}_margins") == F.col("sources"), moe)


def carry_over(parts: DataFrame, crosswalk: DataFrame, years: list[int], shares: list[str]) -> DataFrame:
    """``measure``, ``value`` and ``moe`` per new tract and year, from the old tracts' parts.

    ``crosswalk`` has ``old_tract``, ``new_tract`` and ``weight``, the part of
    the old tract's people and homes that the new one takes over. The old
    tracts stay partitioned by tract and year, and the crosswalk comes to them.
    """
    sources = crosswalk.groupBy("new_tract").agg(F.count("*").alias("sources"))
    links = crosswalk.join(sources, "new_tract").select(
        F.col("old_tract").alias("GEOID"), "new_tract", "weight", "sources", F.explode(F.lit(years)).alias("year")
    )
    summed = (
        parts.join(links, ["GEOID", "year"])
        .groupBy("new_tract", "year", "measure", "sources")
        .agg(*_weighted("n", "mn"), *_weighted("d", "md"))
    )
    (n, mn), (d, md) = _sum_and_moe("n"), _sum_and_moe("d")
    sums = summed.select(F.col("new_tract").alias("census_tract_id"), "year", "measure", n.alias("n"), mn.alias("mn"), d.alias("d"), md.alias("md"))
    n, mn, d, md = map(F.col, ("n", "mn", "d", "md"))
    is_share = F.col("measure").isin(shares)
    return sums.select(
        "census_tract_id",
        "year",
        "measure",
        F.when(is_share, proportion(n, d)).otherwise(n).alias("value"),
        F.when(is_share, moe_of_proportion(n, d, mn, md)).otherwise(mn).alias("moe"),
    )


def panel_on_new_boundaries(tables: SurveyTables, crosswalk: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Counts and shares of every 2020 tract for all years, those before 2020 carried over with the crosswalk.

    One row per tract, measure and year from the measure's first. Values are
    NULL where a source tract has none, or where the crosswalk names no source.
    Medians are left out: they do not add up.
    """
    counts, shares = count_catalog(catalog), share_catalog(catalog)
    both = Catalog(counts.measures + shares.measures)
    years = panel_years(both)
    old = [y for y in years if y < NEW_BOUNDARIES]
    parts = output_parts(long_measure_values(panel_cells(tables.cells, both, years), both))
    carried = carry_over(parts.where(F.col("year") < NEW_BOUNDARIES), crosswalk, old, list(shares.outputs))
    measured = parts.where(F.col("year") >= NEW_BOUNDARIES).select(F.col("GEOID").alias("census_tract_id"), "year", "measure", "value", "moe")

    first, last = both.output_first_year(), both.output_last_year()
    served = [(o, y) for o in both.outputs for y in range(max(first[o], FIRST_YEAR), min(last[o], LAST_YEAR) + 1)]
    wanted = (
        build_spine(tables)
        .where(F.col("census_tract_vintage") == str(NEW_BOUNDARIES))
        .select("census_tract_id", F.explode(F.lit(years)).alias("year"))
        .join(F.broadcast(local_frame(tables.cells.sparkSession, served, "measure string, year int")), "year")
    )
    return wanted.join(carried.union(measured), ["census_tract_id", "year", "measure"], "left").select(
        "census_tract_id", "year", "measure", "value", "moe"
    )
