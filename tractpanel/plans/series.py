"""Measures over time: each tract's yearly series, changes between periods, and years that break the trend.

A tract's years are brought together once, while a row still holds all
measures, and only then split by measure. A series holds at most the ten years
that one set of tract boundaries serves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.catalog import DEFAULT_CATALOG, FIRST_YEAR, LAST_YEAR, Catalog
from tractpanel.functions.uncertainty import moe_of_difference
from tractpanel.operators.geography import SPINE_KEY
from tractpanel.plans.panel import SurveyTables, tract_measures

#: Years that a published estimate pools.
PERIOD_YEARS = 5


def tract_series(measures: DataFrame, catalog: Catalog) -> DataFrame:
    """``measure`` and its ``series`` (year, value, moe; by year, from the measure's first year) per tract and vintage.

    ``measures`` has one row per tract and year with ``<output>`` and
    ``<output>_moe`` columns.
    """
    first, last = catalog.output_first_year(), catalog.output_last_year()
    columns = [c for o in catalog.outputs for c in (o, f"{o}_moe")]
    years = measures.groupBy(*SPINE_KEY).agg(F.sort_array(F.collect_list(F.struct("year", *columns))).alias("years"))

    def of(output: str) -> Column:
        served = F.filter("years", lambda y: y["year"].between(first[output], last[output]))
        values = F.transform(served, lambda y: F.struct(y["year"].alias("year"), y[output].alias("value"), y[f"{output}_moe"].alias("moe")))
        return F.struct(F.lit(output).alias("measure"), values.alias("series"))

    return years.select(*SPINE_KEY, F.explode(F.array(*map(of, catalog.outputs))).alias("m")).select(*SPINE_KEY, "m.*")


def changes(series: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Each series compared between pairs of years: both values, ``diff``, ``diff_moe`` and ``significant``.

    One row per series and pair, with NULLs where a year has no value.
    """
    wanted = F.array(*[F.struct(F.lit(a).alias("year_from"), F.lit(b).alias("year_to")) for a, b in pairs])
    by_year = F.map_from_entries(F.transform("series", lambda s: F.struct(s["year"], s)))
    rows = series.withColumn("by_year", by_year).select(*SPINE_KEY, "measure", "by_year", F.explode(wanted).alias("p"))
    at = rows.select(
        *SPINE_KEY,
        "measure",
        "p.*",
        F.try_element_at("by_year", F.col("p.year_from")).alias("a"),
        F.try_element_at("by_year", F.col("p.year_to")).alias("b"),
    )
    diff, diff_moe = F.col("b.value") - F.col("a.value"), moe_of_difference(F.col("a.moe"), F.col("b.moe"))
    return at.select(
        *SPINE_KEY,
        "measure",
        "year_from",
        "year_to",
        F.col("a.value").alias("value_from"),
        F.col("b.value").alias("value_to"),
        diff.alias("diff"),
        diff_moe.alias("diff_moe"),
        (F.abs(diff) > diff_moe).alias("significant"),
    )


def measure_change_between_years(tables: SurveyTables, catalog: Catalog = DEFAULT_CATALOG, y0: int = 2014, y1: int = 2019) -> DataFrame:
    """Change of every measure between two years of one vintage, with its margin; only these years are read."""
    if y0 // 10 != y1 // 10:
        raise ValueError(f"years {y0} and {y1} belong to different tract vintages")
    series = tract_series(tract_measures(tables, catalog, [y0, y1]), catalog)
    return changes(series, [(y0, y1)]).select(
        "census_tract_id",
        "measure",
        F.col("value_from").alias("value_y0"),
        F.col("value_to").alias("value_y1"),
        "diff",
        "diff_moe",
        "significant",
    )


def separate_periods(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> list[tuple[int, int]]:
    """Pairs of years of one vintage whose survey periods share no year."""
    years = range(first_year, last_year + 1)
    return [(a, b) for a in years for b in years if b - a >= PERIOD_YEARS and a // 10 == b // 10]


def measure_trend_significance(tables: SurveyTables, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Every measure compared between all pairs of periods of one vintage that share no year."""
    pairs = separate_periods()
    years = sorted({y for pair in pairs for y in pair})
    return changes(tract_series(tract_measures(tables, catalog, years), catalog), pairs)


def median(values: Column) -> Column:
    """The median of an array without NULLs; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_years(series: DataFrame, least: int = 5, limit: float = 3.5) -> DataFrame:
    """Each value of a series with what the series' own trend ``expected``, and whether it is ``unusual``.

    The trend is the median slope between all pairs of years, through the
    median level, which a few odd years do not move. A value is unusual if it
    lies further from the trend than its margin of error and than ``limit``
    times the typical distance. With fewer than ``least`` values both are NULL.
    """
    known = series.withColumn("known", F.filter("series", lambda s: s["value"].isNotNull())).withColumn("origin", F.col("series")[0]["year"])
    slopes = F.flatten(
        F.transform(
            "known",
            lambda a: F.transform(
                F.filter("known", lambda b: b["year"] > a["year"]),
                lambda b: (b["value"] - a["value"]) / (b["year"] - a["year"]),
            ),
        )
    )
    sloped = known.withColumn("slope", F.when(F.size("known") >= least, median(slopes)))
    levelled = sloped.withColumn("level", median(F.transform("known", lambda s: s["value"] - F.col("slope") * (s["year"] - F.col("origin")))))

    def expected(s: Column) -> Column:
        return F.col("level") + F.col("slope") * (s["year"] - F.col("origin"))

    spread = levelled.withColumn("spread", 1.4826 * median(F.transform("known", lambda s: F.abs(s["value"] - expected(s)))))
    rows = spread.select(*SPINE_KEY, "measure", "slope", "level", "origin", "spread", F.explode("series").alias("s"))
    far = F.round(F.abs(F.col("s.value") - expected(F.col("s"))), 9)
    return rows.select(
        *SPINE_KEY,
        "s.year",
        "measure",
        "s.value",
        F.round(expected(F.col("s")), 9).alias("expected"),
        F.when(F.col("s.moe").isNotNull(), (far > limit * F.col("spread")) & (far > F.col("s.moe"))).alias("unusual"),
    )


def unusual_tract_years(tables: SurveyTables, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Years in which a tract's measure breaks away from its own trend, over each vintage's years."""
    return unusual_years(tract_series(tract_measures(tables, catalog), catalog))
