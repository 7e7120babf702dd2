"""The measure engine: from clean cells to per-tract-year measures and margins of error.

The plan every measure shares:

1. Tag clean cells with the catalog (a broadcast join on the cell code).
2. Group by (GEOID, year, measure) into plain numeric aggregates: sums,
   maxima and counts of the parts and the total (hash aggregation).
3. Derive each measure's value and 95% margin in long form, once, from those
   aggregates according to its shape.
4. Optionally restate dollar medians (broadcast price ratios) and apply the
   reporting precision, still in long form: one copy of each expression.
5. Group by (GEOID, year) with one conditional maximum per output column.

Steps 2 and 5 both group by keys that start with (GEOID, year); the cells are
hash-partitioned on exactly those two columns once, so neither aggregate adds
an exchange. A (GEOID, year) group holds at most one row per catalog cell, so
this shuffle cannot be skewed by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.catalog import Catalog
from tractpanel.functions.precision import round_decimals, signif, truncate_count
from tractpanel.functions.uncertainty import moe_of_proportion, moe_of_sum_from_parts, proportion
from tractpanel.operators.cells import tag_cells


def _part() -> Column:
    return F.col("role") != "total"


def _total() -> Column:
    return F.col("role") == "total"


def measure_parts(tagged: DataFrame) -> DataFrame:
    """Aggregate tagged cells to one row per (GEOID, year, measure) of plain numeric columns.

    Parts are numerator or value cells; the total is the measure's total cell.
    A NULL estimate or margin counts as given: it makes dependent results NULL
    rather than being skipped, unlike SQL ``sum``.
    """
    est, moe = F.col("estimate"), F.col("moe")
    part, total = _part(), _total()
    return tagged.groupBy("GEOID", "year", "measure", "shape", "total_output").agg(
        F.count_if(part).alias("part_n"),
        F.sum(F.when(part, est)).alias("part_sum"),
        F.count_if(part & est.isNull()).alias("part_null_est"),
        F.count_if(part & (est.isNull() | moe.isNull())).alias("part_null_any"),
        F.sum(F.when(part & (est != 0), moe * moe)).alias("part_sq_nonzero"),
        F.max(F.when(part & (est == 0), moe * moe)).alias("part_max_sq_zero"),
        F.max(F.when(part, est)).alias("part_est"),
        F.max(F.when(part, moe)).alias("part_moe"),
        F.max(F.when(total, est)).alias("total_est"),
        F.max(F.when(total, moe)).alias("total_moe"),
    )


def measure_values(parts: DataFrame) -> DataFrame:
    """Value, margin and the share inputs (n, mn, d, md) of each measure, in long form.

    ``value``/``moe`` are the measure; ``total_value``/``total_moe`` the total
    that some measures emit too. Rows holding only a total cell give no measure:
    the total is reported only alongside its parts.
    """
    shape = F.col("shape")
    single = shape.isin("share", "count_pair", "direct")
    summed_n = F.when((F.col("part_n") > 0) & (F.col("part_null_est") == 0), F.col("part_sum"))
    summed_mn = F.when(
        (F.col("part_n") > 0) & (F.col("part_null_any") == 0),
        moe_of_sum_from_parts(F.col("part_sq_nonzero"), F.col("part_max_sq_zero")),
    )
    n = F.when(single, F.col("part_est")).otherwise(summed_n)
    mn = F.when(single, F.col("part_moe")).otherwise(summed_mn)
    d, md = F.col("total_est"), F.col("total_moe")
    is_share = shape.isin("share", "share_sum")
    emits_total = F.col("total_output").isNotNull()
    return (
        parts.where(F.col("part_n") > 0)
        .select(
            "GEOID", "year", "measure", "shape", "total_output",
            n.alias("n"), mn.alias("mn"), d.alias("d"), md.alias("md"),
        )
        .select(
            "GEOID",
            "year",
            "measure",
            "total_output",
            "n",
            "mn",
            "d",
            "md",
            F.when(is_share, proportion(F.col("n"), F.col("d"))).otherwise(F.col("n")).alias("value"),
            F.when(is_share, moe_of_proportion(F.col("n"), F.col("d"), F.col("mn"), F.col("md")))
            .otherwise(F.col("mn"))
            .alias("moe"),
            F.when(emits_total, F.col("d")).alias("total_value"),
            F.when(emits_total, F.col("md")).alias("total_moe"),
        )
    )


def long_measure_values(clean: DataFrame, catalog: Catalog, filter_codes: bool = True) -> DataFrame:
    """Per (GEOID, year, measure): n, mn, d, md, value, moe and any emitted total.

    ``clean`` holds one clean row per cell (key, estimate, margin at 95%).
    With ``filter_codes`` the catalog's codes are filtered first, which Spark
    pushes into the scan. Without it, the tag join alone drops other codes and
    the plan up to the (GEOID, year) shuffle does not depend on the catalog,
    so several catalogs over one clean frame share a single scan and shuffle.
    """
    spark = clean.sparkSession
    roles = catalog.role_frame(spark)
    if filter_codes:
        clean = clean.where(F.col("variable").isin(list(catalog.codes)))
    cells = clean.repartition("GEOID", "year")
    return measure_values(measure_parts(tag_cells(cells, roles)))


def with_adjusted(values: DataFrame, catalog: Catalog, ratios: DataFrame) -> DataFrame:
    """Add ``value_adj``: the unrounded value in base-year dollars for measures flagged to deflate.

    The index has one row per year, so Spark broadcasts it onto the long rows
    by its size, which keeps their (GEOID, year) partitioning.
    """
    deflated = [m.name for m in catalog if m.deflate]
    joined = values.join(ratios.select("year", "ratio"), "year", "left")
    return joined.withColumn(
        "value_adj", F.when(F.col("measure").isin(deflated), F.col("value") * F.col("ratio"))
    ).drop("ratio")


def _format_by_name(name: Column, x: Column) -> Column:
    """Reporting precision chosen by the output name's prefix, as a double."""
    return (
        F.when(name.startswith("fraction_"), round_decimals(x))
        .when(name.startswith("n_"), truncate_count(x).cast("double"))
        .when(name.startswith("median_"), signif(x))
        .otherwise(x)
    )


def format_values(values: DataFrame) -> DataFrame:
    """Apply the reporting precision to the long values once per row, before widening.

    Formatting in long form keeps one copy of each rounding expression in the
    generated code instead of one per wide column.
    """
    m, t = F.col("measure"), F.col("total_output")
    cols = {
        "value": _format_by_name(m, F.col("value")),
        "moe": _format_by_name(m, F.col("moe")),
        "total_value": _format_by_name(t, F.col("total_value")),
        "total_moe": _format_by_name(t, F.col("total_moe")),
    }
    if "value_adj" in values.columns:
        cols["value_adj"] = _format_by_name(m, F.col("value_adj"))
    return values.withColumns(cols)


def widen(values: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per (GEOID, year): ``<output>``, ``<output>_moe`` and any ``_2010adj`` column."""
    with_adj = "value_adj" in values.columns
    aggs = []
    for m in catalog:
        is_m = F.col("measure") == m.name
        aggs += [
            F.max(F.when(is_m, F.col("value"))).alias(m.name),
            F.max(F.when(is_m, F.col("moe"))).alias(f"{m.name}_moe"),
        ]
        if m.deflate and with_adj:
            aggs.append(F.max(F.when(is_m, F.col("value_adj"))).alias(m.adjusted_name))
        if m.total_output:
            aggs += [
                F.max(F.when(is_m, F.col("total_value"))).alias(m.total_output),
                F.max(F.when(is_m, F.col("total_moe"))).alias(f"{m.total_output}_moe"),
            ]
    return values.groupBy("GEOID", "year").agg(*aggs)


def wide_measures(
    clean: DataFrame,
    catalog: Catalog,
    ratios: DataFrame | None = None,
    formatted: bool = False,
    filter_codes: bool = True,
) -> DataFrame:
    """One row per (GEOID, year) with tract data: every output, its margin and any base-year column.

    With ``ratios`` (year, ratio) deflated measures gain ``<name>_2010adj``
    from the unrounded value; with ``formatted`` the reporting precision is
    applied afterwards.
    """
    values = long_measure_values(clean, catalog, filter_codes)
    if ratios is not None and any(m.deflate for m in catalog):
        values = with_adjusted(values, catalog, ratios)
    if formatted:
        values = format_values(values)
    return widen(values, catalog)


def complete_on_spine(spine_years: DataFrame, wide: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Give every spine tract-year a row: tracts without data get NULLs, data outside the spine is dropped.

    The measure side is already hash-partitioned on (GEOID, year) by its
    aggregation, so the sort-merge join shuffles only the spine.
    """
    sy = spine_years
    if first_year is not None:
        sy = sy.where(F.col("year") >= first_year)
    if last_year is not None:
        sy = sy.where(F.col("year") <= last_year)
    joined = sy.join(
        wide.withColumnRenamed("GEOID", "census_tract_id"),
        ["census_tract_id", "year"],
        "left",
    )
    rest = [c for c in wide.columns if c not in ("GEOID", "year")]
    return joined.select("census_tract_id", "census_tract_vintage", "year", *rest)
