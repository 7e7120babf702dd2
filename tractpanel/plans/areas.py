"""Area-level products: county and state sums, shares and income spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.catalog import DEFAULT_CATALOG, Catalog, wide_column_order
from tractpanel.functions.precision import round_decimals
from tractpanel.operators.geography import spine_years
from tractpanel.operators.measures import complete_on_spine, long_measure_values, wide_measures
from tractpanel.operators.rollup import long_from_wide, rollup_counts, rollup_shares, state_quantiles
from tractpanel.plans.panel import SurveyTables, build_spine, panel_cells, panel_years
from tractpanel.sources.local import local_frame


def count_catalog(catalog: Catalog = DEFAULT_CATALOG) -> Catalog:
    """The catalog's measures whose outputs are counts, which add up across tracts."""
    return Catalog(tuple(m for m in catalog if m.shape in ("count_sum", "count_pair") or m.shape == "direct" and m.name.startswith("n_")))


def share_catalog(catalog: Catalog = DEFAULT_CATALOG) -> Catalog:
    """The catalog's share measures, whose numerators and totals add up across tracts."""
    return Catalog(tuple(m for m in catalog if m.shape in ("share", "share_sum")))


def geography_rollup_counts(
    tables: SurveyTables,
    catalog: Catalog = DEFAULT_CATALOG,
    clean: DataFrame | None = None,
    spine: DataFrame | None = None,
) -> DataFrame:
    """County and state sums of the tract counts per vintage year, with margins of the sums.

    ``clean`` may supply the current clean cells (a superset of the count
    cells is fine); by default they are read for the count measures only.
    ``spine`` may supply a tract spine already built from the same tables.
    """
    counts = count_catalog(catalog)
    ys = panel_years(counts)
    cells = clean if clean is not None else panel_cells(tables.cells, counts, ys)
    wide = wide_measures(cells, counts, filter_codes=clean is None)
    spine = spine if spine is not None else build_spine(tables)
    completed = complete_on_spine(spine_years(spine, ys), wide)
    years = {o: (m.first_year, m.last_year) for m in counts for o in m.outputs}
    return rollup_counts(long_from_wide(completed, counts.outputs, years))


def area_share_measures(
    tables: SurveyTables,
    catalog: Catalog = DEFAULT_CATALOG,
    clean: DataFrame | None = None,
    spine: DataFrame | None = None,
) -> DataFrame:
    """County and state shares from their tracts' numerators and totals, with margins.

    ``clean`` and ``spine`` may be supplied, as for the count roll-up.
    """
    shares = share_catalog(catalog)
    ys = panel_years(shares)
    sy = spine_years(spine if spine is not None else build_spine(tables), ys)
    cells = clean if clean is not None else panel_cells(tables.cells, shares, ys)
    values = long_measure_values(cells, shares, filter_codes=clean is None)
    on_spine = values.join(
        sy.withColumnRenamed("census_tract_id", "GEOID"), ["GEOID", "year"], "inner"
    ).select(
        F.col("GEOID").alias("census_tract_id"), "census_tract_vintage", "year", "measure", "n", "mn", "d", "md"
    )
    spark = tables.cells.sparkSession
    measure_years = local_frame(
        spark, [(m.name, y) for m in shares for y in m.years() if y in ys], "measure string, year int"
    )
    return rollup_shares(on_spine, sy, measure_years)


def state_income_quantiles(tables: SurveyTables, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of tract median income per state and year."""
    one = catalog.select(["median_income"])
    ys = panel_years(one)
    wide = wide_measures(panel_cells(tables.cells, one, ys), one)
    completed = complete_on_spine(spine_years(build_spine(tables), ys), wide)
    return state_quantiles(completed.select("census_tract_id", "year", F.col("median_income").alias("value")))


AREA_LEVELS = {"county": "county_fips", "state": "state_code"}


def area_panel_columns(catalog: Catalog = DEFAULT_CATALOG) -> list[str]:
    """Measure columns of an area panel: the flat panel's count and share columns, in its order."""
    summable = set(count_catalog(catalog).outputs) | set(share_catalog(catalog).outputs)
    return [c for c in wide_column_order(catalog) if c.removesuffix("_moe") in summable]


def area_panel(tables: SurveyTables, level: str = "county", catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """The formatted area-by-year panel of every count and share measure with its margin.

    One row per area of ``level`` ("county" or "state"), vintage and year of
    that vintage that has spine tracts: ``tract_count`` spine tracts, then per
    measure the area value and margin from :func:`geography_rollup_counts`
    and :func:`area_share_measures`, NULL before the measure's first year.
    Fractions keep 3 decimals and counts are truncated to whole numbers, as in
    the tract panel; counts are 64-bit because area sums outgrow 32 bits.

    Both roll-ups read one clean-cell frame, so the survey cells are scanned
    and reduced to their current values once. The widening aggregate runs on
    area rows only (areas x years x measures), which is small at any scale.
    """
    if level not in AREA_LEVELS:
        raise ValueError(f"level must be one of {sorted(AREA_LEVELS)}")
    counts, shares = count_catalog(catalog), share_catalog(catalog)
    both = Catalog(counts.measures + shares.measures)
    clean = panel_cells(tables.cells, both, panel_years(both))
    spine = build_spine(tables)
    at_level = F.col("level") == level
    long = (
        geography_rollup_counts(tables, catalog, clean=clean, spine=spine)
        .where(at_level)
        .select("area_id", "census_tract_vintage", "year", "measure", F.col("estimate").alias("value"), "moe", "n_tracts")
        .unionByName(
            area_share_measures(tables, catalog, clean=clean, spine=spine)
            .where(at_level)
            .select("area_id", "census_tract_vintage", "year", "measure", "value", "moe", "n_tracts")
        )
    )
    # Rounding happens on the long rows, once per row, so the widening
    # aggregate holds plain conditional maxima and stays within generated-code limits.
    is_fraction = F.col("measure").startswith("fraction_")
    rounded = long.withColumns(
        {
            "value": F.when(is_fraction, round_decimals(F.col("value"))).otherwise(F.col("value")),
            "moe": F.when(is_fraction, round_decimals(F.col("moe"))).otherwise(F.col("moe")),
        }
    )
    columns = area_panel_columns(catalog)
    aggs = [F.max("n_tracts").alias("tract_count")]
    for c in columns:
        field = "moe" if c.endswith("_moe") else "value"
        aggs.append(F.max(F.when(F.col("measure") == c.removesuffix("_moe"), F.col(field))).alias(c))
    wide = rounded.groupBy("area_id", "census_tract_vintage", "year").agg(*aggs)
    typed = [F.col(c) if c.startswith("fraction_") else F.col(c).cast("bigint").alias(c) for c in columns]
    return wide.select(
        F.col("area_id").alias(AREA_LEVELS[level]), "census_tract_vintage", "year", "tract_count", *typed
    )
