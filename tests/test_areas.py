"""Area products checked against brute force: quantile ranks, and catalog-driven output."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tractpanel import jobs
from tractpanel.catalog import catalog_from_frame
from tractpanel.plans import analysis
from tractpanel.plans.panel import SurveyTables
from tractpanel.sources.tables import read_recipe_cells


def test_state_quantiles_within_rank_error(spark, mid_dir):
    got = {(r["state_code"], r["year"]): r for r in jobs.state_income_quantiles_approx(spark, mid_dir).collect()}
    values = jobs.median_income(spark, mid_dir).where(F.col("median_income").isNotNull())
    by_group: dict = {}
    for r in values.collect():
        by_group.setdefault((r["census_tract_id"][:2], r["year"]), []).append(r["median_income"])
    assert set(got) == set(by_group)
    for key, vals in by_group.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["n_tracts"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert any(abs(r - target) <= max(0.01 * n, 1) for r in ranks), (key, col)


def test_catalog_table_drives_the_long_output(spark, small_dir):
    t = SurveyTables.load(spark, small_dir)
    recipes = read_recipe_cells(spark, small_dir)
    only_poverty = catalog_from_frame(recipes.where("measure = 'fraction_poverty'"))
    long = analysis.catalog_measures_long(t, only_poverty)
    assert {r[0] for r in long.select("measure").distinct().collect()} == {"fraction_poverty"}
    later = catalog_from_frame(
        recipes.where("measure = 'fraction_poverty'").withColumn("first_year", F.lit(2015))
    )
    years = {r[0] for r in analysis.catalog_measures_long(t, later).select("year").distinct().collect()}
    assert min(years) == 2015


def test_change_between_years_refuses_mixed_vintages(spark, small_dir):
    import pytest

    with pytest.raises(ValueError):
        jobs.measure_change_between_years(spark, small_dir, 2015, 2021)


def test_area_panel_rows_and_state_level(spark, small_dir):
    from tractpanel.plans import areas
    from tractpanel.plans.panel import build_spine
    from tractpanel.operators.geography import spine_years

    t = SurveyTables.load(spark, small_dir)
    county = areas.area_panel(t, "county")
    sy = spine_years(build_spine(t), range(2010, 2024))
    expected = sy.groupBy(
        F.substring("census_tract_id", 1, 5).alias("county_fips"), "census_tract_vintage", "year"
    ).agg(F.count(F.lit(1)).alias("tract_count"))
    got = county.select("county_fips", "census_tract_vintage", "year", "tract_count")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert dict(county.dtypes)["n_pop"] == "bigint"
    early = county.where("year < 2012 AND fraction_insured IS NOT NULL").count()
    assert early == 0
    # The state panel sums the same tracts: its tract counts add up the counties'.
    state = areas.area_panel(t, "state")
    by_state = county.groupBy(F.substring("county_fips", 1, 2).alias("state_code"), "census_tract_vintage", "year").agg(
        F.sum("tract_count").alias("tract_count")
    )
    s = state.select("state_code", "census_tract_vintage", "year", "tract_count")
    assert s.exceptAll(by_state).count() == 0 and by_state.exceptAll(s).count() == 0


def test_area_panel_scans_cells_once(spark, small_dir):
    from tractpanel.plans import areas

    df = areas.area_panel(SurveyTables.load(spark, small_dir), "county")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    plan = plan.split("== Initial Plan ==")[0]
    assert plan.count("survey_cells.parquet") == 1
    assert "ReusedExchange" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
