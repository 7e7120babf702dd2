"""Properties of the panel build: shape, stated properties, validation and plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tractpanel import jobs
from tractpanel.catalog import DEFAULT_CATALOG, wide_column_order
from tractpanel.plans.panel import SurveyTables, build_panel, format_panel, unformatted_panel


def test_flat_panel_columns_and_types(spark, small_dir):
    flat = build_panel(SurveyTables.load(spark, small_dir))
    assert len(flat.columns) == 61
    assert flat.columns[:3] == ["census_tract_id", "census_tract_vintage", "year"]
    assert flat.columns[3:] == wide_column_order(DEFAULT_CATALOG)
    types = dict(flat.dtypes)
    assert all(types[c] == "int" for c in flat.columns if c.startswith("n_"))
    assert all(types[c] == "double" for c in flat.columns if c.startswith(("fraction_", "median_")))
    assert flat.schema["fraction_insured"].metadata["description"].endswith("available from 2012 onwards")


def test_row_count_follows_the_vintages(spark, mid_dir):
    t = SurveyTables.load(spark, mid_dir)
    spine = jobs.tract_spine(spark, mid_dir)
    n10 = spine.where("census_tract_vintage = '2010'").count()
    n20 = spine.where("census_tract_vintage = '2020'").count()
    assert build_panel(t).count() == 10 * n10 + 4 * n20


def test_stated_properties_hold(spark, mid_dir):
    checks = {r["check_name"]: r["n_violations"] for r in jobs.panel_property_checks(spark, mid_dir).collect()}
    assert set(checks) == {
        "duplicate_key",
        "vintage_mismatch",
        "missing_rows",
        "fraction_out_of_range",
        "adjusted_differs_2010",
        "early_value",
    }
    assert all(checks[k] == 0 for k in checks if k != "fraction_out_of_range")


def test_formatting_the_merged_tables_gives_the_panel(spark, mid_dir):
    t = SurveyTables.load(spark, mid_dir)
    a = format_panel(unformatted_panel(t)).exceptAll(build_panel(t))
    assert a.count() == 0


def test_panel_scans_cells_once_without_python(spark, small_dir):
    plan = build_panel(SurveyTables.load(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("survey_cells.parquet") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [In(variable" in plan or "In(variable" in plan


def test_repeated_spine_key_fails(spark, small_dir):
    t = SurveyTables.load(spark, small_dir)
    doubled = SurveyTables(t.cells, t.tract_list.unionByName(t.tract_list), t.state_codes, t.price_index)
    with pytest.raises(Exception, match="repeated key"):
        build_panel(doubled).write.format("noop").mode("overwrite").save()


def test_price_index_without_2010_fails(spark, small_dir):
    t = SurveyTables.load(spark, small_dir)
    broken = SurveyTables(t.cells, t.tract_list, t.state_codes, t.price_index.where("year <> 2010"))
    with pytest.raises(ValueError, match="base year"):
        build_panel(broken)


def test_price_index_with_repeated_year_fails(spark, small_dir):
    t = SurveyTables.load(spark, small_dir)
    broken = SurveyTables(t.cells, t.tract_list, t.state_codes, t.price_index.unionByName(t.price_index.limit(1)))
    with pytest.raises(ValueError, match="repeated year"):
        build_panel(broken)


def test_adjusted_medians_use_the_unrounded_value(spark):
    from tractpanel.operators.measures import wide_measures
    from tractpanel.catalog import Catalog

    cat = Catalog((DEFAULT_CATALOG["median_income"],))
    cells = spark.createDataFrame([("A", 2023, "B19013_001", 100499.0, 10.0)], "GEOID string, year int, variable string, estimate double, moe double")
    ratios = spark.createDataFrame([(2023, 329.8 / 463.3)], "year int, ratio double")
    r = wide_measures(cells, cat, ratios=ratios, formatted=True).first()
    assert r["median_income"] == 100000.0
    assert r["median_income_2010adj"] == float(f"{100499.0 * 329.8 / 463.3:.3g}")


def test_measures_are_null_before_their_first_year(spark, mid_dir):
    flat = build_panel(SurveyTables.load(spark, mid_dir))
    early = flat.where((F.col("year") < 2016) & F.col("fraction_lesh").isNotNull()).count()
    assert early == 0


def test_dictionary_describes_every_non_margin_column(spark, small_dir):
    d = jobs.data_dictionary(spark, small_dir).orderBy("position").collect()
    assert len(d) == 33
    names = [r["variable_name"] for r in d]
    assert names == [c for c in build_panel(SurveyTables.load(spark, small_dir)).columns if not c.endswith("_moe")]
    text = {r["variable_name"]: (r["description"] or "") for r in d}
    assert "2012" in text["fraction_insured"] and "2012" in text["fraction_hs"]
    assert "2011" in text["fraction_employment"] and "2011" in text["fraction_housing_renters"]
    assert "2016" in text["fraction_lesh"]
    assert "2010 dollars" in text["median_income_2010adj"]
    assert all(r["title"] for r in d)
