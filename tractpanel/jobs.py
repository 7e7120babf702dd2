"""Ready-to-run jobs over a tables folder.

Each job takes a SparkSession and the folder holding the input tables
(``<table>.parquet`` each) and returns a DataFrame. Jobs that store data
write below the session's shared checkpoint folder (see
:func:`tractpanel.session.work_dir`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractpanel.catalog import DEFAULT_CATALOG, Catalog, catalog_from_frame, dictionary_frame
from tractpanel.operators import cells as cell_ops
from tractpanel.operators import geography as geo
from tractpanel.operators.inflation import rebase_price_index as _rebase_price_index
from tractpanel.operators.measures import complete_on_spine, wide_measures
from tractpanel.operators.geography import spine_years
from tractpanel.streaming.latest_cells import merge_latest, start_latest_cells
from tractpanel.streaming.panel_updates import PanelStore, start_panel_updates
from tractpanel.plans import analysis, areas, extracts, indices, panel, publish, segregation, series, small_areas
from tractpanel.session import run_dir
from tractpanel.sources import package as pkg
from tractpanel.sources import tables as src
from tractpanel.sources.wide import distinct_wide_rows, unpivot_wide

# --------------------------------------------------------------------------
# Cells
# --------------------------------------------------------------------------


def clean_survey_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean, current row per tract, year and cell code."""
    return cell_ops.clean_survey_cells(src.read_survey_cells(spark, tables_dir))


def select_survey_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the catalog's cells, for 2010-2023 and the in-scope states, exactly as stored."""
    states = geo.in_scope_state_codes(src.read_state_codes(spark, tables_dir))
    codes = catalog_from_frame(src.read_recipe_cells(spark, tables_dir)).codes
    return src.select_survey_cells(
        src.read_survey_cells(spark, tables_dir),
        years=range(2010, 2024),
        state_codes=states,
        variables=codes,
    )


def _catalog_cells(spark: SparkSession, tables_dir: str, catalog: Catalog) -> DataFrame:
    """Clean cells of the catalog's codes and years; both filters reach the scan."""
    years = range(catalog.first_year, catalog.last_year + 1)
    return cell_ops.clean_survey_cells(src.select_survey_cells(src.read_survey_cells(spark, tables_dir), years, variables=catalog.codes))


def tag_cells_by_recipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean cell labelled with every catalog measure it feeds and its role there."""
    catalog = catalog_from_frame(src.read_recipe_cells(spark, tables_dir))
    return cell_ops.tag_cells_by_recipe(_catalog_cells(spark, tables_dir, catalog), catalog.to_frame(spark))


def attach_denominator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each share numerator cell with its measure's total for the same tract and year."""
    catalog = catalog_from_frame(src.read_recipe_cells(spark, tables_dir))
    return cell_ops.attach_denominator(_catalog_cells(spark, tables_dir, catalog), catalog.to_frame(spark))


DEFAULT_AS_OF = dt.datetime(2019, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def cells_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The clean cells as published up to ``as_of`` (default: the end of 2019, UTC)."""
    return cell_ops.cells_as_of(src.read_survey_cells(spark, tables_dir), as_of)


def restated_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells published more than once, with first and latest values."""
    return cell_ops.restated_cells(src.read_survey_cells(spark, tables_dir))


def suppression_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppressed or missing values by year, survey table, field and code."""
    return cell_ops.suppression_summary(src.read_survey_cells(spark, tables_dir))


def unpivot_wide_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide extract as long cell rows, one per distinct wide row and code."""
    return unpivot_wide(distinct_wide_rows(src.read_extract_wide(spark, tables_dir)))


# --------------------------------------------------------------------------
# Geography and lookups
# --------------------------------------------------------------------------


def in_scope_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct states in scope (territories left out)."""
    return geo.in_scope_states(src.read_state_codes(spark, tables_dir))


def tract_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope tracts of both boundary vintages."""
    return panel.build_spine(panel.SurveyTables.load(spark, tables_dir))


def orphan_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract-years with survey data but no place in the spine, and why."""
    t = panel.SurveyTables.load(spark, tables_dir)
    return geo.orphan_cells(t.cells, panel.build_spine(t), t.tract_list)


def tract_vintage_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, tracts listed in one boundary vintage only or in both."""
    return geo.tract_vintage_overlap(src.read_tract_list(spark, tables_dir))


def rebase_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price index with its 2010 level and the deflator ratio to 2010 dollars."""
    return _rebase_price_index(src.read_price_index(spark, tables_dir), 2010, strict=True)


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and description of each non-margin panel column."""
    catalog = catalog_from_frame(src.read_recipe_cells(spark, tables_dir))
    return dictionary_frame(spark, catalog)


# --------------------------------------------------------------------------
# Measures
# --------------------------------------------------------------------------


def _measure(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return panel.measure_table(panel.SurveyTables.load(spark, tables_dir), name)

    job.__name__ = name
    m = DEFAULT_CATALOG[name]
    job.__doc__ = f"{name} and its 95% margin per spine tract and year from {m.first_year}, unrounded."
    return job


fraction_poverty = _measure("fraction_poverty")
n_children_lt18 = _measure("n_children_lt18")
n_household_lt18 = _measure("n_household_lt18")
fraction_insured = _measure("fraction_insured")
fraction_snap = _measure("fraction_snap")
fraction_fam_nospouse = _measure("fraction_fam_nospouse")
fraction_employment = _measure("fraction_employment")
n_housing_units = _measure("n_housing_units")
median_home_value = _measure("median_home_value")
fraction_housing_renters = _measure("fraction_housing_renters")
median_rent_to_income_percentage = _measure("median_rent_to_income_percentage")
fraction_high_rent = _measure("fraction_high_rent")
fraction_conditions = _measure("fraction_conditions")
fraction_builtbf1970 = _measure("fraction_builtbf1970")
fraction_vacant = _measure("fraction_vacant")
fraction_nhl = _measure("fraction_nhl")
fraction_nhl_w = _measure("fraction_nhl_w")
fraction_nhl_b = _measure("fraction_nhl_b")
fraction_nhl_o = _measure("fraction_nhl_o")
fraction_hl = _measure("fraction_hl")
fraction_hl_w = _measure("fraction_hl_w")
fraction_hl_b = _measure("fraction_hl_b")
fraction_hl_o = _measure("fraction_hl_o")
fraction_lesh = _measure("fraction_lesh")
median_income = _measure("median_income")
fraction_hs = _measure("fraction_hs")


def catalog_measures_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog measure per spine tract and year, long form, driven by the catalog table."""
    t = panel.SurveyTables.load(spark, tables_dir)
    catalog = catalog_from_frame(src.read_recipe_cells(spark, tables_dir))
    return analysis.catalog_measures_long(t, catalog)


def measure_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog measure per spine tract-year with its coefficient of variation and reliability band."""
    return analysis.measure_reliability(catalog_measures_long(spark, tables_dir))


# --------------------------------------------------------------------------
# Panel
# --------------------------------------------------------------------------


def measure_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted panel in map form (value and margin maps per tract-year)."""
    return panel.to_map_form(panel.build_panel(panel.SurveyTables.load(spark, tables_dir)))


def measure_panel_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted flat 61-column panel."""
    return panel.build_panel(panel.SurveyTables.load(spark, tables_dir))


def merge_measure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All measures joined per tract-year at full precision, in map form."""
    return panel.to_map_form(panel.unformatted_panel(panel.SurveyTables.load(spark, tables_dir)))


def panel_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The formatted panel rebuilt from the cells published up to ``as_of``."""
    return panel.to_map_form(panel.build_panel(panel.SurveyTables.load(spark, tables_dir), as_of=as_of))


def panel_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted panel as one row per tract, year and measure."""
    return panel.panel_long(panel.build_panel(panel.SurveyTables.load(spark, tables_dir)))


def measure_null_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and panel column: panel rows and rows where the column is NULL."""
    return analysis.measure_null_coverage(measure_panel_flat(spark, tables_dir), DEFAULT_CATALOG)


def panel_property_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the panel's stated properties (zero means it holds)."""
    t = panel.SurveyTables.load(spark, tables_dir)
    spine = panel.build_spine(t)
    flat = panel.build_panel(t, spine=spine)
    return analysis.panel_property_checks(flat, spine_years(spine, range(2010, 2024)), DEFAULT_CATALOG)


def measure_change_between_years(spark: SparkSession, tables_dir: str, y0: int = 2014, y1: int = 2019) -> DataFrame:
    """Change of each measure between two years of one vintage, with its margin and significance."""
    return series.measure_change_between_years(panel.SurveyTables.load(spark, tables_dir), DEFAULT_CATALOG, y0, y1)


def measure_trend_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measure compared between all pairs of survey periods of one vintage that share no year."""
    return series.measure_trend_significance(panel.SurveyTables.load(spark, tables_dir))


def unusual_tract_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which a tract's measure breaks away from its own trend by more than its margin."""
    return series.unusual_tract_years(panel.SurveyTables.load(spark, tables_dir))


def tract_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tract's rank on every measure among the people of the nation and of its state."""
    return small_areas.tract_percentiles(panel.SurveyTables.load(spark, tables_dir))


def smoothed_tract_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract shares of the catalog table drawn towards their county's by their margins of error."""
    catalog = catalog_from_frame(src.read_recipe_cells(spark, tables_dir))
    return small_areas.smoothed_tract_shares(panel.SurveyTables.load(spark, tables_dir), catalog)


def reliable_tract_groups(spark: SparkSession, tables_dir: str, measure: str = "fraction_poverty", target: float = 0.12) -> DataFrame:
    """Neighbouring tracts joined into groups just large enough for a reliable share."""
    return small_areas.reliable_tract_groups(panel.SurveyTables.load(spark, tables_dir), measure, target)


def tract_deprivation_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One deprivation index per tract and year from six measures, 0 least and 1 most deprived."""
    return indices.tract_deprivation_index(panel.SurveyTables.load(spark, tables_dir))


def tract_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six neighbourhood types of tract-years, comparable over the years."""
    return indices.tract_types(panel.SurveyTables.load(spark, tables_dir))


def rebase_dollar_medians(spark: SparkSession, tables_dir: str, base_year: int = 2010) -> DataFrame:
    """Tract dollar medians with their value in ``base_year`` prices."""
    t = panel.SurveyTables.load(spark, tables_dir)
    medians = DEFAULT_CATALOG.select(["median_income", "median_home_value"])
    ys = panel.panel_years(medians)
    wide = wide_measures(panel.panel_cells(t.cells, medians, ys), medians)
    completed = complete_on_spine(spine_years(panel.build_spine(t), ys), wide)
    ratios = _rebase_price_index(t.price_index, base_year, strict=False).select("year", "ratio")
    joined = completed.join(ratios, "year", "left")
    return joined.select(
        "census_tract_id",
        "census_tract_vintage",
        "year",
        "median_income",
        (F.col("median_income") * F.col("ratio")).alias("median_income_real"),
        "median_home_value",
        (F.col("median_home_value") * F.col("ratio")).alias("median_home_value_real"),
        "ratio",
    )


# --------------------------------------------------------------------------
# Areas
# --------------------------------------------------------------------------


def geography_rollup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County and state sums of tract counts with the margins of the sums."""
    return areas.geography_rollup_counts(panel.SurveyTables.load(spark, tables_dir))


def area_share_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County and state shares from tract numerators and totals, with margins."""
    return areas.area_share_measures(panel.SurveyTables.load(spark, tables_dir))


def county_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted county-by-year panel of every count and share measure with its margin."""
    return areas.area_panel(panel.SurveyTables.load(spark, tables_dir), "county")


def state_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted state-by-year panel of every count and share measure with its margin."""
    return areas.area_panel(panel.SurveyTables.load(spark, tables_dir), "state")


def county_segregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly two population groups are spread over each county's tracts, per year."""
    return segregation.county_segregation(segregation.group_counts(panel.SurveyTables.load(spark, tables_dir)))


def simulated_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county segregation index with a margin of error from simulated sampling errors."""
    return segregation.simulated_margins(segregation.group_counts(panel.SurveyTables.load(spark, tables_dir)))


def suppression_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current cells with a suppressed or missing estimate or margin, per state, year and table."""
    return cell_ops.suppression_rate_by_state(src.read_survey_cells(spark, tables_dir))


def state_income_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate spread of tract median household income per state and year."""
    return areas.state_income_quantiles(panel.SurveyTables.load(spark, tables_dir))


# --------------------------------------------------------------------------
# Wide extract
# --------------------------------------------------------------------------


def housing_measures_from_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Housing and income measures computed from the wide extract."""
    t = panel.SurveyTables.load(spark, tables_dir)
    return extracts.housing_measures_from_wide(src.read_extract_wide(spark, tables_dir), t)


def reconcile_wide_and_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide extract compared with the long cells for the cells both deliver."""
    return extracts.reconcile_wide_and_long(src.read_extract_wide(spark, tables_dir), src.read_survey_cells(spark, tables_dir))


# --------------------------------------------------------------------------
# Storage: validation, packages, streams
# --------------------------------------------------------------------------


def quarantine_invalid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write passing raw rows to a clean table and failing rows, with reasons, to a quarantine table.

    Returns the quarantined rows as stored.
    """
    out = run_dir(spark, "checked-cells")
    checked = cell_ops.check_cells(src.read_survey_cells(spark, tables_dir))
    _passed, quarantined = cell_ops.write_checked_cells(checked, out)
    return spark.read.schema(checked.schema).parquet(quarantined).select(*checked.columns)


PACKAGE_PROPERTIES = {
    "name": "tract_survey_measures",
    "title": "Tract survey measures",
    "homepage": "",
    "description": "Census tract by year panel of survey measures, 2010-2023, with 95% margins of error",
}


def publish_panel_package(spark: SparkSession, tables_dir: str, version: str = "1.0.0") -> DataFrame:
    """Store the panel as a versioned package in a new folder; rows written per year."""
    props = PACKAGE_PROPERTIES
    return publish.publish_panel_package(
        panel.SurveyTables.load(spark, tables_dir),
        run_dir(spark, "packages"),
        props["name"],
        props["title"],
        version,
        props["homepage"],
        props["description"],
    )


def read_panel_package(spark: SparkSession, package_path: str, version: str) -> DataFrame:
    """A stored package's panel in map form; fails on a missing manifest or another version."""
    return panel.to_map_form(pkg.read_package(spark, package_path, version).panel)


def stream_latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the survey cells into a latest-value table; the final table after the whole input."""
    out = run_dir(spark, "latest-cells")
    q = start_latest_cells(spark, src.table_path(tables_dir, "survey_cells"), f"{out}/changes", f"{out}/checkpoint")
    q.awaitTermination()
    return merge_latest(spark, f"{out}/changes", f"{out}/table")


def stream_panel_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a stored panel current from the survey cells read as a stream; its final state in map form."""
    out = run_dir(spark, "panel-updates")
    store = PanelStore(panel.SurveyTables.load(spark, tables_dir), f"{out}/store")
    q = start_panel_updates(store, src.table_path(tables_dir, "survey_cells"), f"{out}/checkpoint")
    q.awaitTermination()
    return panel.to_map_form(store.read())
