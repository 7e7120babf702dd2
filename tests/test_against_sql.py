"""Every query with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_over, mismatches
from tractpanel import jobs
from tractpanel.operators import cells_sql
from tractpanel.plans import panel_sql

CASES = {
    "clean_survey_cells": (jobs.clean_survey_cells, panel_sql.CLEAN_SURVEY_CELLS_SQL),
    "cells_as_of": (jobs.cells_as_of, panel_sql.CELLS_AS_OF_SQL),
    "rebase_price_index": (jobs.rebase_price_index, panel_sql.REBASE_PRICE_INDEX_SQL),
    "tract_spine": (jobs.tract_spine, panel_sql.TRACT_SPINE_SQL),
    "in_scope_states": (jobs.in_scope_states, panel_sql.IN_SCOPE_STATES_SQL),
    "measure_panel": (jobs.measure_panel, panel_sql.MEASURE_PANEL_SQL),
    "merge_measure_tables": (jobs.merge_measure_tables, panel_sql.MERGE_MEASURE_TABLES_SQL),
    "panel_as_of": (jobs.panel_as_of, panel_sql.PANEL_AS_OF_SQL),
    "panel_long": (jobs.panel_long, panel_sql.PANEL_LONG_SQL),
    "measure_null_coverage": (jobs.measure_null_coverage, panel_sql.MEASURE_NULL_COVERAGE_SQL),
    "rebase_dollar_medians": (jobs.rebase_dollar_medians, panel_sql.REBASE_DOLLAR_MEDIANS_SQL),
    "catalog_measures_long": (jobs.catalog_measures_long, panel_sql.CATALOG_MEASURES_LONG_SQL),
    "geography_rollup_counts": (jobs.geography_rollup_counts, panel_sql.GEOGRAPHY_ROLLUP_COUNTS_SQL),
    "area_share_measures": (jobs.area_share_measures, panel_sql.AREA_SHARE_MEASURES_SQL),
    "measure_change_between_years": (jobs.measure_change_between_years, panel_sql.MEASURE_CHANGE_BETWEEN_YEARS_SQL),
    "panel_property_checks": (jobs.panel_property_checks, panel_sql.PANEL_PROPERTY_CHECKS_SQL),
    "stream_latest_cells": (jobs.stream_latest_cells, cells_sql.STREAM_LATEST_CELLS_SQL),
    "stream_panel_updates": (jobs.stream_panel_updates, panel_sql.MEASURE_PANEL_SQL),
    "publish_panel_package": (jobs.publish_panel_package, cells_sql.PUBLISH_PANEL_PACKAGE_SQL),
    "unpivot_wide_extract": (jobs.unpivot_wide_extract, cells_sql.UNPIVOT_WIDE_EXTRACT_SQL),
    "select_survey_cells": (jobs.select_survey_cells, cells_sql.SELECT_SURVEY_CELLS_SQL),
    "tag_cells_by_recipe": (jobs.tag_cells_by_recipe, cells_sql.TAG_CELLS_BY_RECIPE_SQL),
    "attach_denominator": (jobs.attach_denominator, cells_sql.ATTACH_DENOMINATOR_SQL),
    "restated_cells": (jobs.restated_cells, cells_sql.RESTATED_CELLS_SQL),
    "suppression_summary": (jobs.suppression_summary, cells_sql.SUPPRESSION_SUMMARY_SQL),
    "quarantine_invalid_cells": (jobs.quarantine_invalid_cells, cells_sql.QUARANTINE_INVALID_CELLS_SQL),
    "reconcile_wide_and_long": (jobs.reconcile_wide_and_long, cells_sql.RECONCILE_WIDE_AND_LONG_SQL),
    "housing_measures_from_wide": (jobs.housing_measures_from_wide, cells_sql.HOUSING_MEASURES_FROM_WIDE_SQL),
    "orphan_cells": (jobs.orphan_cells, cells_sql.ORPHAN_CELLS_SQL),
    "tract_vintage_overlap": (jobs.tract_vintage_overlap, cells_sql.TRACT_VINTAGE_OVERLAP_SQL),
    "county_panel": (jobs.county_panel, panel_sql.COUNTY_PANEL_SQL),
    "state_panel": (jobs.state_panel, panel_sql.STATE_PANEL_SQL),
    "measure_reliability": (jobs.measure_reliability, panel_sql.MEASURE_RELIABILITY_SQL),
    "suppression_rate_by_state": (jobs.suppression_rate_by_state, cells_sql.SUPPRESSION_RATE_BY_STATE_SQL),
}
CASES.update({name: (getattr(jobs, name), sql) for name, sql in panel_sql.MEASURE_SQL.items()})

# The odd tables add NULLs, repeated rows, restatements that tie on release
# time and repeated keys; the core queries are checked on them too.
ODD_CASES = [
    "clean_survey_cells",
    "measure_panel",
    "merge_measure_tables",
    "restated_cells",
    "suppression_summary",
    "quarantine_invalid_cells",
    "orphan_cells",
    "reconcile_wide_and_long",
    "area_share_measures",
    "county_panel",
    "suppression_rate_by_state",
    "fraction_hs",
    "n_children_lt18",
    "tract_spine",
    "in_scope_states",
    "select_survey_cells",
    "tag_cells_by_recipe",
    "attach_denominator",
    "cells_as_of",
    "unpivot_wide_extract",
    "housing_measures_from_wide",
    "tract_vintage_overlap",
    "rebase_price_index",
    "geography_rollup_counts",
    "measure_change_between_years",
    "panel_long",
    "state_panel",
    "measure_reliability",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert mismatches(job(spark, small_dir), duckdb_over(small_dir), sql) == []


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert mismatches(job(spark, odd_dir), duckdb_over(odd_dir), sql) == []
