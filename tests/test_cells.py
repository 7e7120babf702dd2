"""Cell reshaping, lookups and audits on small tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from tests.tables import rows_by, survey_tables
from tractpanel.catalog import catalog_from_frame
from tractpanel.operators import cells as cell_ops
from tractpanel.operators import geography as geo
from tractpanel.plans.panel import build_spine
from tractpanel.sources.schemas import RECIPE_CELLS_SCHEMA, STATE_CODES_SCHEMA, SURVEY_CELLS_SCHEMA
from tractpanel.sources.tables import select_survey_cells
from tractpanel.sources.wide import distinct_wide_rows, unpivot_wide

OLD, NEW = dt.datetime(2018, 1, 1), dt.datetime(2021, 1, 1)
A, B = "01001000001", "02001000001"


def survey_rows(spark, *rows):
    """Rows (tract, year, code, estimate, margin, release) made up for a test."""
    return spark.createDataFrame([(t, t[:2], *rest) for t, *rest in rows], SURVEY_CELLS_SCHEMA)


def test_selected_cells_are_kept_as_stored(spark):
    kept = [(A, 2015, "B17001_002", -666666666.0, None, OLD)] * 2 + [(A, 2015, "B17001_002", 3.0, 1.0, NEW)]
    others = [(A, 2014, "B17001_002", 1.0, 1.0, OLD), (B, 2015, "B17001_002", 1.0, 1.0, OLD), (A, 2015, "b17001_002", 1.0, 1.0, OLD)]
    got = select_survey_cells(survey_rows(spark, *kept, *others), [2015], ["01"], ["B17001_002"])
    assert sorted((r["estimate"], r["moe"]) for r in got.collect()) == [(-666666666.0, None)] * 2 + [(3.0, 1.0)]
    assert select_survey_cells(survey_rows(spark, *kept, *others)).count() == 6


def test_wide_rows_become_one_row_per_code(spark):
    wide = spark.createDataFrame(
        [(A, "Tract 1", "01", 2015, 5.0, 1.0, None, -222222222.0, 9.0)] * 2 + [(B, "Tract 2", "02", 2015, 0.0, None, 7.0, 2.0, 9.0)],
        "GEOID string, NAME string, state_code string, year int, B25001_001E double, B25001_001M double, "
        "B25002_003E double, B25002_003M double, B99999_001E double",
    )
    got = unpivot_wide(distinct_wide_rows(wide))
    assert got.columns == ["GEOID", "state_code", "year", "variable", "estimate", "moe"]
    assert {k: (r["estimate"], r["moe"]) for k, r in rows_by(got, "GEOID", "variable").items()} == {
        (A, "B25001_001"): (5.0, 1.0),
        (A, "B25002_003"): (None, -222222222.0),
        (B, "B25001_001"): (0.0, None),
        (B, "B25002_003"): (7.0, 2.0),
    }  # B99999_001 has no margin column


def test_spine_holds_listed_tracts_of_states_in_scope(spark):
    states = [("01", "Alabama"), ("01", "Alabama"), ("66", "Guam"), ("67", "guam"), ("68", None)]
    names = spark.createDataFrame([(f"{s}{i:03}", s, "XX", n, f"{i:03}", "County") for i, (s, n) in enumerate(states)], STATE_CODES_SCHEMA)
    listed = [(A, 2019), (A, 2020), ("66001000001", 2019), ("67001000001", 2020), ("68001000001", 2019), ("69001000001", 2019), ("01001000002", 2010)]
    tables = replace(survey_tables(spark, [], listed), state_codes=names)
    assert sorted(map(tuple, geo.in_scope_states(names).collect()), key=str) == [("01", "Alabama"), ("67", "guam"), ("68", None)]
    assert set(rows_by(build_spine(tables), "census_tract_id", "census_tract_vintage")) == {
        (A, "2010"), (A, "2020"), ("67001000001", "2020"), ("68001000001", "2010"),
    }


def test_denominators_stand_beside_their_numerators(spark):
    recipe = [
        ("fraction_a", "B00001_002", "numerator", "share_sum", 2012, 2023, False, None),
        ("fraction_a", "B00001_003", "numerator", "share_sum", 2012, 2023, False, None),
        ("fraction_a", "B00001_001", "total", "share_sum", 2012, 2023, False, None),
        ("fraction_b", "B00001_003", "numerator", "share", 2010, 2023, False, None),
        ("fraction_b", "B00001_002", "total", "share", 2010, 2023, False, None),
        ("n_c", "B00001_002", "numerator", "count_sum", 2010, 2023, False, None),
        ("n_c", "B00001_001", "total", "count_sum", 2010, 2023, False, "n_all"),
    ]
    roles = catalog_from_frame(spark.createDataFrame(recipe, RECIPE_CELLS_SCHEMA)).to_frame(spark)
    clean = spark.createDataFrame(
        [
            (A, 2015, "B00001_001", 10.0, 1.0), (A, 2015, "B00001_002", 4.0, 2.0), (A, 2015, "B00001_003", None, 3.0),
            (A, 2011, "B00001_001", 20.0, 1.0), (A, 2011, "B00001_003", 5.0, 1.0),
            (B, 2015, "B00001_001", 30.0, 1.0),
        ],
        "GEOID string, year int, variable string, estimate double, moe double",
    )
    got = rows_by(cell_ops.attach_denominator(clean, roles), "GEOID", "year", "measure", "variable")
    assert {k: (r["estimate"], r["moe"], r["summary_est"], r["summary_moe"]) for k, r in got.items()} == {
        (A, 2015, "fraction_a", "B00001_002"): (4.0, 2.0, 10.0, 1.0),
        (A, 2015, "fraction_a", "B00001_003"): (None, 3.0, 10.0, 1.0),
        (A, 2015, "fraction_b", "B00001_003"): (None, 3.0, 4.0, 2.0),
        (A, 2011, "fraction_b", "B00001_003"): (5.0, 1.0, None, None),
    }


def test_restated_cells(spark):
    rows = survey_rows(
        spark,
        (A, 2015, "B00001_001", 1.0, 1.0, OLD), (A, 2015, "B00001_001", 2.0, 1.0, OLD), (A, 2015, "B00001_001", None, 1.0, NEW),
        (A, 2015, "B00001_002", 5.0, None, OLD), (A, 2015, "B00001_002", 5.0, None, NEW),
        (A, 2015, "B00001_003", 5.0, 1.0, OLD), (A, 2015, "B00001_003", 5.0, 1.0, OLD),
    )
    got = rows_by(cell_ops.restated_cells(rows), "variable")
    assert {k[0]: (r["n_versions"], r["first_estimate"], r["last_estimate"], r["changed"]) for k, r in got.items()} == {
        "B00001_001": (2, 2.0, None, True),
        "B00001_002": (2, 5.0, 5.0, False),
    }


def test_suppression_is_counted_over_current_cells(spark):
    rows = survey_rows(
        spark,
        (A, 2015, "B00001_001", -666666666.0, -222222222.0, OLD), (A, 2015, "B00001_001", 4.0, -222222222.0, NEW),
        (A, 2015, "B00001_002", None, 1.0, OLD), (B, 2015, "B00001_002", 3.0, 1.0, OLD),
    )
    summary = cell_ops.suppression_summary(rows)
    assert sorted(tuple(r) for r in summary.collect()) == [(2015, "B00001", "estimate", "null", 1), (2015, "B00001", "moe", "-222222222", 1)]
    rates = rows_by(cell_ops.suppression_rate_by_state(rows), "state_code")
    assert {k[0]: (r["n_cells"], r["estimate_unusable_rate"], r["moe_unusable_rate"]) for k, r in rates.items()} == {"01": (2, 0.5, 0.5), "02": (1, 0.0, 0.0)}


def test_orphans_and_vintages(spark):
    new, gone = "01001000002", "01001000003"
    tables = survey_tables(spark, [], [(A, 2019), (A, 2020), (new, 2020), (B, 2019)])
    spine = build_spine(tables).where("census_tract_id not like '02%'")  # as if state 02 were out of scope
    rows = survey_rows(
        spark,
        *((t, y, code, 1.0, 1.0, OLD) for t, y in ((A, 2015), (A, 2021), (new, 2015), (new, 2021), (B, 2015), (gone, 2021)) for code in ("B00001_001", "B00001_002", "B00001_002")),
    )
    got = rows_by(geo.orphan_cells(rows, spine, tables.tract_list), "GEOID", "year")
    assert {k: (r["n_cells"], r["reason"]) for k, r in got.items()} == {(new, 2015): (2, "not_listed"), (B, 2015): (2, "out_of_scope"), (gone, 2021): (2, "not_listed")}
    assert {tuple(r) for r in geo.tract_vintage_overlap(tables.tract_list).collect()} == {("01", 0, 1, 1), ("02", 1, 0, 0)}
