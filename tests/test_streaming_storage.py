"""Streamed tables keep their rows when a batch is replayed, and size no longer decides what works."""

from __future__ import annotations

import datetime as dt
import os

from tests.tables import rows_by, survey_tables
from tractpanel import jobs
from tractpanel.catalog import catalog_from_frame
from tractpanel.functions.cleaning import Z_95
from tractpanel.functions.precision import truncate_count
from tractpanel.operators import cells as cell_ops
from tractpanel.plans.panel import SurveyTables, build_panel
from tractpanel.sources.schemas import SURVEY_CELLS_SCHEMA
from tractpanel.sources.tables import read_recipe_cells
from tractpanel.streaming.panel_updates import PanelStore
from pyspark.sql import functions as F

T0, T1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)


def cells(spark, *rows):
    """Made-up survey rows: (tract number, estimate, margin, release)."""
    full = [(f"010010{n:05d}", "01", 2015, "B17001_002", e, m, t) for n, e, m, t in rows]
    return spark.createDataFrame(full, SURVEY_CELLS_SCHEMA)


def values(df):
    return {int(r["GEOID"][-5:]): (r["estimate"], r["moe"]) for r in df.collect()}


def test_latest_release_rule_by_hand(spark):
    rows = cells(
        spark,
        (1, 5.0, 1.0, T0), (1, 4.0, 1.0, T1),  # the later release wins
        (2, 5.0, 1.0, T1), (2, 6.0, None, T1),  # then the larger estimate
        (3, 5.0, None, T1), (3, 5.0, -555555555.0, T1),  # then the larger margin, as stored
        (4, None, 9.0, T1), (4, -666666666.0, 1.0, T1),  # NULL is lowest
        (5, 7.0, 2.0, T0), (5, 7.0, 2.0, T0),  # repeats count once
    )
    got = cell_ops.latest_per_cell(rows)
    assert got.count() == 5
    assert values(got) == {1: (4.0, 1.0), 2: (6.0, None), 3: (5.0, -555555555.0), 4: (-666666666.0, 1.0), 5: (7.0, 2.0)}


def test_a_replayed_batch_leaves_the_panel_as_it_was(spark, scratch):
    tract, other = "01001000001", "02001000001"
    tables = survey_tables(spark, [], [(tract, 2019), (other, 2019)])
    poverty = [("B17001_002", 10.0), ("B17001_001", 40.0)]
    rows = [(t, t[:2], 2015, code, value, 1.0, T0) for t in (tract, other) for code, value in poverty]
    store = PanelStore(tables, scratch)
    store.initialise()
    store.apply_batch(spark.createDataFrame(rows, SURVEY_CELLS_SCHEMA), 0)
    restated = spark.createDataFrame([(tract, "01", 2015, "B17001_002", 20.0, 1.0, T1)], SURVEY_CELLS_SCHEMA)
    for _ in range(2):
        store.apply_batch(restated, 1)
        got = rows_by(store.read().where("fraction_poverty is not null"), "census_tract_id", "year")
        assert {k: r["fraction_poverty"] for k, r in got.items()} == {(tract, 2015): 0.5, (other, 2015): 0.25}
        assert store.read().count() == 20


def test_a_batch_computes_only_the_tract_years_that_it_touches(spark, scratch):
    tract = "01001000001"
    store = PanelStore(survey_tables(spark, [], [(tract, 2019)]), scratch)
    store.initialise()
    for number, year in enumerate((2015, 2016)):
        rows = [(tract, "01", year, code, value, 1.0, T0) for code, value in (("B17001_002", 10.0), ("B17001_001", 40.0))]
        store.apply_batch(spark.createDataFrame(rows, SURVEY_CELLS_SCHEMA), number)
        assert [r["year"] for r in spark.read.parquet(f"{store.panel}/batch={number}").collect()] == [year]
    assert [r["year"] for r in store.read().where("fraction_poverty = 0.25").orderBy("year").collect()] == [2015, 2016]


def test_quarantine_of_a_valid_extract_is_empty(spark, scratch):
    rows = cells(spark, (1, 5.0, 1.0, T0))
    rows.write.parquet(scratch + "/survey_cells.parquet")
    assert jobs.quarantine_invalid_cells(spark, scratch).count() == 0
    passed, _ = cell_ops.write_checked_cells(cell_ops.check_cells(rows), scratch + "/checked")
    assert spark.read.parquet(passed).dtypes == rows.dtypes


def test_catalog_codes_reach_the_scan(spark, small_dir, capsys):
    for job in (jobs.tag_cells_by_recipe, jobs.attach_denominator):
        job(spark, small_dir).explain("formatted")
        assert "In(variable" in capsys.readouterr().out


def test_a_measure_added_in_the_catalog_table(spark, small_dir):
    added = spark.createDataFrame(
        [
            ("fraction_female", "B01001_026", "numerator", "share", 2010, 2026, False, None, "Women", "Made up for this test"),
            ("fraction_female", "B01001_001", "total", "share", 2010, 2026, False, "n_people", None, None),
        ],
        "measure string, variable string, role string, shape string, first_year int, last_year int, deflate boolean, "
        "output_name string, title string, description string",
    )
    catalog = catalog_from_frame(read_recipe_cells(spark, small_dir).unionByName(added, allowMissingColumns=True))
    panel = build_panel(SurveyTables.load(spark, small_dir), catalog)
    got = panel.agg(F.max("year"), F.count_if(~F.col("n_people").eqNullSafe(F.col("n_pop")))).first()
    assert tuple(got) == (2023, 0)
    assert panel.schema["fraction_female"].metadata == {"title": "Women", "description": "Made up for this test"}


def test_margins_at_95_percent_are_kept(spark):
    from tractpanel.plans.panel import panel_cells
    from tractpanel.catalog import DEFAULT_CATALOG

    got = panel_cells(cells(spark, (1, 5.0, 1.5, T0)), DEFAULT_CATALOG, [2015], moe_z=Z_95)
    assert got.first()["moe"] == 1.5


def test_moments_are_utc_in_any_session(spark):
    rows = cells(spark, (1, 5.0, 1.0, T1))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [cell_ops.released_by(rows, text).count() for text in ("2020-12-31 23:59:59", "2021-01-01 00:00:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [0, 1]


def test_counts_beyond_32_bits_are_null(spark):
    assert [r[0] for r in spark.sql("select 3e9D x union all select -7.9D").select(truncate_count(F.col("x"))).collect()] == [None, -7]
