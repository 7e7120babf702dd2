"""Data packages, incremental refresh, quarantine and streaming upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tractpanel.operators import cells as cell_ops
from tractpanel.plans import publish
from tractpanel.plans.panel import SurveyTables, build_panel
from tractpanel.sources import package as pkg
from tractpanel.sources.tables import read_survey_cells
from tractpanel.streaming.panel_updates import PanelStore, start_panel_updates

PROPS = dict(name="panel", title="Panel", homepage="https://example.org", description="test package")


def _publish(spark, tables_dir, root, version="1.0.0", years=None):
    t = SurveyTables.load(spark, tables_dir)
    publish.publish_panel_package(t, root, version=version, years=years, **PROPS)
    return pkg.package_dir(root, PROPS["name"], version)


def test_package_round_trip(spark, small_dir, scratch):
    path = _publish(spark, small_dir, scratch)
    loaded = pkg.read_package(spark, path, "1.0.0")
    expected = build_panel(SurveyTables.load(spark, small_dir))
    assert loaded.panel.columns == expected.columns
    assert loaded.panel.dtypes == expected.dtypes
    assert loaded.panel.exceptAll(expected).count() == 0 and expected.exceptAll(loaded.panel).count() == 0
    assert loaded.properties == {**PROPS, "version": "1.0.0"}
    assert loaded.panel.schema["year"].metadata["title"] == "Year"
    assert set(loaded.manifest["fingerprint"]) == {"price_index", "spine", "catalog"}
    assert len(loaded.manifest["dictionary"]) == 33


def test_package_version_and_manifest_are_checked(spark, small_dir, scratch):
    path = _publish(spark, small_dir, scratch)
    with pytest.raises(ValueError):
        pkg.read_package(spark, path, "2.0.0")
    with pytest.raises(FileNotFoundError):
        pkg.read_package(spark, os.path.join(scratch, "nothing-here"), "1.0.0")
    with pytest.raises(Exception):
        _publish(spark, small_dir, scratch)


def test_refresh_computes_only_missing_years(spark, small_dir, scratch):
    path = _publish(spark, small_dir, scratch, years=range(2010, 2014))
    t = SurveyTables.load(spark, small_dir)
    before = {
        f for d, _, fs in os.walk(os.path.join(path, "year=2011")) for f in fs if f.endswith(".parquet")
    }
    refreshed = publish.refresh_missing_years(t, path, {**PROPS, "version": "1.0.0"})
    after = {f for d, _, fs in os.walk(os.path.join(path, "year=2011")) for f in fs if f.endswith(".parquet")}
    assert before == after
    full = build_panel(t)
    assert refreshed.panel.exceptAll(full).count() == 0 and full.exceptAll(refreshed.panel).count() == 0
    assert refreshed.manifest["years"] == list(range(2010, 2024))


def test_refresh_rebuilds_everything_when_inputs_change(spark, small_dir, scratch):
    path = _publish(spark, small_dir, scratch)
    old = pkg.read_manifest(spark, path)["fingerprint"]
    t = SurveyTables.load(spark, small_dir)
    changed = SurveyTables(t.cells, t.tract_list, t.state_codes, t.price_index.withColumn("annual_cpi", F.col("annual_cpi") + 1))
    refreshed = publish.refresh_missing_years(changed, path, {**PROPS, "version": "1.0.0"})
    full = build_panel(changed)
    assert refreshed.panel.exceptAll(full).count() == 0
    assert refreshed.manifest["fingerprint"]["price_index"] != old["price_index"]
    assert refreshed.manifest["fingerprint"]["spine"] == old["spine"]


def test_quarantine_splits_rows_once(spark, odd_dir, scratch):
    raw = read_survey_cells(spark, odd_dir)
    checked = cell_ops.check_cells(raw)
    passed, quarantined = cell_ops.write_checked_cells(checked, os.path.join(scratch, "checked"))
    n_pass = spark.read.parquet(passed).count()
    n_fail = spark.read.parquet(quarantined).count()
    assert n_pass + n_fail == raw.count()
    reasons = {r[0] for r in spark.read.parquet(quarantined).select("reason").distinct().collect()}
    assert "state_mismatch" in reasons and "null_value" in reasons


def test_check_order_and_whole_value_patterns(spark):
    import datetime as dt

    from tractpanel.sources.schemas import SURVEY_CELLS_SCHEMA

    t = dt.datetime(2020, 1, 1)
    # Made-up rows, one per check, in the order the checks run.
    rows = [
        ("01001020100", "01", 2015, "B17001_002", 5.0, 2.0, t, None),
        ("01001020100\n", "01", 2015, "B17001_002", 5.0, 2.0, t, "bad_geoid"),
        ("0100102010", "01", 2015, "B17001_002", 5.0, 2.0, t, "bad_geoid"),
        ("02001020100", "01", 2015, "B17001_002", 5.0, 2.0, t, "state_mismatch"),
        ("01001020100", "01", 2009, "B17001_002", None, 2.0, t, "bad_year"),
        ("01001020100", "01", 2015, "B17001_002\n", 5.0, 2.0, t, "bad_variable"),
        ("01001020100", "01", 2015, "b17001_002", 5.0, 2.0, t, "bad_variable"),
        ("01001020100", "01", 2015, "B17001_002", None, -5.0, t, "null_value"),
        ("01001020100", "01", 2015, "B17001_002", -5.0, 2.0, t, "negative_value"),
        ("01001020100", "01", 2015, "B17001_002", -666666666.0, -222222222.0, t, None),
        ("01001020100", "01", 2015, "B17001_002", 0.0, 0.0, t, None),
    ]
    raw = spark.createDataFrame([r[:-1] for r in rows], SURVEY_CELLS_SCHEMA)
    got = [r["reason"] for r in cell_ops.check_cells(raw).collect()]
    assert got == [r[-1] for r in rows]


def _split_by_release(spark, tables_dir, folder, parts=4):
    """Write the survey cells as several files in release order, to arrive as separate batches."""
    cells = read_survey_cells(spark, tables_dir)
    ranked = cells.withColumn("part", F.ntile(parts).over(Window.orderBy("released_at")))
    for i in range(1, parts + 1):
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"batch={i}"))
    return [os.path.join(folder, f"batch={i}") for i in range(1, parts + 1)]


def _land(spark, batch_dir, source):
    df = spark.read.parquet(batch_dir)
    df.drop("batch").coalesce(1).write.mode("append").parquet(source)


def test_stream_panel_updates_match_the_full_build(spark, small_dir, scratch):
    batches = _split_by_release(spark, small_dir, os.path.join(scratch, "batches"), parts=3)
    source, ck = os.path.join(scratch, "source"), os.path.join(scratch, "checkpoint")
    t = SurveyTables.load(spark, small_dir)
    store = PanelStore(t, os.path.join(scratch, "store"))
    for b in reversed(batches):
        _land(spark, b, source)
        start_panel_updates(store, source, ck).awaitTermination()
    full = build_panel(t)
    got = store.read()
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_diff_panels_reports_each_change(spark):
    schema = "census_tract_id string, census_tract_vintage string, year int, fraction_x double, n_y int"
    # Made-up rows: one unchanged, one changed in both columns (one to NULL), one removed, one added.
    old = spark.createDataFrame(
        [("01", "2010", 2015, 0.5, 10), ("02", "2010", 2015, 0.25, 7), ("03", "2010", 2015, None, 1)], schema
    )
    new = spark.createDataFrame(
        [("01", "2010", 2015, 0.5, 10), ("02", "2010", 2015, None, 8), ("04", "2020", 2021, 0.1, 2)], schema
    )
    got = sorted(
        (tuple(r) for r in publish.diff_panels(old, new).collect()), key=lambda t: (t[0], t[3] or "")
    )
    assert got == [
        ("02", "2010", 2015, "fraction_x", 0.25, None, "changed"),
        ("02", "2010", 2015, "n_y", 7.0, 8.0, "changed"),
        ("03", "2010", 2015, None, None, None, "removed"),
        ("04", "2020", 2021, None, None, None, "added"),
    ]
    assert publish.diff_panels(new, new).count() == 0
