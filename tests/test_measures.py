"""The measure engine on small hand-built cells, including odd rows."""

from __future__ import annotations

import math

import pytest

from tractpanel.catalog import Catalog, Measure
from tractpanel.operators.measures import long_measure_values, wide_measures

CELLS = "GEOID string, year int, variable string, estimate double, moe double"

SUM = Measure("n_kids", "count_sum", ("T_001", "T_002", "T_003"), "T_000", total_output="n_all")
SHARE_SUM = Measure("fraction_kids", "share_sum", ("T_001", "T_002", "T_003"), "T_000")
PAIR = Measure("n_pair", "count_pair", ("P_002",), "P_001", total_output="n_pairs")
DIRECT = Measure("median_x", "direct", ("M_001",))


def values(spark, rows, measure):
    cat = Catalog((measure,))
    df = spark.createDataFrame(rows, CELLS)
    return {
        (r["GEOID"], r["measure"]): r.asDict()
        for r in long_measure_values(df, cat).collect()
    }


def test_sum_and_moe_of_sum(spark):
    rows = [("A", 2015, "T_001", 10.0, 3.0), ("A", 2015, "T_002", 20.0, 4.0), ("A", 2015, "T_000", 100.0, 9.0)]
    v = values(spark, rows, SUM)[("A", "n_kids")]
    assert v["value"] == 30.0 and math.isclose(v["moe"], 5.0)
    assert v["total_value"] == 100.0 and v["total_moe"] == 9.0


def test_zero_cells_count_their_largest_margin_once(spark):
    rows = [("A", 2015, "T_001", 0.0, 9.0), ("A", 2015, "T_002", 0.0, 12.0), ("A", 2015, "T_003", 7.0, 5.0)]
    v = values(spark, rows, SUM)[("A", "n_kids")]
    assert v["value"] == 7.0 and math.isclose(v["moe"], 13.0)


def test_null_estimate_or_margin_makes_results_null(spark):
    rows = [("A", 2015, "T_001", 10.0, 3.0), ("A", 2015, "T_002", None, 4.0)]
    v = values(spark, rows, SUM)[("A", "n_kids")]
    assert v["value"] is None and v["moe"] is None
    rows = [("B", 2015, "T_001", 10.0, None), ("B", 2015, "T_002", 20.0, 4.0)]
    v = values(spark, rows, SUM)[("B", "n_kids")]
    assert v["value"] == 30.0 and v["moe"] is None


def test_total_alone_gives_no_measure(spark):
    rows = [("A", 2015, "T_000", 100.0, 9.0)]
    assert values(spark, rows, SUM) == {}


def test_share_of_zero_total_is_null(spark):
    rows = [("A", 2015, "T_001", 0.0, 3.0), ("A", 2015, "T_000", 0.0, 9.0)]
    v = values(spark, rows, SHARE_SUM)[("A", "fraction_kids")]
    assert v["value"] is None and v["moe"] is None


def test_share_uses_ratio_formula_when_needed(spark):
    rows = [("A", 2015, "T_001", 50.0, 3.0), ("A", 2015, "T_000", 100.0, 8.0)]
    v = values(spark, rows, SHARE_SUM)[("A", "fraction_kids")]
    assert v["value"] == 0.5 and math.isclose(v["moe"], 0.05)


def test_count_pair_and_direct(spark):
    rows = [("A", 2015, "P_002", 5.0, 2.0), ("A", 2015, "P_001", 50.0, 6.0), ("B", 2015, "P_001", 40.0, 6.0)]
    v = values(spark, rows, PAIR)
    assert v[("A", "n_pair")]["value"] == 5.0 and v[("A", "n_pair")]["total_value"] == 50.0
    assert ("B", "n_pair") not in v
    d = values(spark, [("A", 2015, "M_001", 123.0, None)], DIRECT)[("A", "median_x")]
    assert d["value"] == 123.0 and d["moe"] is None


def test_cells_outside_the_measure_years_are_ignored(spark):
    late = Measure("n_late", "direct", ("M_001",), first_year=2016)
    assert values(spark, [("A", 2015, "M_001", 1.0, 1.0)], late) == {}


def test_wide_form_puts_each_output_in_its_column(spark):
    rows = [
        ("A", 2015, "T_001", 10.0, 3.0),
        ("A", 2015, "T_000", 100.0, 9.0),
        ("A", 2015, "M_001", 7.0, 1.0),
    ]
    cat = Catalog((SUM, DIRECT))
    w = wide_measures(spark.createDataFrame(rows, CELLS), cat).first().asDict()
    assert w["n_kids"] == 10.0 and w["n_all"] == 100.0 and w["median_x"] == 7.0


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    from tractpanel.plans.panel import SurveyTables, unformatted_panel

    t = SurveyTables.load(spark, mid_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(map(tuple, unformatted_panel(t).collect()), key=lambda r: (r[0], r[1], r[2]))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    eight = sorted(map(tuple, unformatted_panel(t).collect()), key=lambda r: (r[0], r[1], r[2]))
    assert len(one) == len(eight)
    for a, b in zip(one, eight):
        assert a[:3] == b[:3]
        for x, y in zip(a[3:], b[3:]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("bad", [
    dict(name="x", shape="share", numerators=("A", "B"), total="T"),
    dict(name="x", shape="direct", numerators=("A",), total="T"),
    dict(name="x", shape="share_sum", numerators=("A",), total=None),
    dict(name="x", shape="share", numerators=("T",), total="T"),
])
def test_catalog_rejects_malformed_entries(bad):
    with pytest.raises(ValueError):
        Measure(**bad)
