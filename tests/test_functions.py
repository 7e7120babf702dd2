"""Hand-worked cases for the column functions (cleaning, uncertainty, precision, geography)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tractpanel.functions import (
    moe_of_proportion,
    not_territory,
    null_suppressed,
    proportion,
    rescale_moe,
    round_decimals,
    signif,
    truncate_count,
    vintage_of_year,
)


def one_col(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_vintage_of_year(spark):
    assert one_col(spark, [2010, 2019, 2020, 2023], vintage_of_year, "int") == ["2010", "2010", "2020", "2020"]


def test_suppression_codes_become_null(spark):
    assert one_col(spark, [-666666666.0, 0.0, 12.0, -5.0, None], null_suppressed) == [None, 0.0, 12.0, -5.0, None]


def test_rescale_moe(spark):
    (a, b) = one_col(spark, [100.0, 10.0], rescale_moe)
    assert math.isclose(a, 119.14893617021276)
    assert math.isclose(b, 11.914893617021276)
    assert one_col(spark, [10.0], lambda c: truncate_count(rescale_moe(c)), "double") == [11]


@pytest.mark.parametrize(
    "x, expected",
    [(1 / 16, 0.062), (3 / 16, 0.188), (1 / 80, 0.013), (0.25, 0.25), (0.1234, 0.123), (0.9999, 1.0), (None, None)],
)
def test_round_decimals(spark, x, expected):
    assert one_col(spark, [x], round_decimals) == [expected]


@pytest.mark.parametrize(
    "x, expected",
    [
        (0.0, 0.0),
        (29.46, 29.5),
        (5412.0, 5410.0),
        (99950.0, 100000.0),
        (122500.0, 122000.0),
        (123500.0, 124000.0),
        (-5412.0, -5410.0),
        (None, None),
    ],
)
def test_signif(spark, x, expected):
    assert one_col(spark, [x], signif) == [expected]


def test_truncate_toward_zero(spark):
    assert one_col(spark, [11.9, -11.9, 0.4], truncate_count) == [11, -11, 0]


def proportion_row(spark, n, d, mn, md):
    df = spark.createDataFrame([(n, d, mn, md)], "n double, d double, mn double, md double")
    r = df.select(
        proportion(F.col("n"), F.col("d")).alias("p"),
        moe_of_proportion(F.col("n"), F.col("d"), F.col("mn"), F.col("md")).alias("m"),
    ).first()
    return r["p"], r["m"]


def test_proportion_and_moe(spark):
    p, m = proportion_row(spark, 50.0, 200.0, 20.0, 48.0)
    assert p == 0.25 and math.isclose(m, 0.08)
    p, m = proportion_row(spark, 50.0, 100.0, 3.0, 8.0)
    assert p == 0.5 and math.isclose(m, 0.05)
    p, m = proportion_row(spark, 50.0, 100.0, 4.0, 8.0)
    assert p == 0.5 and m == 0.0
    assert proportion_row(spark, 50.0, 0.0, 4.0, 8.0) == (None, None)
    assert proportion_row(spark, None, 10.0, 4.0, 8.0) == (None, None)


def test_territories_excluded_by_exact_name(spark):
    names = ["Guam", "Ohio", None, "guam", " Guam"]
    assert one_col(spark, names, not_territory, "string") == [False, True, True, True, True]


def test_coefficient_of_variation_and_bands(spark):
    from tractpanel.functions import coefficient_of_variation, reliability_class

    rows = [(100.0, 19.6), (100.0, 23.5), (100.0, 23.6), (100.0, 78.3), (-50.0, 98.0), (0.0, 5.0), (None, 5.0), (10.0, None)]
    df = spark.createDataFrame(rows, "value double, moe double")
    cv = coefficient_of_variation(F.col("value"), F.col("moe"))
    got = [(r[0], r[1]) for r in df.select(cv, reliability_class(cv)).collect()]
    expected_cv = [0.1, 23.5 / 1.96 / 100, 23.6 / 1.96 / 100, 78.3 / 1.96 / 100, 1.0, None, None, None]
    for (c, _), e in zip(got, expected_cv):
        assert (c is None and e is None) or math.isclose(c, e, rel_tol=1e-12)
    assert [g for _, g in got] == ["high", "high", "medium", "medium", "low", None, None, None]


def test_price_index_csv_reader_fails_on_malformed_lines(spark, scratch):
    import os

    from tractpanel.sources.tables import read_price_index_csv

    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as f:
        # Made-up index levels.
        f.write("year,annual_cpi\n2010,200.0\n2011,210.5\n")
    df = read_price_index_csv(spark, good)
    assert df.dtypes == [("year", "int"), ("annual_cpi", "double")]
    assert sorted(tuple(r) for r in df.collect()) == [(2010, 200.0), (2011, 210.5)]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("year,annual_cpi\n2010,200.0\ntwenty-eleven,210.5\n")
    with pytest.raises(Exception):
        read_price_index_csv(spark, bad).collect()


def test_price_ratio_join_and_adjustment(spark):
    from tractpanel.operators.inflation import adjust_for_inflation, join_price_ratio, rebase_price_index

    index = spark.createDataFrame([(2010, 200.0), (2015, 250.0)], "year int, annual_cpi double")
    ratios = rebase_price_index(index, 2010)
    df = spark.createDataFrame([(2010, 100.0), (2015, 100.0), (2030, 100.0), (2015, None)], "year int, v double")
    out = join_price_ratio(df, ratios).select("year", "v", adjust_for_inflation(F.col("v"), F.col("ratio")).alias("a"))
    got = sorted(((r["year"], r["v"], r["a"]) for r in out.collect()), key=lambda t: (t[0], t[1] is None))
    assert got == [(2010, 100.0, 100.0), (2015, 100.0, 80.0), (2015, None, None), (2030, 100.0, None)]


def test_format_by_prefix_covers_margins_and_adjusted_columns(spark):
    from tractpanel.functions import format_by_prefix

    df = spark.createDataFrame(
        [(0.12345, 0.0625, 12.9, -3.7, 123456.0, 7.25)],
        "fraction_x double, fraction_x_moe double, n_y double, n_y_moe double, median_z_2010adj double, other double",
    )
    r = format_by_prefix(df).first()
    assert r["fraction_x"] == 0.123 and r["fraction_x_moe"] == 0.062
    assert r["n_y"] == 12 and r["n_y_moe"] == -3
    assert r["median_z_2010adj"] == 123000.0 and r["other"] == 7.25
