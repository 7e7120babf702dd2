"""Analyses of tract measures compared with plain Python over the same measure values, and with rows worked out by hand."""

from __future__ import annotations

import math
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from tests.tables import rows_by, survey_tables
from tractpanel import jobs
from tractpanel.functions.cleaning import Z_90, Z_95
from tractpanel.operators.ordering import running_total
from tractpanel.plans import boundaries, indices, segregation, series, small_areas, suppressed

TO_95 = Z_95 / Z_90
KEY = ("census_tract_id", "census_tract_vintage", "year", "measure")


def close(a, b, rel=1e-9):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


@pytest.fixture(scope="module")
def measures(spark, mid_dir):
    """Every tract measure's (value, moe) by tract, vintage, year and name."""
    return {tuple(r[k] for k in KEY): (r["value"], r["moe"]) for r in jobs.catalog_measures_long(spark, mid_dir).collect()}


def test_running_total_spans_partitions(spark):
    rows = [(g, i, (i * 7) % 5) for g in ("a", "b") for i in range(1000)]
    got = running_total(spark.createDataFrame(rows, "g string, i int, x int").repartition(5), ["g"], "i", "x", "sum")
    sums = np.cumsum([(i * 7) % 5 for i in range(1000)])
    assert sorted(map(tuple, got.select("g", "i", "sum").collect())) == [(g, i, int(sums[i])) for g in ("a", "b") for i in range(1000)]


def test_running_total_of_ties_and_parts_of_a_group(spark):
    rows = [("a", 1, "x", 5), ("a", 1, "y", 6), ("a", 2, "x", 7), ("b", 0, "x", 8)]
    got = running_total(spark.createDataFrame(rows, "g string, i int, h string, x int"), ["g"], "i", "x", "sum", {"own": "h"}, ties=True)
    assert sorted(tuple(r)[3:] for r in got.collect()) == [(5, 11, 5), (6, 11, 6), (7, 18, 12), (8, 8, 8)]
    twice = running_total(spark.createDataFrame([("a", 1, 1)] * 3, "g string, i int, x int"), ["g"], "i", "x", "place")
    assert sorted(r["place"] for r in twice.collect()) == [1, 2, 3]


def shuffled_rows(df):
    """How often the plan shuffles the survey cells on their way."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(GEOID" in line for line in plan.splitlines())


def test_measures_shuffle_the_cells_once(spark, small_dir):
    """Neither choosing the current cells nor grouping them by measure moves them a second time."""
    assert shuffled_rows(jobs.clean_survey_cells(spark, small_dir)) == 1
    assert shuffled_rows(jobs.measure_panel(spark, small_dir)) == 1


def test_trends_compare_periods_that_share_no_year(spark, mid_dir, measures):
    got = rows_by(jobs.measure_trend_significance(spark, mid_dir), *KEY[:2], "measure", "year_from", "year_to")
    assert len(got) == 15 * len({(t, m) for t, v, _, m in measures if v == "2010"})
    for (tract, vintage, measure, a, b), r in got.items():
        (v0, m0), (v1, m1) = (measures.get((tract, vintage, y, measure), (None, None)) for y in (a, b))
        diff = None if None in (v0, v1) else v1 - v0
        moe = None if None in (m0, m1) else math.hypot(m0, m1)
        assert b - a >= 5 and close(r["diff"], diff) and close(r["diff_moe"], moe)
        assert r["significant"] == (None if None in (diff, moe) else abs(diff) > moe)
    change = rows_by(jobs.measure_change_between_years(spark, mid_dir), "census_tract_id", "measure")
    assert all(r["diff"] == got[t, "2010", m, 2014, 2019]["diff"] for (t, m), r in change.items())


def test_unusual_years(spark, mid_dir, measures):
    got = rows_by(jobs.unusual_tract_years(spark, mid_dir), *KEY)
    assert got.keys() == measures.keys()
    whole = {}
    for (t, v, y, m), (value, moe) in measures.items():
        whole.setdefault((t, v, m), []).append((y, value, moe))
    flagged = 0
    for (t, v, m), rows in whole.items():
        known = [(y, x) for y, x, _ in rows if x is not None]
        slope = level = spread = None
        if len(known) >= 5:
            slope = median((b - a) / (y - x) for (x, a), (y, b) in combinations(sorted(known), 2))
            level = median(x - slope * y for y, x in known)
            spread = 1.4826 * median(abs(x - level - slope * y) for y, x in known)
        for y, value, moe in rows:
            r = got[t, v, y, m]
            assert close(r["expected"], None if slope is None else level + slope * y, 1e-7)
            if None in (slope, value, moe):
                assert r["unusual"] is None
            else:
                far = abs(value - level - slope * y)
                assert r["unusual"] == (far > 3.5 * spread and far > moe), r
                flagged += r["unusual"]
    assert flagged


def test_percentiles_count_people(spark, mid_dir, measures):
    got = rows_by(jobs.tract_percentiles(spark, mid_dir), *KEY)
    assert got.keys() == measures.keys()
    groups = {}
    for (t, v, y, m), (value, _) in measures.items():
        people = measures[t, v, y, "n_pop"][0]
        if value is not None and people is not None:
            for area in ("", t[:2]):
                groups.setdefault((area, y, m), []).append((value, people))
    for (t, v, y, m), r in got.items():
        counted = r["value"] is not None and measures[t, v, y, "n_pop"][0] is not None
        for area, column in (("", "national_percentile"), (t[:2], "state_percentile")):
            want = None
            if counted:
                rows = groups[area, y, m]
                want = 100 * sum(p for x, p in rows if x <= r["value"]) / sum(p for _, p in rows)
            assert close(r[column], want)


def test_smoothed_shares(spark, mid_dir, measures):
    counties = rows_by(jobs.area_share_measures(spark, mid_dir).where("level = 'county'"), "area_id", *KEY[1:])
    got = rows_by(jobs.smoothed_tract_shares(spark, mid_dir), *KEY)
    assert got.keys() == {k for k in measures if k[3].startswith("fraction_")}
    groups = {}
    for k in got:
        value, moe = measures[k]
        if None not in (value, moe):
            groups.setdefault((k[0][:5], *k[1:]), []).append((value, moe / Z_95))
    for k, r in got.items():
        value, moe = measures[k]
        area = (k[0][:5], *k[1:])
        county = counties[area]["value"]
        assert close(r["county_value"], county)
        if None in (value, moe):
            assert r["weight"] is None and r["smoothed"] is None
            continue
        rows = groups[area]
        between = max(0.0, sum((p - county) ** 2 for p, _ in rows) / len(rows) - sum(s * s for _, s in rows) / len(rows))
        weight = between / (between + (moe / Z_95) ** 2) if moe else 1.0
        assert close(r["weight"], weight, 1e-6) and close(r["smoothed"], county + weight * (value - county), 1e-6)


def test_deprivation_index(spark, mid_dir, measures):
    got = rows_by(jobs.tract_deprivation_index(spark, mid_dir), *KEY[:3])
    assert got.keys() == {k[:3] for k in measures if k[2] >= 2012}
    for year in range(2012, 2024):
        rows = {k: [measures[(*k, m)][0] for m in indices.DEPRIVATION_MEASURES] for k in got if k[2] == year}
        whole = {k: v for k, v in rows.items() if None not in v}
        x = np.array(list(whole.values()))
        z = (x - x.mean(0)) / x.std(0)
        axis = np.linalg.svd(z)[2][0]
        score = z @ (axis * np.sign(axis[0]))
        want = dict(zip(whole, (score - score.min()) / (score.max() - score.min())))
        assert all(close(got[k]["deprivation_index"], want.get(k), 1e-6) for k in rows)


def test_deprivation_of_odd_years(spark):
    names = ["a", "b", "c"]
    rows = [("x", "2010", 2012, 1.0, 5.0, 7.0), ("y", "2010", 2012, 2.0, 4.0, 7.0), ("z", "2010", 2012, 3.0, None, 7.0)]
    rows += [(t, "2010", 2013, 1.0, 1.0, 1.0) for t in "xyz"] + [("x", "2010", 2014, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "census_tract_id string, census_tract_vintage string, year int, a double, b double, c double")
    got = rows_by(indices.deprivation_index(df, names), "census_tract_id", "year")
    assert {k: r["deprivation_index"] for k, r in got.items() if r["deprivation_index"] is not None} == {("x", 2012): 0.0, ("y", 2012): 1.0}
    assert len(got) == 7


def test_neighbourhood_types(spark, mid_dir, measures):
    got = rows_by(jobs.tract_types(spark, mid_dir), *KEY[:3])
    keys = [k for k in got if got[k]["tract_type"] is not None]
    x = np.array([[measures[(*k, m)][0] for m in indices.TYPE_MEASURES] for k in keys])
    assert {k[:3] for k in measures if k[2] >= 2012} == got.keys()
    z = (x - x.mean(0)) / x.std(0)
    types = np.array([got[k]["tract_type"] for k in keys])
    centres = np.array([z[types == t].mean(0) for t in range(1, 7)])
    distances = np.linalg.norm(z[:, None] - centres, axis=2)
    assert np.allclose(distances[np.arange(len(z)), types - 1], [got[k]["distance"] for k in keys])
    assert (distances.argmin(1) != types - 1).mean() <= 0.02
    poverty = [x[types == t, 2].mean() for t in range(1, 7)]
    assert poverty == sorted(poverty)
    best = math.inf
    for seed in range(30):
        c = z[np.random.default_rng(seed).choice(len(z), 6, replace=False)]
        for _ in range(60):
            near = np.linalg.norm(z[:, None] - c, axis=2).argmin(1)
            c = np.array([z[near == i].mean(0) if (near == i).any() else c[i] for i in range(6)])
        best = min(best, (np.linalg.norm(z[:, None] - c, axis=2).min(1) ** 2).sum())
    assert (distances.min(1) ** 2).sum() <= 1.05 * best


def test_fewer_types_than_asked(spark):
    rows = [(str(i), "2010", 2012, float(i % 2), 1.0) for i in range(6)] + [("9", "2010", 2012, None, 1.0)]
    df = spark.createDataFrame(rows, "census_tract_id string, census_tract_vintage string, year int, a double, b double")
    got = rows_by(indices.neighbourhood_types(df, ["a", "b"], "a"), "census_tract_id")
    assert {k[0]: r["tract_type"] for k, r in got.items()} == {str(i): 1 + i % 2 for i in range(6)} | {"9": None}
    none = indices.neighbourhood_types(df.where("a is null"), ["a", "b"], "a").collect()
    assert [(r["tract_type"], r["distance"]) for r in none] == [(None, None)]


def test_boundaries_by_hand(spark):
    """Two old tracts go into new tract 1 in full and by half; a third old one without data goes into new tract 2."""
    a, b, c = "01001000100", "01001000200", "01001000300"
    n, d = "B17001_002", "B17001_001"
    cells = [(a, 2015, n, 10.0, 4.0), (a, 2015, d, 100.0, 10.0), (b, 2015, n, 0.0, 6.0), (b, 2015, d, 50.0, 8.0)]
    cells += [(a, 2021, n, 30.0, 3.0), (a, 2021, d, 60.0, 5.0)]
    tables = survey_tables(spark, cells, [(a, 2019), (b, 2019), (c, 2019), (a, 2020), (b, 2020), (c, 2020)])
    crosswalk = spark.createDataFrame([(a, a, 1.0), (b, a, 0.5), (c, b, 1.0), (a, b, 0.0)], "old_tract string, new_tract string, weight double")
    got = rows_by(boundaries.panel_on_new_boundaries(tables, crosswalk), "census_tract_id", "year", "measure")
    assert len(got) == 3 * (19 * 14 - 2 * 1 - 2 * 2 - 6 + 6 * 14)
    p, mn, md = 10 / 125, math.hypot(4, 3) * TO_95, math.hypot(10, 4) * TO_95
    r = got[a, 2015, "fraction_poverty"]
    assert close(r["value"], p) and close(r["moe"], math.sqrt(mn**2 - p * p * md**2) / 125)
    assert [got[t, 2015, "fraction_poverty"]["value"] for t in (b, c)] == [None, None]
    assert got[a, 2021, "fraction_poverty"]["value"] == 0.5 and got[b, 2021, "fraction_poverty"]["value"] is None


PEOPLE = {"w": "B03002_003", "nhl_b": "B03002_004", "hl": "B03002_012"}


def county_tables(spark):
    counts = {1: (100, 10, 5), 2: (50, 40, 5), 3: (50, 50, None), 4: (10, 10, 0)}
    cells = [(f"0100100{i:04d}", 2015, code, None if x is None else float(x), 5.0) for i, row in counts.items() for code, x in zip(PEOPLE.values(), row)]
    return survey_tables(spark, cells, [(f"0100100{i:04d}", 2019) for i in (1, 2, 3, 4, 5)] + [("02001000100", 2019)])


def test_segregation_by_hand(spark):
    got = rows_by(segregation.county_segregation(segregation.group_counts(county_tables(spark))), "county_id", "year", "population_group")
    black, latino = got["01001", 2015, "nhl_b"], got["01001", 2015, "hl"]
    want = (abs(10 / 110 - 100 / 210) + abs(40 / 110 - 50 / 210) + abs(50 / 110 - 50 / 210) + abs(10 / 110 - 10 / 210)) / 2
    assert close(black["dissimilarity"], want) and (black["n_tracts"], black["n_missing"]) == (5, 1)
    want = (abs(5 / 10 - 100 / 160) + abs(5 / 10 - 50 / 160) + 10 / 160) / 2
    assert close(latino["dissimilarity"], want) and (latino["n_tracts"], latino["n_missing"]) == (5, 2)
    assert got["02001", 2015, "hl"]["dissimilarity"] is None and len(got) == 2 * 10 * 2


def test_simulated_margins_match_other_random_numbers(spark):
    counts = segregation.group_counts(county_tables(spark))
    got = rows_by(segregation.simulated_margins(counts), "county_id", "year", "population_group")
    again = rows_by(segregation.simulated_margins(counts.repartition(3)), "county_id", "year", "population_group")
    assert got == again
    draw = np.random.default_rng(1).normal
    sd = 5 * TO_95 / Z_95
    w, g = (np.maximum(0, draw(x, sd, (200_000, 4))) for x in ([100, 50, 50, 10], [10, 40, 50, 10]))
    index = np.abs(g / g.sum(1, keepdims=True) - w / w.sum(1, keepdims=True)).sum(1) / 2
    assert close(got["01001", 2015, "nhl_b"]["moe"], Z_95 * index.std(), 0.1)
    assert got["02001", 2015, "hl"]["moe"] is None


def test_reliable_groups_by_hand(spark):
    n, d = "B17001_002", "B17001_001"
    rows = {1: (50, 60, 100), 2: (None, 1, 100), 3: (50, 3, 100), 4: (50, 60, 100), 5: (0, 9, 100)}
    cells = [c for i, (x, m, t) in rows.items() for c in ((f"0100100{i:04d}", 2015, n, None if x is None else float(x), m / TO_95), (f"0100100{i:04d}", 2015, d, float(t), 0.0))]
    tables = survey_tables(spark, cells, [(f"0100100{i:04d}", 2019) for i in rows])
    got = rows_by(small_areas.reliable_tract_groups(tables).where("year = 2015"), "census_tract_id")
    # Tract 1 alone has a coefficient of 0.61, with 2 and 3 of 0.31, all together of 0.29: no group meets 0.12.
    assert {r["group_id"] for r in got.values()} == {"01001000001"} and not any(r["reliable"] for r in got.values())
    assert {r["n_tracts"] for r in got.values()} == {5} and close(got[("01001000001",)]["value"], 150 / 400)
    got = rows_by(small_areas.reliable_tract_groups(tables, target=0.35).where("year = 2015"), "census_tract_id")
    # At 0.35 tracts 1 to 3 close a group; 4 and 5 miss it and join them.
    assert {r["group_id"] for r in got.values()} == {"01001000001"} and all(r["reliable"] for r in got.values())
    moe = math.sqrt(60**2 + 3**2 + 60**2 + 9**2) / 400
    assert close(got[("01001000004",)]["moe"], moe)


def test_groups_close_in_order():
    def tract(name, n, mn):
        return (name, n, mn, 100.0, 0.0)

    found = small_areas.grouped_tracts([tract("a", 50.0, 1.0), tract("b", 0.0, 1.0), tract("c", 50.0, 1.0), tract("d", 50.0, 900.0)], 0.12)
    assert [g.tracts for g in found] == [["a"], ["b", "c", "d"]]
    assert list(small_areas.grouped_tracts([], 0.12)) == []
    (alone,) = small_areas.grouped_tracts([("a", None, 1.0, 1.0, 1.0)], 0.12)
    assert (alone.value(), alone.moe(), alone.reliable(0.12)) == (None, None, False)


def test_hidden_counts_meet_their_totals(spark):
    rng = np.random.default_rng(5)
    codes = ["A_001", "A_002", "A_003", "A_004"]
    x = rng.integers(0, 150, (60, 4)).astype(float)
    hidden = (x > 0) & (x < 100)
    cells = [(f"0{1 + i % 2}001{i:06d}", "2010", 2015, c, None if hidden[i, j] else float(x[i, j])) for i in range(60) for j, c in enumerate(codes)]
    tracts = [(f"0{1 + i % 2}001{i:06d}", "2010", 2015, float(x[i].sum())) for i in range(60)]
    states = [(f"0{1 + s}", "2010", 2015, c, float(x[s::2, j].sum())) for s in (0, 1) for j, c in enumerate(codes)]
    key = "census_tract_id string, census_tract_vintage string, year int"
    got = rows_by(
        suppressed.fill_suppressed(
            spark.createDataFrame(cells, f"{key}, variable string, estimate double"),
            spark.createDataFrame(tracts, f"{key}, total double"),
            spark.createDataFrame(states, "state string, census_tract_vintage string, year int, variable string, total double"),
            codes,
        ),
        "census_tract_id",
        "variable",
    )
    filled = np.array([[got[t[0], c]["estimate"] for c in codes] for t in tracts])
    assert [[got[t[0], c]["filled"] for c in codes] for t in tracts] == hidden.tolist()
    assert np.array_equal(filled[~hidden], x[~hidden]) and (filled[hidden] > 0).all()
    assert np.allclose(filled.sum(1), x.sum(1)) and all(np.allclose(filled[s::2].sum(0), x[s::2].sum(0), atol=0.01) for s in (0, 1))
    # One factor per tract and one per code: of two tracts that lack the same two codes, these have equal ratios.
    pairs = [i for i in range(0, 60, 2) if hidden[i, 0] and hidden[i, 1]]
    ratios = filled[pairs, 0] / filled[pairs, 1]
    assert len(pairs) > 1 and np.allclose(ratios, ratios[0])


def test_series_keep_only_a_measures_years(spark, mid_dir):
    from tractpanel.catalog import DEFAULT_CATALOG
    from tractpanel.plans.panel import SurveyTables, tract_measures

    one = DEFAULT_CATALOG.select(["fraction_lesh"])
    rows = series.tract_series(tract_measures(SurveyTables.load(spark, mid_dir), one, range(2010, 2024)), one).collect()
    assert {tuple(s["year"] for s in r["series"]) for r in rows} == {tuple(range(2016, 2020)), tuple(range(2020, 2024))}
