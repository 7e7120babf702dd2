"""Reference SQL (DuckDB dialect) for the measure and panel queries.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what the same-named query returns. Tests run both and
compare. The cell lists are written out here rather than taken from the
library's catalog so a mistake in one is caught by the other.
"""

from __future__ import annotations

_CODES = "-111111111, -222222222, -333333333, -444444444, -555555555, -666666666, -777777777, -888888888, -999999999"
_TERRITORIES = (
    "'American Samoa', 'Guam', 'Northern Mariana Islands', 'Puerto Rico', "
    "'U.S. Minor Outlying Islands', 'U.S. Virgin Islands'"
)

# Latest release per cell (ties: larger estimate, then larger margin, NULL
# lowest), codes to NULL, margins from 90% to 95%.
CLEAN_CELLS_CTE = f"""
clean AS (
  SELECT GEOID, state_code, year, variable,
         CASE WHEN estimate IN ({_CODES}) THEN NULL ELSE estimate END AS estimate,
         (CASE WHEN moe IN ({_CODES}) THEN NULL ELSE moe END) * (1.96e0 / 1.645e0) AS moe,
         released_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY GEOID, year, variable
      ORDER BY released_at DESC, estimate DESC NULLS LAST, moe DESC NULLS LAST, state_code DESC) AS rn
    FROM survey_cells) ranked
  WHERE rn = 1
)"""

SPINE_CTES = f"""
in_scope AS (
  SELECT DISTINCT state_code FROM state_codes
  WHERE state_name IS NULL OR state_name NOT IN ({_TERRITORIES})
),
spine AS (
  SELECT DISTINCT GEOID AS census_tract_id,
         CASE boundary_year WHEN 2019 THEN '2010' ELSE '2020' END AS census_tract_vintage
  FROM tract_list
  WHERE boundary_year IN (2019, 2020) AND STATEFP IN (SELECT state_code FROM in_scope)
),
years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2010, 2024)),
spine_years AS (
  SELECT s.census_tract_id, s.census_tract_vintage, y.year
  FROM spine s JOIN years y
    ON s.census_tract_vintage = CAST(CAST(floor(y.year / 10) * 10 AS INTEGER) AS VARCHAR)
)"""

COMMON = CLEAN_CELLS_CTE + "," + SPINE_CTES


def _prop(n: str, d: str) -> str:
    return f"CASE WHEN {n} IS NOT NULL AND {d} IS NOT NULL AND {d} <> 0 THEN {n} / {d} END"


def _prop_moe(n: str, d: str, mn: str, md: str) -> str:
    p = f"({n} / {d})"
    x = f"({mn} * {mn} - {p} * {p} * ({md} * {md}))"
    y = f"({mn} * {mn} + {p} * {p} * ({md} * {md}))"
    return (
        f"CASE WHEN {n} IS NULL OR {d} IS NULL OR {mn} IS NULL OR {md} IS NULL OR {d} = 0 THEN NULL "
        f"WHEN {x} >= 0 THEN sqrt({x}) / {d} ELSE sqrt({y}) / {d} END"
    )


def _in(codes: list[str]) -> str:
    return ", ".join(f"'{c}'" for c in codes)


def _cell_join(alias: str, code: str) -> str:
    return (
        f"LEFT JOIN clean {alias} ON {alias}.GEOID = sy.census_tract_id AND {alias}.year = sy.year "
        f"AND {alias}.variable = '{code}'"
    )


def _sum_parts_cte(name: str, codes: list[str]) -> str:
    return f"""
{name}_parts AS (
  SELECT GEOID, year,
         CASE WHEN count(*) FILTER (WHERE estimate IS NULL) = 0 THEN sum(estimate) END AS n,
         CASE WHEN count(*) FILTER (WHERE estimate IS NULL OR moe IS NULL) = 0
              THEN sqrt(coalesce(sum(CASE WHEN estimate <> 0 THEN moe * moe END), 0)
                        + coalesce(max(CASE WHEN estimate = 0 THEN moe * moe END), 0)) END AS mn
  FROM clean WHERE variable IN ({_in(codes)})
  GROUP BY GEOID, year
)"""


def share_body(name: str, num: str, total: str, first: int) -> tuple[str, str]:
    """(extra CTEs, select) for one cell over its total."""
    sel = f"""
SELECT sy.census_tract_id, sy.census_tract_vintage, sy.year,
       {_prop("n.estimate", "d.estimate")} AS {name},
       {_prop_moe("n.estimate", "d.estimate", "n.moe", "d.moe")} AS {name}_moe
FROM spine_years sy
{_cell_join("n", num)}
{_cell_join("d", total)}
WHERE sy.year >= {first}"""
    return "", sel


def share_sum_body(name: str, codes: list[str], total: str, first: int) -> tuple[str, str]:
    """(extra CTEs, select) for a sum of cells over a total."""
    sel = f"""
SELECT sy.census_tract_id, sy.census_tract_vintage, sy.year,
       {_prop("p.n", "d.estimate")} AS {name},
       {_prop_moe("p.n", "d.estimate", "p.mn", "d.moe")} AS {name}_moe
FROM spine_years sy
LEFT JOIN {name}_parts p ON p.GEOID = sy.census_tract_id AND p.year = sy.year
{_cell_join("d", total)}
WHERE sy.year >= {first}"""
    return "," + _sum_parts_cte(name, codes), sel


def count_sum_body(name: str, codes: list[str], total: str, total_name: str) -> tuple[str, str]:
    sel = f"""
SELECT sy.census_tract_id, sy.census_tract_vintage, sy.year,
       p.n AS {name}, p.mn AS {name}_moe,
       CASE WHEN p.GEOID IS NOT NULL THEN d.estimate END AS {total_name},
       CASE WHEN p.GEOID IS NOT NULL THEN d.moe END AS {total_name}_moe
FROM spine_years sy
LEFT JOIN {name}_parts p ON p.GEOID = sy.census_tract_id AND p.year = sy.year
{_cell_join("d", total)}"""
    return "," + _sum_parts_cte(name, codes), sel


def count_pair_body(name: str, num: str, total: str, total_name: str) -> tuple[str, str]:
    sel = f"""
SELECT sy.census_tract_id, sy.census_tract_vintage, sy.year,
       n.estimate AS {name}, n.moe AS {name}_moe,
       CASE WHEN n.GEOID IS NOT NULL THEN d.estimate END AS {total_name},
       CASE WHEN n.GEOID IS NOT NULL THEN d.moe END AS {total_name}_moe
FROM spine_years sy
{_cell_join("n", num)}
{_cell_join("d", total)}"""
    return "", sel


def direct_body(name: str, code: str) -> tuple[str, str]:
    sel = f"""
SELECT sy.census_tract_id, sy.census_tract_vintage, sy.year,
       c.estimate AS {name}, c.moe AS {name}_moe
FROM spine_years sy
{_cell_join("c", code)}"""
    return "", sel


def _cells(table: str, *numbers: int) -> list[str]:
    return [f"{table}_{n:03d}" for n in numbers]


# The measures written out: name -> (shape, cells, total cell, first year, emitted total).
MEASURE_SPECS: dict[str, tuple[str, list[str], str | None, int, str | None]] = {
    "fraction_poverty": ("share", ["B17001_002"], "B17001_001", 2010, None),
    "n_children_lt18": ("count_sum", _cells("B01001", 3, 4, 5, 6, 27, 28, 29, 30), "B01001_001", 2010, "n_pop"),
    "n_household_lt18": ("count_pair", ["B11005_002"], "B11005_001", 2010, "n_household"),
    "fraction_insured": (
        "share_sum",
        _cells("B27001", 4, 7, 10, 13, 16, 19, 22, 25, 28, 32, 35, 38, 41, 44, 47, 50, 53, 56),
        "B27001_001",
        2012,
        None,
    ),
    "fraction_snap": ("share", ["B19058_002"], "B19058_001", 2010, None),
    "fraction_fam_nospouse": ("share", ["B11001_004"], "B11001_002", 2010, None),
    "fraction_employment": ("share", ["B23025_004"], "B23025_003", 2011, None),
    "n_housing_units": ("direct", ["B25001_001"], None, 2010, None),
    "median_home_value": ("direct", ["B25077_001"], None, 2010, None),
    "fraction_housing_renters": ("share", ["B25003_003"], "B25003_001", 2011, None),
    "median_rent_to_income_percentage": ("direct", ["B25071_001"], None, 2010, None),
    "fraction_high_rent": ("share_sum", _cells("B25070", 7, 8, 9, 10), "B25070_001", 2010, None),
    "fraction_conditions": ("share_sum", _cells("B25123", 3, 4, 5, 6, 9, 10, 11, 12), "B25123_001", 2010, None),
    "fraction_builtbf1970": ("share_sum", _cells("B25034", 7, 8, 9, 10), "B25034_001", 2010, None),
    "fraction_vacant": ("share", ["B25002_003"], "B25002_001", 2010, None),
    "fraction_nhl": ("share", ["B03002_002"], "B03002_001", 2010, None),
    "fraction_nhl_w": ("share", ["B03002_003"], "B03002_001", 2010, None),
    "fraction_nhl_b": ("share", ["B03002_004"], "B03002_001", 2010, None),
    "fraction_nhl_o": ("share_sum", _cells("B03002", 5, 6, 7, 8, 9), "B03002_001", 2010, None),
    "fraction_hl": ("share", ["B03002_012"], "B03002_001", 2010, None),
    "fraction_hl_w": ("share", ["B03002_013"], "B03002_001", 2010, None),
    "fraction_hl_b": ("share", ["B03002_014"], "B03002_001", 2010, None),
    "fraction_hl_o": ("share_sum", _cells("B03002", 15, 16, 17, 18, 19), "B03002_001", 2010, None),
    "fraction_lesh": ("share_sum", _cells("C16002", 4, 7, 10, 13), "C16002_001", 2016, None),
    "median_income": ("direct", ["B19013_001"], None, 2010, None),
    "fraction_hs": ("share_sum", _cells("B15003", 17, 18, 19, 20, 21, 22, 23, 24, 25), "B15003_001", 2012, None),
}


def _body(name: str) -> tuple[str, str]:
    shape, cells, total, first, total_name = MEASURE_SPECS[name]
    if shape == "share":
        return share_body(name, cells[0], total, first)
    if shape == "share_sum":
        return share_sum_body(name, cells, total, first)
    if shape == "count_sum":
        return count_sum_body(name, cells, total, total_name)
    if shape == "count_pair":
        return count_pair_body(name, cells[0], total, total_name)
    return direct_body(name, cells[0])


# name -> (extra CTEs, select), in panel order.
MEASURE_BODIES: dict[str, tuple[str, str]] = {name: _body(name) for name in MEASURE_SPECS}


def measure_sql(name: str) -> str:
    extra, sel = MEASURE_BODIES[name]
    return f"WITH {COMMON}{extra}\n{sel}"


# One constant per measure query.
MEASURE_SQL: dict[str, str] = {name: measure_sql(name) for name in MEASURE_BODIES}

# Flat panel columns: value, margin and adjusted median, in panel order.
PANEL_OUTPUTS: list[tuple[str, str]] = [
    ("fraction_poverty", "fraction_poverty"),
    ("n_children_lt18", "n_children_lt18"),
    ("n_children_lt18", "n_pop"),
    ("n_household_lt18", "n_household_lt18"),
    ("n_household_lt18", "n_household"),
] + [(m, m) for m in list(MEASURE_BODIES)[3:]]
ADJUSTED = ("median_home_value", "median_income")


def round3_sql(x: str) -> str:
    lo = f"(floor({x} * 1000) / 1000)"
    hi = f"(ceil({x} * 1000) / 1000)"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} - {lo} < {hi} - {x} THEN {lo} "
        f"WHEN {hi} - {x} < {x} - {lo} THEN {hi} "
        f"WHEN floor({x} * 1000) % 2 = 0 THEN {lo} ELSE {hi} END"
    )


def signif3_sql(x: str) -> str:
    e = f"(2 - floor(log10(abs({x}))))"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 0 THEN 0.0 "
        f"WHEN {e} >= 0 THEN round_even({x} * pow(10, {e}), 0) / pow(10, {e}) "
        f"ELSE round_even({x} / pow(10, -{e}), 0) * pow(10, -{e}) END"
    )


def trunc_sql(x: str) -> str:
    return f"CAST(CAST(trunc({x}) AS INTEGER) AS DOUBLE)"


def format_sql(name: str, x: str) -> str:
    if name.startswith("fraction_"):
        return round3_sql(x)
    if name.startswith("n_"):
        return trunc_sql(x)
    if name.startswith("median_"):
        return signif3_sql(x)
    return x


def _panel_ctes(cell_filter: str = "") -> str:
    ctes = []
    for name, (extra, sel) in MEASURE_BODIES.items():
        if extra:
            ctes.append(extra.lstrip(","))
        ctes.append(f"m_{name} AS ({sel})")
    clean = CLEAN_CELLS_CTE
    if cell_filter:
        clean = clean.replace("FROM survey_cells)", f"FROM survey_cells WHERE {cell_filter})")
    cpi = (
        "cpi AS (SELECT year, (SELECT annual_cpi FROM price_index WHERE year = 2010) / annual_cpi AS ratio "
        "FROM price_index)"
    )
    return "WITH " + clean + "," + SPINE_CTES + ",\n" + ",\n".join(ctes) + ",\n" + cpi


def panel_flat_sql(formatted: bool, cell_filter: str = "") -> str:
    """The flat panel with columns <output>, <output>_moe and the adjusted medians."""
    cols = []
    for measure, out in PANEL_OUTPUTS:
        v, m = f"m_{measure}.{out}", f"m_{measure}.{out}_moe"
        if formatted:
            v, m = format_sql(out, v), format_sql(out, m)
        cols += [f"{v} AS {out}", f"{m} AS {out}_moe"]
        if out in ADJUSTED:
            a = f"m_{measure}.{out} * cpi.ratio"
            cols.append(f"{format_sql(out, a) if formatted else a} AS {out}_2010adj")
    joins = "\n".join(
        f"LEFT JOIN m_{name} USING (census_tract_id, census_tract_vintage, year)" for name in MEASURE_BODIES
    )
    return (
        _panel_ctes(cell_filter)
        + "\nSELECT census_tract_id, census_tract_vintage, year,\n  "
        + ",\n  ".join(cols)
        + "\nFROM spine_years\n"
        + joins
        + "\nLEFT JOIN cpi USING (year)"
    )


def value_names() -> list[str]:
    names = []
    for _, out in PANEL_OUTPUTS:
        names.append(out)
        if out in ADJUSTED:
            names.append(f"{out}_2010adj")
    return names


def moe_names() -> list[str]:
    return [out for _, out in PANEL_OUTPUTS]


def panel_map_sql(formatted: bool, cell_filter: str = "") -> str:
    vals = value_names()
    moes = moe_names()
    keys_v = ", ".join(f"'{n}'" for n in vals)
    list_v = ", ".join(f"CAST({n} AS DOUBLE)" for n in vals)
    keys_m = ", ".join(f"'{n}'" for n in moes)
    list_m = ", ".join(f"CAST({n}_moe AS DOUBLE)" for n in moes)
    return (
        f"WITH flat AS ({panel_flat_sql(formatted, cell_filter)})\n"
        f"SELECT census_tract_id, census_tract_vintage, year, "
        f"MAP([{keys_v}], [{list_v}]) AS value, MAP([{keys_m}], [{list_m}]) AS moe FROM flat"
    )


MEASURE_PANEL_SQL = panel_map_sql(formatted=True)
MERGE_MEASURE_TABLES_SQL = panel_map_sql(formatted=False)
PANEL_AS_OF_SQL = panel_map_sql(formatted=True, cell_filter="released_at <= TIMESTAMPTZ '2019-12-31 23:59:59+00'")

PANEL_LONG_SQL = (
    f"WITH flat AS ({panel_flat_sql(True)})\n"
    + "\nUNION ALL\n".join(
        f"SELECT census_tract_id, census_tract_vintage, year, '{n}' AS measure, CAST({n} AS DOUBLE) AS value, "
        + (f"CAST({n}_moe AS DOUBLE)" if not n.endswith("_2010adj") else "CAST(NULL AS DOUBLE)")
        + " AS moe FROM flat"
        for n in value_names()
    )
)

MEASURE_NULL_COVERAGE_SQL = (
    f"WITH flat AS ({panel_flat_sql(True)})\n"
    + "\nUNION ALL\n".join(
        f"SELECT year, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
        f"FROM flat GROUP BY year"
        for n in value_names()
        for c in ([n, f"{n}_moe"] if not n.endswith("_2010adj") else [n])
    )
)

TRACT_SPINE_SQL = f"WITH {SPINE_CTES}\nSELECT census_tract_id, census_tract_vintage FROM spine"

CLEAN_SURVEY_CELLS_SQL = (
    f"WITH {CLEAN_CELLS_CTE}\nSELECT GEOID, state_code, year, variable, estimate, moe, released_at FROM clean"
)

CELLS_AS_OF_SQL = CLEAN_SURVEY_CELLS_SQL.replace(
    "FROM survey_cells)", "FROM survey_cells WHERE released_at <= TIMESTAMPTZ '2019-12-31 23:59:59+00')"
)

IN_SCOPE_STATES_SQL = (
    f"SELECT DISTINCT state_code, state_name FROM state_codes "
    f"WHERE state_name IS NULL OR state_name NOT IN ({_TERRITORIES})"
)

REBASE_PRICE_INDEX_SQL = (
    "SELECT year, annual_cpi, (SELECT annual_cpi FROM price_index WHERE year = 2010) AS annual_cpi_2010, "
    "(SELECT annual_cpi FROM price_index WHERE year = 2010) / annual_cpi AS ratio FROM price_index"
)

REBASE_DOLLAR_MEDIANS_SQL = (
    _panel_ctes()
    + """
SELECT census_tract_id, census_tract_vintage, year,
       m_median_income.median_income, m_median_income.median_income * cpi.ratio AS median_income_real,
       m_median_home_value.median_home_value,
       m_median_home_value.median_home_value * cpi.ratio AS median_home_value_real,
       cpi.ratio
FROM spine_years
LEFT JOIN m_median_income USING (census_tract_id, census_tract_vintage, year)
LEFT JOIN m_median_home_value USING (census_tract_id, census_tract_vintage, year)
LEFT JOIN cpi USING (year)"""
)


def _output_first_year() -> dict[str, int]:
    out = {}
    for name, (_shape, _cells_, _total, first, total_name) in MEASURE_SPECS.items():
        out[name] = first
        if total_name:
            out[total_name] = first
    return out


def _outputs_long(outputs: list[tuple[str, str]], year_filter: bool) -> str:
    firsts = _output_first_year()
    parts = []
    for measure, out in outputs:
        where = f" WHERE year >= {firsts[out]}" if year_filter else ""
        parts.append(
            f"SELECT census_tract_id, census_tract_vintage, year, '{out}' AS measure, "
            f"m_{measure}.{out} AS value, m_{measure}.{out}_moe AS moe FROM spine_years "
            f"LEFT JOIN m_{measure} USING (census_tract_id, census_tract_vintage, year){where}"
        )
    return "\nUNION ALL\n".join(parts)


CATALOG_MEASURES_LONG_SQL = _panel_ctes() + "\n" + _outputs_long(PANEL_OUTPUTS, year_filter=True)

_AREAS = """
areas AS (
  SELECT 'county' AS level, substr(census_tract_id, 1, 5) AS area_id, * FROM tract_rows
  UNION ALL
  SELECT 'state' AS level, substr(census_tract_id, 1, 2) AS area_id, * FROM tract_rows
)"""


def _sum_moe(v: str, m: str, ok: str) -> str:
    return (
        f"sqrt(coalesce(sum({m} * {m}) FILTER (WHERE {ok} AND {v} <> 0), 0) "
        f"+ coalesce(max({m} * {m}) FILTER (WHERE {ok} AND {v} = 0), 0))"
    )


_COUNT_OUTPUTS = [
    ("n_children_lt18", "n_children_lt18"),
    ("n_children_lt18", "n_pop"),
    ("n_household_lt18", "n_household_lt18"),
    ("n_household_lt18", "n_household"),
    ("n_housing_units", "n_housing_units"),
]
_OK_COUNT = "(value IS NOT NULL AND moe IS NOT NULL)"
GEOGRAPHY_ROLLUP_COUNTS_SQL = (
    _panel_ctes()
    + ",\ntract_rows AS (\n"
    + _outputs_long(_COUNT_OUTPUTS, year_filter=False)
    + "\n),"
    + _AREAS
    + f"""
SELECT level, area_id, census_tract_vintage, year, measure,
  CASE WHEN count(*) FILTER (WHERE {_OK_COUNT}) > 0 THEN sum(value) FILTER (WHERE {_OK_COUNT}) END AS estimate,
  CASE WHEN count(*) FILTER (WHERE {_OK_COUNT}) > 0 THEN {_sum_moe("value", "moe", _OK_COUNT)} END AS moe,
  count(*) AS n_tracts, count(*) FILTER (WHERE NOT {_OK_COUNT}) AS n_missing
FROM areas GROUP BY level, area_id, census_tract_vintage, year, measure"""
)


def _share_inputs(name: str) -> str:
    shape, cells, total, first, _t = MEASURE_SPECS[name]
    if shape == "share":
        src = f"{_cell_join('n', cells[0])}\n{_cell_join('d', total)}"
        cols = "n.estimate AS n, n.moe AS mn, d.estimate AS d, d.moe AS md"
    else:
        src = f"LEFT JOIN {name}_parts p ON p.GEOID = sy.census_tract_id AND p.year = sy.year\n{_cell_join('d', total)}"
        cols = "p.n AS n, p.mn AS mn, d.estimate AS d, d.moe AS md"
    return (
        f"SELECT sy.census_tract_id, sy.census_tract_vintage, sy.year, '{name}' AS measure, {cols} "
        f"FROM spine_years sy {src} WHERE sy.year >= {first}"
    )


_SHARES = [n for n, spec in MEASURE_SPECS.items() if spec[0] in ("share", "share_sum")]
_OK_SHARE = "(n IS NOT NULL AND mn IS NOT NULL AND d IS NOT NULL AND md IS NOT NULL)"
AREA_SHARE_MEASURES_SQL = (
    _panel_ctes()
    + ",\ntract_rows AS (\n"
    + "\nUNION ALL\n".join(_share_inputs(n) for n in _SHARES)
    + "\n),"
    + _AREAS
    + f""",
sums AS (
  SELECT level, area_id, census_tract_vintage, year, measure,
    count(*) AS n_tracts, count(*) FILTER (WHERE NOT {_OK_SHARE}) AS n_missing,
    count(*) FILTER (WHERE {_OK_SHARE}) AS n_ok,
    sum(n) FILTER (WHERE {_OK_SHARE}) AS big_n, sum(d) FILTER (WHERE {_OK_SHARE}) AS big_d,
    {_sum_moe("n", "mn", _OK_SHARE)} AS mn_all, {_sum_moe("d", "md", _OK_SHARE)} AS md_all
  FROM areas GROUP BY level, area_id, census_tract_vintage, year, measure
),
s AS (
  SELECT *, CASE WHEN n_ok > 0 THEN big_n END AS nn, CASE WHEN n_ok > 0 THEN big_d END AS dd,
         CASE WHEN n_ok > 0 THEN mn_all END AS mm, CASE WHEN n_ok > 0 THEN md_all END AS dm
  FROM sums
)
SELECT level, area_id, census_tract_vintage, year, measure,
  {_prop("nn", "dd")} AS value, {_prop_moe("nn", "dd", "mm", "dm")} AS moe, n_tracts, n_missing
FROM s"""
)

MEASURE_CHANGE_BETWEEN_YEARS_SQL = (
    _panel_ctes()
    + ",\nlong AS (\n"
    + _outputs_long(PANEL_OUTPUTS, year_filter=False)
    + """
),
pairs AS (
  SELECT a.census_tract_id, a.measure, a.value AS value_y0, b.value AS value_y1, a.moe AS m0, b.moe AS m1
  FROM long a JOIN long b ON a.census_tract_id = b.census_tract_id AND a.measure = b.measure
   AND a.census_tract_vintage = b.census_tract_vintage
  WHERE a.year = 2014 AND b.year = 2019
)
SELECT census_tract_id, measure, value_y0, value_y1, value_y1 - value_y0 AS diff,
  sqrt(m0 * m0 + m1 * m1) AS diff_moe, abs(value_y1 - value_y0) > sqrt(m0 * m0 + m1 * m1) AS significant
FROM pairs"""
)

_FRACTIONS = [n for n in value_names() if n.startswith("fraction_")]
_EARLY = [(out, _output_first_year()[out]) for _m, out in PANEL_OUTPUTS if _output_first_year()[out] > 2010]
PANEL_PROPERTY_CHECKS_SQL = (
    f"WITH flat AS ({panel_flat_sql(True)}),\n{SPINE_CTES.strip()}\n"
    + "SELECT 'duplicate_key' AS check_name, CAST(count(*) - count(DISTINCT (census_tract_id, census_tract_vintage, year)) AS BIGINT) AS n_violations FROM flat\n"
    + "UNION ALL SELECT 'vintage_mismatch', CAST(count(*) FILTER (WHERE census_tract_vintage IS DISTINCT FROM "
    + "CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) OR year NOT BETWEEN 2010 AND 2029) AS BIGINT) FROM flat\n"
    + "UNION ALL SELECT 'missing_rows', CAST(count(*) AS BIGINT) FROM spine_years sy WHERE NOT EXISTS (SELECT 1 FROM flat f "
    + "WHERE f.census_tract_id = sy.census_tract_id AND f.census_tract_vintage = sy.census_tract_vintage AND f.year = sy.year)\n"
    + "UNION ALL SELECT 'fraction_out_of_range', CAST(coalesce(sum("
    + " + ".join(f"CASE WHEN {c} < 0 OR {c} > 1 THEN 1 ELSE 0 END" for c in _FRACTIONS)
    + "), 0) AS BIGINT) FROM flat\n"
    + "UNION ALL SELECT 'adjusted_differs_2010', CAST(coalesce(sum("
    + " + ".join(f"CASE WHEN {a}_2010adj IS DISTINCT FROM {a} THEN 1 ELSE 0 END" for a in ADJUSTED)
    + "), 0) AS BIGINT) FROM flat WHERE year = 2010\n"
    + "UNION ALL SELECT 'early_value', CAST(coalesce(sum("
    + " + ".join(
        f"CASE WHEN year < {fy} AND ({o} IS NOT NULL OR {o}_moe IS NOT NULL) THEN 1 ELSE 0 END" for o, fy in _EARLY
    )
    + "), 0) AS BIGINT) FROM flat"
)

_AREA_OUTPUTS = [out for _m, out in PANEL_OUTPUTS if out in {o for _c, o in _COUNT_OUTPUTS} | set(_SHARES)]


def _area_column(out: str, field: str) -> str:
    x = f"max({field}) FILTER (WHERE measure = '{out}')"
    return round3_sql(x) if out.startswith("fraction_") else f"CAST(trunc({x}) AS BIGINT)"


def area_panel_sql(level: str, id_column: str) -> str:
    """The formatted panel of one area level from the count and share roll-ups."""
    return (
        f"WITH counts AS ({GEOGRAPHY_ROLLUP_COUNTS_SQL}),\nshares AS ({AREA_SHARE_MEASURES_SQL}),\n"
        + f"""u AS (
  SELECT area_id, census_tract_vintage, year, measure, estimate AS value, moe, n_tracts FROM counts WHERE level = '{level}'
  UNION ALL
  SELECT area_id, census_tract_vintage, year, measure, value, moe, n_tracts FROM shares WHERE level = '{level}'
)
SELECT area_id AS {id_column}, census_tract_vintage, year, max(n_tracts) AS tract_count,
  """
        + ",\n  ".join(
            f"{_area_column(o, 'value')} AS {o}, {_area_column(o, 'moe')} AS {o}_moe" for o in _AREA_OUTPUTS
        )
        + "\nFROM u GROUP BY area_id, census_tract_vintage, year"
    )


COUNTY_PANEL_SQL = area_panel_sql("county", "county_fips")
STATE_PANEL_SQL = area_panel_sql("state", "state_code")

MEASURE_RELIABILITY_SQL = (
    f"WITH long AS ({CATALOG_MEASURES_LONG_SQL}),\n"
    + """graded AS (
  SELECT *, CASE WHEN value <> 0 THEN (moe / 1.96e0) / abs(value) END AS cv FROM long
)
SELECT census_tract_id, census_tract_vintage, year, measure, value, moe, cv,
  CASE WHEN cv <= 0.12e0 THEN 'high' WHEN cv <= 0.40e0 THEN 'medium' WHEN cv IS NOT NULL THEN 'low' END AS reliability
FROM graded"""
)
