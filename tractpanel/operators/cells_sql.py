"""Reference SQL (DuckDB dialect) for the cell-level and extract queries.

Each constant states over the raw tables what the same-named query returns;
tests run both and compare.
"""

from __future__ import annotations

from tractpanel.plans.panel_sql import CLEAN_CELLS_CTE, COMMON, SPINE_CTES, _in, _prop, _prop_moe

_CODES = "-111111111, -222222222, -333333333, -444444444, -555555555, -666666666, -777777777, -888888888, -999999999"
_TERRITORIES = (
    "'American Samoa', 'Guam', 'Northern Mariana Islands', 'Puerto Rico', "
    "'U.S. Minor Outlying Islands', 'U.S. Virgin Islands'"
)

# The nine housing and income cells the wide extract delivers.
WIDE_CODES = [
    "B25001_001",
    "B25002_001",
    "B25002_002",
    "B25002_003",
    "B25003_001",
    "B25003_002",
    "B25003_003",
    "B25077_001",
    "B19013_001",
]

LATEST_RAW_CTE = """
latest AS (
  SELECT GEOID, state_code, year, variable, estimate, moe, released_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY GEOID, year, variable
      ORDER BY released_at DESC, estimate DESC NULLS LAST, moe DESC NULLS LAST, state_code DESC) AS rn
    FROM survey_cells) ranked
  WHERE rn = 1
)"""

STREAM_LATEST_CELLS_SQL = f"WITH {LATEST_RAW_CTE}\nSELECT * FROM latest"

WIDE_LONG_CTE = "wide_long AS (" + "\nUNION ALL\n".join(
    f"SELECT GEOID, state_code, year, '{c}' AS variable, \"{c}E\" AS estimate, \"{c}M\" AS moe "
    f"FROM (SELECT DISTINCT * FROM extract_wide) w"
    for c in WIDE_CODES
) + ")"

UNPIVOT_WIDE_EXTRACT_SQL = f"WITH {WIDE_LONG_CTE}\nSELECT GEOID, state_code, year, variable, estimate, moe FROM wide_long"

SELECT_SURVEY_CELLS_SQL = f"""
SELECT GEOID, state_code, year, variable, estimate, moe, released_at FROM survey_cells
WHERE year BETWEEN 2010 AND 2023
  AND state_code IN (SELECT state_code FROM state_codes WHERE state_name IS NULL OR state_name NOT IN ({_TERRITORIES}))
  AND variable IN (SELECT variable FROM recipe_cells)"""

TAG_CELLS_BY_RECIPE_SQL = f"""
WITH {CLEAN_CELLS_CTE},
recipes AS (SELECT DISTINCT measure, variable, role, first_year, last_year FROM recipe_cells)
SELECT c.GEOID, c.year, c.variable, r.measure, r.role, c.estimate, c.moe
FROM clean c JOIN recipes r ON c.variable = r.variable
WHERE c.year BETWEEN r.first_year AND r.last_year"""

ATTACH_DENOMINATOR_SQL = f"""
WITH {CLEAN_CELLS_CTE},
recipes AS (SELECT DISTINCT measure, variable, role, shape, first_year, last_year FROM recipe_cells
            WHERE shape IN ('share', 'share_sum'))
SELECT c.GEOID, c.year, r.measure, c.variable, c.estimate, c.moe, t.estimate AS summary_est, t.moe AS summary_moe
FROM clean c
JOIN recipes r ON c.variable = r.variable AND r.role = 'numerator'
LEFT JOIN recipes rt ON rt.measure = r.measure AND rt.role = 'total'
LEFT JOIN clean t ON t.GEOID = c.GEOID AND t.year = c.year AND t.variable = rt.variable
WHERE c.year BETWEEN r.first_year AND r.last_year"""

RESTATED_CELLS_SQL = """
WITH versions AS (
  SELECT GEOID, year, variable, released_at, estimate, moe,
         row_number() OVER (PARTITION BY GEOID, year, variable, released_at
                            ORDER BY estimate DESC NULLS LAST, moe DESC NULLS LAST) AS rn
  FROM survey_cells
),
v AS (SELECT * FROM versions WHERE rn = 1),
ranked AS (
  SELECT *, count(*) OVER w AS n_versions,
         row_number() OVER (PARTITION BY GEOID, year, variable ORDER BY released_at) AS r_first,
         row_number() OVER (PARTITION BY GEOID, year, variable ORDER BY released_at DESC) AS r_last
  FROM v WINDOW w AS (PARTITION BY GEOID, year, variable)
)
SELECT f.GEOID, f.year, f.variable, f.n_versions,
       f.released_at AS first_released_at, l.released_at AS last_released_at,
       f.estimate AS first_estimate, l.estimate AS last_estimate,
       f.moe AS first_moe, l.moe AS last_moe,
       NOT (f.estimate IS NOT DISTINCT FROM l.estimate AND f.moe IS NOT DISTINCT FROM l.moe) AS changed
FROM ranked f JOIN ranked l USING (GEOID, year, variable)
WHERE f.r_first = 1 AND l.r_last = 1 AND f.n_versions >= 2"""

SUPPRESSION_SUMMARY_SQL = f"""
WITH {LATEST_RAW_CTE},
labelled AS (
  SELECT year, split_part(variable, '_', 1) AS table_id, 'estimate' AS field,
         CASE WHEN estimate IS NULL THEN 'null' WHEN estimate IN ({_CODES}) THEN CAST(CAST(estimate AS BIGINT) AS VARCHAR) END AS code
  FROM latest
  UNION ALL
  SELECT year, split_part(variable, '_', 1), 'moe',
         CASE WHEN moe IS NULL THEN 'null' WHEN moe IN ({_CODES}) THEN CAST(CAST(moe AS BIGINT) AS VARCHAR) END
  FROM latest
)
SELECT year, table_id, field, code, count(*) AS n_cells FROM labelled WHERE code IS NOT NULL
GROUP BY year, table_id, field, code"""

SUPPRESSION_RATE_BY_STATE_SQL = f"""
WITH {LATEST_RAW_CTE},
flagged AS (
  SELECT substr(GEOID, 1, 2) AS state_code, year, split_part(variable, '_', 1) AS table_id,
         (estimate IS NULL OR estimate IN ({_CODES})) AS bad_estimate,
         (moe IS NULL OR moe IN ({_CODES})) AS bad_moe
  FROM latest
)
SELECT state_code, year, table_id, count(*) AS n_cells,
       count(*) FILTER (WHERE bad_estimate) AS n_estimate_unusable,
       count(*) FILTER (WHERE bad_moe) AS n_moe_unusable,
       count(*) FILTER (WHERE bad_estimate) / count(*) AS estimate_unusable_rate,
       count(*) FILTER (WHERE bad_moe) / count(*) AS moe_unusable_rate
FROM flagged GROUP BY state_code, year, table_id"""

QUARANTINE_INVALID_CELLS_SQL = f"""
WITH checked AS (
  SELECT *, CASE
    WHEN GEOID IS NULL OR NOT regexp_full_match(GEOID, '[0-9]{{11}}') THEN 'bad_geoid'
    WHEN state_code IS NULL OR substr(GEOID, 1, 2) <> state_code THEN 'state_mismatch'
    WHEN year IS NULL OR year NOT BETWEEN 2010 AND 2023 THEN 'bad_year'
    WHEN variable IS NULL OR NOT regexp_full_match(variable, '[A-Z][0-9]{{5}}_[0-9]{{3}}') THEN 'bad_variable'
    WHEN estimate IS NULL OR moe IS NULL THEN 'null_value'
    WHEN (estimate < 0 AND estimate NOT IN ({_CODES})) OR (moe < 0 AND moe NOT IN ({_CODES})) THEN 'negative_value'
  END AS reason
  FROM survey_cells
)
SELECT GEOID, state_code, year, variable, estimate, moe, released_at, reason FROM checked WHERE reason IS NOT NULL"""

RECONCILE_WIDE_AND_LONG_SQL = f"""
WITH {WIDE_LONG_CTE},
{LATEST_RAW_CTE},
long AS (SELECT * FROM latest WHERE variable IN ({_in(WIDE_CODES)}))
SELECT coalesce(w.GEOID, l.GEOID) AS GEOID, coalesce(w.year, l.year) AS year,
       coalesce(w.variable, l.variable) AS variable,
       w.estimate AS wide_estimate, w.moe AS wide_moe, l.estimate AS long_estimate, l.moe AS long_moe,
       CASE WHEN l.GEOID IS NULL THEN 'only_wide' WHEN w.GEOID IS NULL THEN 'only_long'
            WHEN w.estimate IS NOT DISTINCT FROM l.estimate AND w.moe IS NOT DISTINCT FROM l.moe THEN 'same'
            ELSE 'differs' END AS status
FROM wide_long w FULL OUTER JOIN long l
  ON w.GEOID = l.GEOID AND w.year = l.year AND w.variable = l.variable"""


def _wide_cell(code: str, field: str) -> str:
    col = f'"{code}{field}"'
    clean = f"CASE WHEN {col} IN ({_CODES}) THEN NULL ELSE {col} END"
    return clean if field == "E" else f"({clean}) * (1.96e0 / 1.645e0)"


HOUSING_MEASURES_FROM_WIDE_SQL = f"""
WITH {SPINE_CTES},
w AS (SELECT DISTINCT * FROM extract_wide),
c AS (
  SELECT GEOID, year,
    {_wide_cell('B25001_001', 'E')} AS hu, {_wide_cell('B25001_001', 'M')} AS hu_m,
    {_wide_cell('B25077_001', 'E')} AS hv, {_wide_cell('B25077_001', 'M')} AS hv_m,
    {_wide_cell('B19013_001', 'E')} AS inc, {_wide_cell('B19013_001', 'M')} AS inc_m,
    {_wide_cell('B25002_003', 'E')} AS vac, {_wide_cell('B25002_003', 'M')} AS vac_m,
    {_wide_cell('B25002_001', 'E')} AS vt, {_wide_cell('B25002_001', 'M')} AS vt_m,
    {_wide_cell('B25003_003', 'E')} AS rent, {_wide_cell('B25003_003', 'M')} AS rent_m,
    {_wide_cell('B25003_001', 'E')} AS rt, {_wide_cell('B25003_001', 'M')} AS rt_m
  FROM w
)
SELECT sy.census_tract_id, sy.census_tract_vintage, sy.year,
  c.hu AS n_housing_units, c.hu_m AS n_housing_units_moe,
  c.hv AS median_home_value, c.hv_m AS median_home_value_moe,
  c.inc AS median_income, c.inc_m AS median_income_moe,
  {_prop('c.vac', 'c.vt')} AS fraction_vacant,
  {_prop_moe('c.vac', 'c.vt', 'c.vac_m', 'c.vt_m')} AS fraction_vacant_moe,
  CASE WHEN sy.year >= 2011 THEN {_prop('c.rent', 'c.rt')} END AS fraction_housing_renters,
  CASE WHEN sy.year >= 2011 THEN {_prop_moe('c.rent', 'c.rt', 'c.rent_m', 'c.rt_m')} END AS fraction_housing_renters_moe
FROM spine_years sy LEFT JOIN c ON c.GEOID = sy.census_tract_id AND c.year = sy.year"""

ORPHAN_CELLS_SQL = f"""
WITH {SPINE_CTES},
ty AS (
  SELECT GEOID, year, count(DISTINCT variable) AS n_cells,
         CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) AS vintage
  FROM survey_cells GROUP BY GEOID, year
),
listed AS (
  SELECT DISTINCT GEOID, CASE boundary_year WHEN 2019 THEN '2010' ELSE '2020' END AS vintage
  FROM tract_list WHERE boundary_year IN (2019, 2020)
)
SELECT ty.GEOID, ty.year, ty.n_cells,
       CASE WHEN l.GEOID IS NULL THEN 'not_listed' ELSE 'out_of_scope' END AS reason
FROM ty
LEFT JOIN listed l ON l.GEOID = ty.GEOID AND l.vintage = ty.vintage
WHERE NOT EXISTS (SELECT 1 FROM spine s WHERE s.census_tract_id = ty.GEOID AND s.census_tract_vintage = ty.vintage)"""

TRACT_VINTAGE_OVERLAP_SQL = """
WITH t AS (
  SELECT STATEFP, GEOID, bool_or(boundary_year = 2019) AS in_2010, bool_or(boundary_year = 2020) AS in_2020
  FROM tract_list GROUP BY STATEFP, GEOID
)
SELECT STATEFP AS state_code,
       count(*) FILTER (WHERE in_2010 AND NOT in_2020) AS n_2010_only,
       count(*) FILTER (WHERE in_2020 AND NOT in_2010) AS n_2020_only,
       count(*) FILTER (WHERE in_2010 AND in_2020) AS n_both
FROM t GROUP BY STATEFP"""

PUBLISH_PANEL_PACKAGE_SQL = f"WITH {SPINE_CTES}\nSELECT year, count(*) AS row_count FROM spine_years GROUP BY year"

__all__ = [
    "ATTACH_DENOMINATOR_SQL",
    "COMMON",
    "HOUSING_MEASURES_FROM_WIDE_SQL",
    "ORPHAN_CELLS_SQL",
    "PUBLISH_PANEL_PACKAGE_SQL",
    "QUARANTINE_INVALID_CELLS_SQL",
    "RECONCILE_WIDE_AND_LONG_SQL",
    "RESTATED_CELLS_SQL",
    "SUPPRESSION_RATE_BY_STATE_SQL",
    "SELECT_SURVEY_CELLS_SQL",
    "STREAM_LATEST_CELLS_SQL",
    "SUPPRESSION_SUMMARY_SQL",
    "TAG_CELLS_BY_RECIPE_SQL",
    "TRACT_VINTAGE_OVERLAP_SQL",
    "UNPIVOT_WIDE_EXTRACT_SQL",
]
