"""Small survey tables made up for a test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tractpanel.plans.panel import SurveyTables
from tractpanel.sources import schemas

RELEASED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def survey_tables(spark: SparkSession, cells: list[tuple], tracts: list[tuple[str, int]]) -> SurveyTables:
    """Tables with the given cells (tract, year, code, estimate, 90% margin) and listed tracts (id, boundary year)."""
    rows = [(t, t[:2], y, code, e, m, RELEASED) for t, y, code, e, m in cells]
    listed = [(t, t[:2], t[2:5], t[5:], "", "", b, 1, 0) for t, b in tracts]
    states = [(f"{s}001", s, "XX", f"State {s}", "001", "County") for s in sorted({t[:2] for t, _ in tracts})]
    prices = [(y, 100.0 + y - 2010) for y in range(2010, 2024)]
    frames = zip((rows, listed, states, prices), (schemas.SURVEY_CELLS_SCHEMA, schemas.TRACT_LIST_SCHEMA, schemas.STATE_CODES_SCHEMA, schemas.PRICE_INDEX_SCHEMA))
    return SurveyTables(*(spark.createDataFrame(r, s) for r, s in frames))


def rows_by(df, *key: str) -> dict[tuple, dict]:
    """The rows of a result by their key, which must be unique."""
    found = {}
    for r in df.collect():
        k = tuple(r[c] for c in key)
        assert k not in found, k
        found[k] = r.asDict()
    return found
