"""Reshape wide survey extracts (``<code>E`` / ``<code>M`` column pairs) into long cell rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAIR = re.compile(r"^(?P<code>[A-Za-z0-9]+_[0-9]+)E$")


def wide_codes(df: DataFrame) -> list[str]:
    """Cell codes that have both an estimate (``E``) and a margin (``M``) column."""
    cols = set(df.columns)
    codes = []
    for c in df.columns:
        m = _PAIR.match(c)
        if m and f"{m.group('code')}M" in cols:
            codes.append(m.group("code"))
    return codes


def unpivot_wide(df: DataFrame, keys: tuple[str, ...] = ("GEOID", "state_code", "year")) -> DataFrame:
    """One row per wide row and cell code: keys, ``variable``, ``estimate``, ``moe``.

    Uses ``stack`` so NULL cells stay NULL; the codes come from the column
    names, so a wider extract yields more rows per wide row. The explode is a
    narrow operation: no shuffle.
    """
    codes = wide_codes(df)
    if not codes:
        raise ValueError("no <code>E/<code>M column pairs found")
    args = ", ".join(f"'{c}', `{c}E`, `{c}M`" for c in codes)
    stacked = f"stack({len(codes)}, {args}) as (variable, estimate, moe)"
    return df.selectExpr(*[f"`{k}`" for k in keys], stacked)


def distinct_wide_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats of wide rows (every column equal)."""
    return df.dropDuplicates()
