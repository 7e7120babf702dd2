"""Reporting precision for published panel columns.

The panel states its precision by column-name prefix: fractions carry three
decimals, counts are whole numbers and medians keep three significant digits.
Spark's own ``round``/``bround`` disagree with the published rounding on
binary-inexact ties (0.0625 or 1/80), and ``round`` rejects a per-row scale,
so each rule is written out from ``floor``, ``ceil`` and ``rint``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_decimals(x: Column, digits: int = 3) -> Column:
    """Round to ``digits`` decimals: the nearer of the floor and ceiling candidates.

    Distances are measured in doubles between ``x`` and the two candidates
    ``floor(x * 10^d) / 10^d`` and ``ceil(x * 10^d) / 10^d``; an exact tie goes
    to the candidate whose last digit is even. NULL stays NULL.
    """
    scale = float(10**digits)
    lo_units = F.floor(x * F.lit(scale))
    lo = lo_units / F.lit(scale)
    hi = F.ceil(x * F.lit(scale)) / F.lit(scale)
    d_lo = x - lo
    d_hi = hi - x
    even_lo = F.pmod(lo_units, F.lit(2)) == 0
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(d_lo < d_hi, lo)
        .when(d_hi < d_lo, hi)
        .when(even_lo, lo)
        .otherwise(hi)
    )


def truncate_count(x: Column) -> Column:
    """Whole number by truncation toward zero, as a 32-bit integer; NULL beyond its range."""
    return x.try_cast("int")


def signif(x: Column, digits: int = 3) -> Column:
    """Keep ``digits`` significant digits, ties to even; zero stays zero, NULL stays NULL.

    With ``e = digits - 1 - floor(log10(|x|))``, values are scaled by ``10^e``
    (or divided by ``10^-e`` when ``e`` is negative, to avoid inexact
    reciprocals), rounded half-to-even and scaled back.
    """
    ax = F.abs(x)
    e = F.lit(digits - 1) - F.floor(F.log10(F.when(ax > 0, ax)))
    up = F.rint(x * F.pow(F.lit(10.0), e)) / F.pow(F.lit(10.0), e)
    down = F.rint(x / F.pow(F.lit(10.0), -e)) * F.pow(F.lit(10.0), -e)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(x == 0, F.lit(0.0))
        .when(e >= 0, up)
        .otherwise(down)
    )


# Column-name prefix -> formatter, in the order the panel documents them.
PREFIX_FORMATS: dict[str, Callable[[Column], Column]] = {
    "fraction_": round_decimals,
    "n_": truncate_count,
    "median_": signif,
}


def formatter_for(name: str) -> Callable[[Column], Column] | None:
    """The formatter that applies to a column name, or None for keys and other columns."""
    for prefix, fn in PREFIX_FORMATS.items():
        if name.startswith(prefix):
            return fn
    return None


def format_by_prefix(df: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Apply the prefix rules to every matching column, ``_moe`` and ``_2010adj`` siblings included.

    Built as a single ``select`` so the whole projection stays in one
    code-generated stage.
    """
    skipped = set(skip)
    cols = []
    for name in df.columns:
        fn = None if name in skipped else formatter_for(name)
        cols.append(fn(F.col(name)).alias(name) if fn else F.col(name))
    return df.select(*cols)
