"""Column functions that turn published survey values into analysable numbers.

Published five-year estimates carry two kinds of noise that must be removed
before any arithmetic: sentinel codes that stand for "not available" and
margins of error stated at 90% confidence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values the survey publishes in place of a number: -111111111 times
# k for k = 1..9 (for example -666666666 for "too few sample cases").
SUPPRESSION_CODES: tuple[float, ...] = tuple(-111111111.0 * k for k in range(1, 10))

# Critical values of the standard normal distribution for two-sided intervals.
Z_90 = 1.645
Z_95 = 1.96


def is_suppression_code(c: Column) -> Column:
    """True where ``c`` holds one of the nine sentinel codes, NULL where ``c`` is NULL."""
    return c.isin(*SUPPRESSION_CODES)


def null_suppressed(c: Column) -> Column:
    """Replace the sentinel codes by NULL and keep every other value, zero and other negatives included."""
    return F.when(~is_suppression_code(c), c)


def rescale_moe(moe: Column, from_z: float = Z_90, to_z: float = Z_95) -> Column:
    """Restate a margin of error from one confidence level to another.

    Published margins are at 90%; the panel reports 95%. Pass ``from_z=Z_95``
    for data already at 95% so it is not scaled twice. The factor is a Python
    float so Spark keeps it a double rather than a decimal literal.
    """
    return moe * F.lit(float(to_z) / float(from_z))
