"""Margin-of-error arithmetic for derived survey estimates.

These follow the approximations the Census Bureau recommends for users who
combine published estimates: root-sum-of-squares for sums and the
proportion/ratio formulas for shares. Each rule lives in one function so a
correction stays local.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def proportion(n: Column, d: Column) -> Column:
    """``n / d``; NULL when either side is NULL or the total is zero (never NaN or infinity)."""
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), n / d)


def moe_of_proportion(n: Column, d: Column, moe_n: Column, moe_d: Column) -> Column:
    """Margin of error of ``n / d`` where ``n`` is a subset of ``d``.

    With ``p = n / d`` and ``x = moe_n^2 - p^2 * moe_d^2`` the result is
    ``sqrt(x) / d`` when ``x >= 0``; otherwise the ratio formula
    ``sqrt(moe_n^2 + p^2 * moe_d^2) / d`` applies. ``x`` is not clamped to
    zero. NULL when any input is NULL or the total is zero.
    """
    ok = n.isNotNull() & d.isNotNull() & moe_n.isNotNull() & moe_d.isNotNull() & (d != 0)
    p = n / d
    x = moe_n * moe_n - p * p * (moe_d * moe_d)
    y = moe_n * moe_n + p * p * (moe_d * moe_d)
    return F.when(ok, F.when(x >= 0, F.sqrt(x) / d).otherwise(F.sqrt(y) / d))


def moe_of_difference(moe_a: Column, moe_b: Column) -> Column:
    """Margin of error of a difference (or sum) of two independent estimates."""
    return F.sqrt(moe_a * moe_a + moe_b * moe_b)


def moe_of_sum_from_parts(sq_nonzero: Column, max_sq_zero: Column) -> Column:
    """Combine the two partial terms of the margin of error of a sum.

    The published rule adds the squared margins of all non-zero estimates and
    only the largest squared margin among the zero estimates, since zero cells
    share one design-based margin. Either term may be NULL when it is empty.
    """
    return F.sqrt(F.coalesce(sq_nonzero, F.lit(0.0)) + F.coalesce(max_sq_zero, F.lit(0.0)))


def moe_of_sum_aggregates(estimate: Column, moe: Column, prefix: str) -> list[Column]:
    """Aggregate expressions that let :func:`moe_of_sum` be evaluated after a ``groupBy``.

    Returns plain numeric aggregates (sums, maxima, counts) so Spark keeps the
    aggregation hash-based and partially combined before the shuffle.
    """
    return [
        F.sum(F.when(estimate != 0, moe * moe)).alias(f"{prefix}_sq_nonzero"),
        F.max(F.when(estimate == 0, moe * moe)).alias(f"{prefix}_max_sq_zero"),
        F.count_if(estimate.isNull() | moe.isNull()).alias(f"{prefix}_n_null"),
        F.count(F.lit(1)).alias(f"{prefix}_n"),
    ]


def moe_of_sum(prefix: str) -> Column:
    """Margin of error of a sum from the columns made by :func:`moe_of_sum_aggregates`.

    NULL when any summed estimate or margin is NULL, or nothing was summed.
    """
    return F.when(
        (F.col(f"{prefix}_n") > 0) & (F.col(f"{prefix}_n_null") == 0),
        moe_of_sum_from_parts(F.col(f"{prefix}_sq_nonzero"), F.col(f"{prefix}_max_sq_zero")),
    )


# Coefficient-of-variation bands commonly used to grade survey estimates:
# at most 12% is high reliability, at most 40% medium, above that low.
CV_HIGH = 0.12
CV_MEDIUM = 0.40


def coefficient_of_variation(value: Column, moe: Column, z: float = 1.96) -> Column:
    """Standard error over the absolute estimate, with the standard error taken as ``moe / z``.

    NULL when either input is NULL or the estimate is 0.
    """
    return F.when(value != 0, (moe / F.lit(z)) / F.abs(value))


def reliability_class(cv: Column) -> Column:
    """"high", "medium" or "low" by the coefficient-of-variation bands; NULL when ``cv`` is NULL."""
    return (
        F.when(cv <= F.lit(CV_HIGH), F.lit("high"))
        .when(cv <= F.lit(CV_MEDIUM), F.lit("medium"))
        .when(cv.isNotNull(), F.lit("low"))
    )
