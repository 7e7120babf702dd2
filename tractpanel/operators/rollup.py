"""Area roll-ups of tract measures: counties and states from their tracts.

Tract rows are tagged with their areas by a narrow explode (one county and
one state per tract), then aggregated with partial aggregation before the
shuffle, so a state holding a large share of all tracts costs one partial
buffer per task rather than one oversized task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.functions.geography import county_of_tract, state_of_tract
from tractpanel.functions.uncertainty import moe_of_proportion, moe_of_sum_from_parts, proportion

AREA_KEY = ("level", "area_id", "census_tract_vintage", "year", "measure")


def with_areas(df: DataFrame) -> DataFrame:
    """Each tract row twice: once under its county (5-digit prefix), once under its state (2-digit prefix)."""
    areas = F.array(
        F.struct(F.lit("county").alias("level"), county_of_tract(F.col("census_tract_id")).alias("area_id")),
        F.struct(F.lit("state").alias("level"), state_of_tract(F.col("census_tract_id")).alias("area_id")),
    )
    rest = [c for c in df.columns]
    return df.select(*rest, F.explode(areas).alias("a")).select("a.level", "a.area_id", *rest)


def _sum_with_moe(value: Column, moe: Column, ok: Column, prefix: str) -> list[Column]:
    return [
        F.sum(F.when(ok, value)).alias(f"{prefix}_sum"),
        F.sum(F.when(ok & (value != 0), moe * moe)).alias(f"{prefix}_sq_nonzero"),
        F.max(F.when(ok & (value == 0), moe * moe)).alias(f"{prefix}_max_sq_zero"),
    ]


def _moe(prefix: str) -> Column:
    return moe_of_sum_from_parts(F.col(f"{prefix}_sq_nonzero"), F.col(f"{prefix}_max_sq_zero"))


def rollup_counts(long_counts: DataFrame) -> DataFrame:
    """Sums of tract counts per area, vintage, year and measure, with the margin of each sum.

    ``long_counts``: one row per spine tract-year and measure (census_tract_id,
    census_tract_vintage, year, measure, value, moe). Tracts whose value or
    margin is NULL are left out and counted in ``n_missing``.
    """
    ok = F.col("value").isNotNull() & F.col("moe").isNotNull()
    agg = with_areas(long_counts).groupBy(*AREA_KEY).agg(
        F.count(F.lit(1)).alias("n_tracts"),
        F.count_if(~ok).alias("n_missing"),
        *_sum_with_moe(F.col("value"), F.col("moe"), ok, "v"),
    )
    counted = F.col("n_tracts") - F.col("n_missing") > 0
    return agg.select(
        *AREA_KEY,
        F.when(counted, F.col("v_sum")).alias("estimate"),
        F.when(counted, _moe("v")).alias("moe"),
        "n_tracts",
        "n_missing",
    )


def area_tract_counts(spine_yrs: DataFrame) -> DataFrame:
    """Spine tracts per area, vintage and year."""
    return with_areas(spine_yrs).groupBy("level", "area_id", "census_tract_vintage", "year").agg(
        F.count(F.lit(1)).alias("n_tracts")
    )


def rollup_shares(share_inputs: DataFrame, spine_yrs: DataFrame, measure_years: DataFrame) -> DataFrame:
    """Area shares from tract numerators and totals, with margins of error.

    ``share_inputs``: (census_tract_id, census_tract_vintage, year, measure, n,
    mn, d, md) for spine tract-years that have data. ``measure_years``:
    (measure, year) for each share measure's years (a few hundred rows at
    most, broadcast). Every area with spine tracts gets a row per measure and
    year; tracts with any of the four inputs NULL, or no data, are counted in
    ``n_missing``. The area share is N / D of the summed parts.
    """
    ok = F.col("n").isNotNull() & F.col("mn").isNotNull() & F.col("d").isNotNull() & F.col("md").isNotNull()
    summed = (
        with_areas(share_inputs.where(ok))
        .groupBy(*AREA_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_counted"),
            *_sum_with_moe(F.col("n"), F.col("mn"), F.lit(True), "n"),
            *_sum_with_moe(F.col("d"), F.col("md"), F.lit(True), "d"),
        )
    )
    dense = area_tract_counts(spine_yrs).join(F.broadcast(measure_years), "year")
    joined = dense.join(summed, list(AREA_KEY), "left")
    counted = F.coalesce(F.col("n_counted"), F.lit(0)) > 0
    big_n = F.when(counted, F.col("n_sum"))
    big_d = F.when(counted, F.col("d_sum"))
    mn, md = F.when(counted, _moe("n")), F.when(counted, _moe("d"))
    return joined.select(
        *AREA_KEY,
        proportion(big_n, big_d).alias("value"),
        moe_of_proportion(big_n, big_d, mn, md).alias("moe"),
        "n_tracts",
        (F.col("n_tracts") - F.coalesce(F.col("n_counted"), F.lit(0))).alias("n_missing"),
    )


def long_from_wide(df: DataFrame, outputs: Iterable[str], years: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Unpivot ``<output>``/``<output>_moe`` column pairs into (measure, value, moe) rows.

    With ``years``, an output's rows are kept only inside its (first, last) years.
    """
    key = ["census_tract_id", "census_tract_vintage", "year"]
    entries = []
    for o in outputs:
        e = F.struct(F.lit(o).alias("measure"), F.col(o).alias("value"), F.col(f"{o}_moe").alias("moe"))
        if years and o in years:
            lo, hi = years[o]
            e = F.when(F.col("year").between(lo, hi), e)
        entries.append(e)
    return (
        df.select(*key, F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*key, "e.measure", "e.value", "e.moe")
    )


def state_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of tract values per state and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    aggregate runs before the shuffle; with ``accuracy`` 10,000 the rank error
    is at most 0.01% of the group size. ``n_tracts`` is exact.
    """
    v = values.where(F.col("value").isNotNull()).select(
        state_of_tract(F.col("census_tract_id")).alias("state_code"), "year", "value"
    )
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return v.groupBy("state_code", "year").agg(F.count(F.lit(1)).alias("n_tracts"), q.alias("q")).select(
        "state_code",
        "year",
        "n_tracts",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )
