"""Estimates for hidden small counts that add up to the published totals of their tract and state."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.functions.geography import state_of_tract
from tractpanel.operators.geography import PANEL_KEY
from tractpanel.session import prepare_workers, stored

STATE_KEY = ("state", "census_tract_vintage", "year")


def fit_factors(hidden: np.ndarray, tract_rest: np.ndarray, code_rest: np.ndarray, steps: int = 10_000, error: float = 1e-6) -> np.ndarray:
    """One factor per code, so that tract rests shared out by them add up to the code rests.

    ``hidden`` says which codes each row lacks, ``tract_rest`` what these
    codes hold together there, ``code_rest`` what each code holds in all rows.
    """
    factors = np.where(code_rest > 0, code_rest, 0.0)
    for _ in range(steps):
        weight = hidden @ factors
        per_row = np.divide(tract_rest, weight, out=np.zeros(len(weight)), where=weight > 0)
        sums = factors * (per_row @ hidden)
        if np.all(np.abs(sums - code_rest) <= error * np.maximum(1.0, code_rest)):
            break
        factors = np.divide(factors * code_rest, sums, out=np.zeros(len(factors)), where=sums > 0)
    return factors


def fill_suppressed(cells: DataFrame, tract_totals: DataFrame, state_totals: DataFrame, variables: list[str]) -> DataFrame:
    """Every cell's ``estimate``, and whether it was hidden and is now ``filled``.

    ``cells`` has one row per tract, vintage, year and variable, with a NULL
    estimate where the count is hidden; ``tract_totals`` has a ``total`` per
    tract, vintage and year, ``state_totals`` one per state, vintage, year and
    variable. A hidden cell is the product of a factor for its tract-year and
    one for its code in the state and year.

    Tract-years that lack the same codes need the same code factors, so they
    are added up first. What is left to fit in one task does not grow with the
    tracts: at most one row for each set of hidden codes.
    """
    prepare_workers(cells.sparkSession)
    place = F.create_map(*[F.lit(x) for i, v in enumerate(variables) for x in (v, i)])[F.col("variable")]
    bit = F.element_at(F.lit([1 << i for i in range(len(variables))]).cast("array<bigint>"), place + 1)
    cells = cells.withColumn("state", state_of_tract(F.col("census_tract_id")))
    unknown = F.col("estimate").isNull()
    tracts = (
        cells.groupBy("state", *PANEL_KEY)
        .agg(
            F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("known"),
            F.coalesce(F.sum(F.when(unknown, bit)), F.lit(0)).alias("lacks"),
        )
        .join(tract_totals.select(*PANEL_KEY, "total"), list(PANEL_KEY))
        .select("state", *PANEL_KEY, "lacks", F.greatest(F.lit(0.0), F.col("total") - F.col("known")).alias("rest"))
    )
    tracts = stored(tracts.where("lacks <> 0"))
    alike = tracts.groupBy(*STATE_KEY, "lacks").agg(F.sum("rest").alias("rest")).withColumn("variable", F.lit(None).cast("string"))
    known = cells.groupBy(*STATE_KEY, "variable").agg(F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("known"))
    codes = known.join(state_totals.select(*STATE_KEY, "variable", "total"), [*STATE_KEY, "variable"]).select(
        *STATE_KEY, F.lit(None).cast("bigint").alias("lacks"), F.greatest(F.lit(0.0), F.col("total") - F.col("known")).alias("rest"), "variable"
    )

    def fit(key: tuple, rows: pa.Table) -> pa.Table:
        rests = dict(zip(rows["variable"].to_pylist(), rows["rest"].to_pylist()))
        sets = rows.filter(rows["lacks"].is_valid()).sort_by("lacks")
        lacks, shift = sets["lacks"].to_numpy(), np.arange(len(variables))
        hidden = (lacks[:, None] >> shift & 1).astype(float)
        factors = fit_factors(hidden, sets["rest"].to_numpy(), np.array([rests.get(v, 0.0) for v in variables]))
        return pa.table([*(pa.array([k]) for k in key), pa.array([factors.tolist()])], [*STATE_KEY, "factors"])

    schema = "state string, census_tract_vintage string, year int, factors array<double>"
    factors = alike.unionByName(codes).groupBy(*STATE_KEY).applyInArrow(fit, schema)
    lacking = F.filter("factors", lambda f, i: F.getbit("lacks", i) == 1)
    weight = F.aggregate(lacking, F.lit(0.0), lambda a, b: a + b)
    shared = tracts.join(factors, list(STATE_KEY)).select(*PANEL_KEY, "factors", F.when(weight > 0, F.col("rest") / weight).otherwise(0.0).alias("factor"))
    filled = F.col("factor") * F.get("factors", place)
    return cells.join(shared, list(PANEL_KEY), "left").select(
        *PANEL_KEY, "variable", F.coalesce("estimate", filled).alias("estimate"), unknown.alias("filled")
    )
