"""How unevenly population groups are spread over a county's tracts, and how sure that is.

The index of dissimilarity has no formula for its margin of error. The margin
comes from repeated draws of every cell within its own sampling error. Draws
are hashes of the tract, year and cell, so every run gives the same margins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.catalog import FIRST_YEAR, LAST_YEAR
from tractpanel.functions.cleaning import Z_95
from tractpanel.functions.geography import county_of_tract
from tractpanel.operators.cells import clean_cell_values
from tractpanel.operators.geography import PANEL_KEY, spine_years
from tractpanel.operators.measures import complete_on_spine
from tractpanel.plans.panel import SurveyTables, build_spine
from tractpanel.session import prepare_workers
from tractpanel.sources.tables import select_survey_cells

#: The cell of the people whom both groups are compared with, and those of the groups.
COMPARED_WITH = "B03002_003"
POPULATION_GROUPS = {"nhl_b": "B03002_004", "hl": "B03002_012"}
COUNTY_KEY = ("county_id", "census_tract_vintage", "year")


def group_counts(tables: SurveyTables) -> DataFrame:
    """Per spine tract-year: the counts and margins ``w`` and ``w_moe``, and the same of every population group."""
    names = {"w": COMPARED_WITH} | POPULATION_GROUPS
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    cells = clean_cell_values(select_survey_cells(tables.cells, years, variables=names.values()))
    of = [
        F.max(F.when(F.col("variable") == code, F.col(field))).alias(name + suffix)
        for name, code in names.items()
        for field, suffix in (("estimate", ""), ("moe", "_moe"))
    ]
    wide = cells.repartition("GEOID", "year").groupBy("GEOID", "year").agg(*of)
    counts = complete_on_spine(spine_years(build_spine(tables), years), wide)
    return counts.withColumn("county_id", county_of_tract(F.col("census_tract_id")))


def county_segregation(counts: DataFrame) -> DataFrame:
    """The index of dissimilarity per county, vintage, year and population group.

    It is the share of either group that would have to move for an even
    spread. Tracts without both counts are left out and counted in
    ``n_missing``. Two sums per county: the totals, then the differences,
    which are added up as decimals, so their order does not matter.
    """
    groups = F.array(*[F.struct(F.lit(g).alias("population_group"), F.col(g).alias("g")) for g in POPULATION_GROUPS])
    rows = counts.select(*COUNTY_KEY, "w", F.explode(groups).alias("x")).select(*COUNTY_KEY, "x.population_group", "w", "x.g")
    key = [*COUNTY_KEY, "population_group"]
    counted = F.col("w").isNotNull() & F.col("g").isNotNull()
    totals = rows.groupBy(*key).agg(
        F.sum(F.when(counted, F.col("w"))).alias("all_w"),
        F.sum(F.when(counted, F.col("g"))).alias("all_g"),
        F.count("*").alias("n_tracts"),
        F.count_if(~counted).alias("n_missing"),
    )
    apart = F.when((F.col("all_w") != 0) & (F.col("all_g") != 0), F.abs(F.col("g") / F.col("all_g") - F.col("w") / F.col("all_w")))
    return (
        rows.join(totals, key)
        .groupBy(*key, "n_tracts", "n_missing")
        .agg((F.sum(apart.cast("decimal(28,18)")).cast("double") / 2).alias("dissimilarity"))
        .select(*key, "dissimilarity", "n_tracts", "n_missing")
    )


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def normal_draws(seeds: np.ndarray, first: int, last: int) -> np.ndarray:
    """Standard normal numbers, one row per seed: the draws ``first`` to ``last`` (exclusive) of an endless series."""
    number = np.arange(first, last, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = mixed(mixed(seeds)[:, None] + number)
    radius = np.sqrt(-2 * np.log(((bits >> np.uint64(11)) + np.uint64(1)) / float(1 << 53)))
    return radius * np.cos(2 * np.pi * (mixed(bits + np.uint64(1)) >> np.uint64(11)) / float(1 << 53))


def simulated_indices(seeds: np.ndarray, w: np.ndarray, g: np.ndarray, w_error: np.ndarray, g_error: np.ndarray, group: int, draws: int) -> np.ndarray:
    """The index of one county for every draw in which it exists; a block of draws at a time, to bound the memory."""
    block = max(1, 2_000_000 // max(1, len(w)))
    found = []
    for first in range(0, draws, block):
        last = min(draws, first + block)
        ws = np.maximum(0, w[:, None] + w_error[:, None] * normal_draws(seeds, first, last))
        gs = np.maximum(0, g[:, None] + g_error[:, None] * normal_draws(seeds + np.uint64(group), first, last))
        all_w, all_g = ws.sum(axis=0), gs.sum(axis=0)
        whole = (all_w > 0) & (all_g > 0)
        found.append(np.abs(gs[:, whole] / all_g[whole] - ws[:, whole] / all_w[whole]).sum(axis=0) / 2)
    return np.concatenate(found)


def county_margins(counts: DataFrame, draws: int = 1_000) -> DataFrame:
    """``moe`` of the index per county, vintage, year and population group, from simulated counts.

    A county-year is simulated in one task: a county has at most a million
    tract numbers, and here a handful of numbers for each. With 1,000 draws
    the margin is within a few percent of its limit.
    """
    prepare_workers(counts.sparkSession)

    def simulate(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("census_tract_id")
        number = {c: rows[c].to_numpy() for c in ("w", "w_moe", "seed", *POPULATION_GROUPS, *(f"{g}_moe" for g in POPULATION_GROUPS))}
        moes = []
        for place, group in enumerate(POPULATION_GROUPS, 1):
            used = ~(np.isnan(number["w"]) | np.isnan(number[group]))
            w, w_moe, g, g_moe = (number[c][used] for c in ("w", "w_moe", group, f"{group}_moe"))
            errors = (np.nan_to_num(m) / Z_95 for m in (w_moe, g_moe))
            found = simulated_indices(number["seed"][used].view(np.uint64), w, g, *errors, place, draws)
            moes.append(Z_95 * float(found.std()) if len(found) else None)
        constant = (pa.array([k] * len(moes)) for k in key)
        return pa.table([*constant, pa.array(list(POPULATION_GROUPS)), pa.array(moes, pa.float64())], [*COUNTY_KEY, "population_group", "moe"])

    schema = "county_id string, census_tract_vintage string, year int, population_group string, moe double"
    return counts.withColumn("seed", F.xxhash64(*PANEL_KEY)).groupBy(*COUNTY_KEY).applyInArrow(simulate, schema)


def simulated_margins(counts: DataFrame, draws: int = 1_000) -> DataFrame:
    """The segregation index of every county with a simulated 95% margin; NULL where there is no index."""
    key = [*COUNTY_KEY, "population_group"]
    index = county_segregation(counts).select(*key, "dissimilarity")
    moe = F.when(F.col("dissimilarity").isNotNull(), F.col("moe"))
    return index.join(county_margins(counts, draws), key).select(*key, "dissimilarity", moe.alias("moe"))
