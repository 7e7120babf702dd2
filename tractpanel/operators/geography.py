"""Geography operators: states in scope, the tract spine and audits of tract coverage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractpanel.functions.geography import (
    BOUNDARY_YEAR_OF_VINTAGE,
    TERRITORY_NAMES,
    not_territory,
    vintage_of_boundary_year,
    vintage_of_year,
)

SPINE_KEY = ("census_tract_id", "census_tract_vintage")
PANEL_KEY = ("census_tract_id", "census_tract_vintage", "year")


def in_scope_states(state_codes: DataFrame, territories: tuple[str, ...] = TERRITORY_NAMES) -> DataFrame:
    """Distinct (state_code, state_name) pairs, leaving out the territories by exact name."""
    return (
        state_codes.where(not_territory(F.col("state_name"), territories))
        .select("state_code", "state_name")
        .distinct()
    )


def in_scope_state_codes(state_codes: DataFrame, territories: tuple[str, ...] = TERRITORY_NAMES) -> list[str]:
    """The in-scope state codes as a list (two characters each), for literal filters that reach the Parquet scan."""
    rows = (
        state_codes.where(not_territory(F.col("state_name"), territories))
        .select("state_code")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows if r[0] is not None)


def tract_spine(tract_list: DataFrame, states: DataFrame) -> DataFrame:
    """The tracts that must appear in the panel: in-scope tracts of both vintages.

    One row per (census_tract_id, census_tract_vintage); a tract may appear in
    both vintages. ``states`` has the ``state_code`` values in scope. A repeated key fails the job: it would multiply panel rows.
    """
    boundary_years = sorted(BOUNDARY_YEAR_OF_VINTAGE.values())
    tracts = (
        tract_list.where(F.col("boundary_year").isin(boundary_years))
        .join(states.select(F.col("state_code").alias("STATEFP")), "STATEFP", "left_semi")
        .select(
            F.col("GEOID").alias("census_tract_id"),
            vintage_of_boundary_year(F.col("boundary_year")).alias("census_tract_vintage"),
        )
    )
    counted = tracts.groupBy(*SPINE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        F.when(
            F.col("n") > 1,
            F.raise_error(F.concat(F.lit("tract spine has a repeated key: "), F.col("census_tract_id"))),
        )
        .otherwise(F.col("census_tract_id"))
        .alias("census_tract_id"),
        "census_tract_vintage",
    )


def vintage_years(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """(census_tract_vintage, year) for the given survey years."""
    from tractpanel.sources.local import local_frame

    rows = [(str((int(y) // 10) * 10), int(y)) for y in sorted(set(years))]
    return local_frame(spark, rows, "census_tract_vintage string, year int")


def spine_years(spine: DataFrame, years: Iterable[int]) -> DataFrame:
    """Every spine tract crossed with the survey years its vintage serves.

    The year table is built from the parameter (a handful of rows) and
    broadcast; the join is an equality on the vintage, not a cross product.
    """
    spark = spine.sparkSession
    vy = vintage_years(spark, years)
    return spine.join(F.broadcast(vy), "census_tract_vintage").select(*PANEL_KEY)


def orphan_cells(cells: DataFrame, spine: DataFrame, tract_list: DataFrame) -> DataFrame:
    """Tract-years with survey data but no place in the spine, and why.

    ``not_listed``: the tract is absent from the tract list of the year's
    vintage; ``out_of_scope``: listed, but its state is out of scope.
    ``n_cells`` counts distinct cell codes.
    """
    tract_years = (
        cells.select("GEOID", "year", "variable")
        .distinct()
        .groupBy("GEOID", "year")
        .agg(F.count(F.lit(1)).alias("n_cells"))
        .withColumn("census_tract_vintage", vintage_of_year(F.col("year")))
    )
    orphans = tract_years.join(
        spine.withColumnRenamed("census_tract_id", "GEOID"),
        ["GEOID", "census_tract_vintage"],
        "left_anti",
    )
    listed = (
        tract_list.select(
            "GEOID", vintage_of_boundary_year(F.col("boundary_year")).alias("census_tract_vintage")
        )
        .where(F.col("census_tract_vintage").isNotNull())
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    return orphans.join(listed, ["GEOID", "census_tract_vintage"], "left").select(
        "GEOID",
        "year",
        "n_cells",
        F.when(F.col("listed"), F.lit("out_of_scope")).otherwise(F.lit("not_listed")).alias("reason"),
    )


def tract_vintage_overlap(tract_list: DataFrame) -> DataFrame:
    """Per state (all, territories included): tracts listed in one vintage only or in both."""
    y10, y20 = BOUNDARY_YEAR_OF_VINTAGE["2010"], BOUNDARY_YEAR_OF_VINTAGE["2020"]
    per_tract = tract_list.groupBy("STATEFP", "GEOID").agg(
        F.max(F.col("boundary_year") == y10).alias("in_2010"),
        F.max(F.col("boundary_year") == y20).alias("in_2020"),
    )
    return per_tract.groupBy(F.col("STATEFP").alias("state_code")).agg(
        F.count_if(F.col("in_2010") & ~F.col("in_2020")).alias("n_2010_only"),
        F.count_if(~F.col("in_2010") & F.col("in_2020")).alias("n_2020_only"),
        F.count_if(F.col("in_2010") & F.col("in_2020")).alias("n_both"),
    )
