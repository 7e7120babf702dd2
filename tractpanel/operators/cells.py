"""Operators on survey cells: latest-release selection, cleaning, tagging and audits.

A *cell* is one published value: tract (``GEOID``) x year x cell code
(``variable``). Stored extracts can hold exact repeats and later restatements
of a cell; every consumer first reduces them to one current row per cell.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.functions.cleaning import (
    SUPPRESSION_CODES,
    Z_90,
    Z_95,
    is_suppression_code,
    null_suppressed,
    rescale_moe,
)

CELL_KEY = ("GEOID", "year", "variable")
CELL_COLUMNS = ("GEOID", "state_code", "year", "variable", "estimate", "moe", "released_at")


def _release_order(tie_on_moe: bool = True) -> list[Column]:
    """Ordering fields for "latest release wins, ties to the larger estimate, then larger margin".

    NULLs sort lowest: each value is preceded by a not-NULL flag so a NULL can
    never tie with a real number.
    """
    fields = [
        F.col("released_at").alias("o_released_at"),
        F.col("estimate").isNotNull().alias("o_has_estimate"),
        F.coalesce(F.col("estimate"), F.lit(0.0)).alias("o_estimate"),
    ]
    if tie_on_moe:
        fields += [
            F.col("moe").isNotNull().alias("o_has_moe"),
            F.coalesce(F.col("moe"), F.lit(0.0)).alias("o_moe"),
        ]
    return fields


def latest_per_cell(
    cells: DataFrame,
    carry: Sequence[str] = ("state_code", "released_at"),
    key: Sequence[str] = CELL_KEY,
    tie_on_moe: bool = True,
) -> DataFrame:
    """One row per cell key: the latest release, ties to the larger estimate then the larger margin.

    Values are returned as stored. The winner is the lexicographic maximum of
    a struct. The rows are shuffled as they are, by tract and year: few cells
    are published more than once, so an aggregate before the shuffle would sort
    everything and save nothing. Measures group by tract and year too and need
    no further shuffle.
    """
    payload = [F.col("estimate").alias("estimate"), F.col("moe").alias("moe")]
    payload += [F.col(c).alias(f"c_{c}") for c in carry if c != "released_at"]
    winner = F.max(F.struct(*_release_order(tie_on_moe), *payload)).alias("w")
    out_cols = [F.col(k) for k in key]
    for c in carry:
        if c == "released_at":
            out_cols.append(F.col("w.o_released_at").alias("released_at"))
        else:
            out_cols.append(F.col(f"w.c_{c}").alias(c))
    out_cols += [F.col("w.estimate").alias("estimate"), F.col("w.moe").alias("moe")]
    return cells.repartition(*key[:-1]).groupBy(*key).agg(winner).select(*out_cols)


def clean_values(df: DataFrame, moe_z: float = Z_90, target_z: float = Z_95) -> DataFrame:
    """Sentinel codes to NULL in estimate and margin, margins restated at the target confidence."""
    return df.withColumns(
        {
            "estimate": null_suppressed(F.col("estimate")),
            "moe": rescale_moe(null_suppressed(F.col("moe")), moe_z, target_z),
        }
    )


def clean_survey_cells(cells: DataFrame, moe_z: float = Z_90) -> DataFrame:
    """One clean, current row per (GEOID, year, variable).

    The latest release wins (ties: larger estimate, then larger margin, NULL
    lowest); codes become NULL; margins are restated from 90% to 95%.
    """
    latest = latest_per_cell(cells, carry=("state_code", "released_at"))
    return clean_values(latest, moe_z).select(*CELL_COLUMNS)


def released_by(cells: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """Rows released up to a moment; one without a time zone, or text, is taken as UTC."""
    at = dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return cells.where(F.col("released_at") <= F.lit(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)))


def cells_as_of(cells: DataFrame, as_of: dt.datetime | str, moe_z: float = Z_90) -> DataFrame:
    """The clean cells as they stood at ``as_of`` (UTC): only rows released by then count."""
    return clean_survey_cells(released_by(cells, as_of), moe_z)


def clean_cell_values(cells: DataFrame, moe_z: float = Z_90) -> DataFrame:
    """Clean current cells reduced to what measures need: key, estimate and margin."""
    latest = latest_per_cell(cells, carry=())
    return clean_values(latest, moe_z)


def tag_cells(clean: DataFrame, roles: DataFrame) -> DataFrame:
    """Label each cell with every catalog measure it feeds and its role there.

    ``roles`` is the catalog in table layout. Spark broadcasts it by its size,
    and the join then needs no shuffle of the cells. A cell outside a measure's years is not tagged for it.
    """
    extra = [c for c in ("total_output", "output_name") if c in roles.columns]
    r = roles.select("variable", "measure", "role", "shape", "first_year", "last_year", *extra)
    return (
        clean.join(r, "variable")
        .where(F.col("year").between(F.col("first_year"), F.col("last_year")))
    )


def tag_cells_by_recipe(clean: DataFrame, roles: DataFrame) -> DataFrame:
    """(GEOID, year, variable, measure, role, estimate, moe) for every tagged cell."""
    return tag_cells(clean, roles).select("GEOID", "year", "variable", "measure", "role", "estimate", "moe")


def attach_denominator(clean: DataFrame, roles: DataFrame) -> DataFrame:
    """Each share numerator cell with its measure's total cell of the same tract and year.

    The total is looked up with a window over (GEOID, year, measure); such a
    group holds at most one row per catalog cell of the measure, so it is
    bounded by the catalog, not by the data.
    """
    from pyspark.sql import Window

    tagged = tag_cells(clean, roles.where(F.col("shape").isin("share", "share_sum")))
    w = Window.partitionBy("GEOID", "year", "measure")
    is_total = F.col("role") == "total"
    return (
        tagged.select(
            "GEOID",
            "year",
            "measure",
            "variable",
            "role",
            "estimate",
            "moe",
            F.max(F.when(is_total, F.col("estimate"))).over(w).alias("summary_est"),
            F.max(F.when(is_total, F.col("moe"))).over(w).alias("summary_moe"),
        )
        .where(F.col("role") == "numerator")
        .drop("role")
    )


# --------------------------------------------------------------------------
# Audits of the raw extract
# --------------------------------------------------------------------------

# Whole-value patterns. ``\z`` anchors at the very end: Java's ``$`` would also
# accept a value that ends in a line break.
GEOID_PATTERN = r"^[0-9]{11}\z"
VARIABLE_PATTERN = r"^[A-Z][0-9]{5}_[0-9]{3}\z"


def invalid_reason(first_year: int = 2010, last_year: int = 2023) -> Column:
    """The first failed check of a raw cell row, or NULL when the row passes.

    Checks run in order: tract id shape, state prefix, year range, cell-code
    shape, missing values, then negative values that are not sentinel codes.
    """
    geoid, state, year, var = F.col("GEOID"), F.col("state_code"), F.col("year"), F.col("variable")
    est, moe = F.col("estimate"), F.col("moe")

    def fails(c: Column) -> Column:
        return F.coalesce(c, F.lit(True))

    def negative(c: Column) -> Column:
        return (c < 0) & ~is_suppression_code(c)

    return (
        F.when(fails(~geoid.rlike(GEOID_PATTERN)), F.lit("bad_geoid"))
        .when(fails(F.substring(geoid, 1, 2) != state), F.lit("state_mismatch"))
        .when(fails(~year.between(first_year, last_year)), F.lit("bad_year"))
        .when(fails(~var.rlike(VARIABLE_PATTERN)), F.lit("bad_variable"))
        .when(est.isNull() | moe.isNull(), F.lit("null_value"))
        .when(negative(est) | negative(moe), F.lit("negative_value"))
    )


def check_cells(cells: DataFrame, first_year: int = 2010, last_year: int = 2023) -> DataFrame:
    """Every raw row, repeats included, with ``reason`` (NULL when it passes)."""
    return cells.select(*CELL_COLUMNS, invalid_reason(first_year, last_year).alias("reason"))


def write_checked_cells(checked: DataFrame, path: str) -> tuple[str, str]:
    """Write passing rows, unchanged, and failing rows with their reasons as two tables under ``path``.

    Returns the two folders. Either table can be empty. The checks are cheap,
    so each table is written in a pass of its own, without a shuffle.
    """
    passed, quarantined = f"{path.rstrip('/')}/passed", f"{path.rstrip('/')}/quarantined"
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(passed)
    checked.where(F.col("reason").isNotNull()).write.parquet(quarantined)
    return passed, quarantined


def restated_cells(cells: DataFrame) -> DataFrame:
    """Cells published more than once, with their first and latest values as stored.

    First each (cell, release time) is reduced to one row (ties to the larger
    estimate, then margin); release times are then unique within a cell, so
    the first and last values are plain ``min_by``/``max_by`` aggregates that
    stay hash-based.
    """
    version = (
        cells.groupBy(*CELL_KEY, "released_at")
        .agg(F.max(F.struct(*_release_order()[1:], F.col("estimate"), F.col("moe"))).alias("w"))
        .select(*CELL_KEY, "released_at", F.col("w.estimate").alias("estimate"), F.col("w.moe").alias("moe"))
    )
    per_cell = version.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("released_at").alias("first_released_at"),
        F.max("released_at").alias("last_released_at"),
        F.min_by("estimate", "released_at").alias("first_estimate"),
        F.max_by("estimate", "released_at").alias("last_estimate"),
        F.min_by("moe", "released_at").alias("first_moe"),
        F.max_by("moe", "released_at").alias("last_moe"),
    )
    same = F.col("first_estimate").eqNullSafe(F.col("last_estimate")) & F.col("first_moe").eqNullSafe(F.col("last_moe"))
    return (
        per_cell.where(F.col("n_versions") >= 2)
        .withColumn("changed", ~same)
        .select(
            *CELL_KEY,
            "n_versions",
            "first_released_at",
            "last_released_at",
            "first_estimate",
            "last_estimate",
            "first_moe",
            "last_moe",
            "changed",
        )
    )


def _code_label(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).when(is_suppression_code(c), c.cast("bigint").cast("string"))


def suppression_summary(cells: DataFrame) -> DataFrame:
    """Counts of suppressed or missing values per year, survey table, field and code.

    Counted over the current row of each cell, values as stored.
    """
    latest = latest_per_cell(cells, carry=(), tie_on_moe=True)
    labelled = latest.select(
        "year",
        F.substring_index(F.col("variable"), "_", 1).alias("table_id"),
        F.explode(
            F.array(
                F.struct(F.lit("estimate").alias("field"), _code_label(F.col("estimate")).alias("code")),
                F.struct(F.lit("moe").alias("field"), _code_label(F.col("moe")).alias("code")),
            )
        ).alias("f"),
    ).select("year", "table_id", "f.field", "f.code")
    return (
        labelled.where(F.col("code").isNotNull())
        .groupBy("year", "table_id", "field", "code")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )


def suppression_rate_by_state(cells: DataFrame) -> DataFrame:
    """Share of current cells with an unusable estimate or margin, per state, year and survey table.

    A value is unusable when it is NULL or a suppression code. Counted over
    the current row of each cell (values as stored); the state is the tract
    id's 2-digit prefix. Both aggregates are partial before their shuffle, so
    a state holding a large share of all cells does not land in one task.
    """
    latest = latest_per_cell(cells, carry=(), tie_on_moe=True)

    def unusable(c: Column) -> Column:
        return c.isNull() | is_suppression_code(c)

    counted = latest.groupBy(
        F.substring(F.col("GEOID"), 1, 2).alias("state_code"),
        "year",
        F.substring_index(F.col("variable"), "_", 1).alias("table_id"),
    ).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(unusable(F.col("estimate"))).alias("n_estimate_unusable"),
        F.count_if(unusable(F.col("moe"))).alias("n_moe_unusable"),
    )
    return counted.select(
        "state_code",
        "year",
        "table_id",
        "n_cells",
        "n_estimate_unusable",
        "n_moe_unusable",
        (F.col("n_estimate_unusable") / F.col("n_cells")).alias("estimate_unusable_rate"),
        (F.col("n_moe_unusable") / F.col("n_cells")).alias("moe_unusable_rate"),
    )


__all__ = [
    "CELL_COLUMNS",
    "CELL_KEY",
    "SUPPRESSION_CODES",
    "attach_denominator",
    "cells_as_of",
    "check_cells",
    "clean_cell_values",
    "clean_survey_cells",
    "clean_values",
    "invalid_reason",
    "latest_per_cell",
    "restated_cells",
    "suppression_rate_by_state",
    "suppression_summary",
    "tag_cells",
    "tag_cells_by_recipe",
    "write_checked_cells",
]
