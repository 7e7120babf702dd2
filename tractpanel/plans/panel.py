"""The tract-by-year panel: measures, margins, base-year dollars and reporting precision.

``build_panel`` is the flagship plan. It scans the survey cells once for all
measures, reduces them to the current clean value per cell, runs the measure
engine, completes the result on the tract spine, restates dollar medians in
2010 dollars and applies the published precision rules, all as one lazy
DataFrame plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractpanel.catalog import DEFAULT_CATALOG, FIRST_YEAR, LAST_YEAR, Catalog, Measure, dictionary_rows, wide_column_order
from tractpanel.functions.cleaning import Z_90
from tractpanel.functions.precision import formatter_for
from tractpanel.operators.cells import clean_cell_values, released_by
from tractpanel.operators.geography import (
    PANEL_KEY,
    in_scope_states,
    spine_years,
    tract_spine,
)
from tractpanel.operators.inflation import rebase_price_index
from tractpanel.operators.measures import complete_on_spine, wide_measures
from tractpanel.sources.tables import (
    read_price_index,
    read_price_index_csv,
    read_state_codes,
    read_survey_cells,
    read_tract_list,
    select_survey_cells,
)

BASE_YEAR = 2010


@dataclass(frozen=True)
class SurveyTables:
    """The inputs of a panel build, each read with its declared schema."""

    cells: DataFrame
    tract_list: DataFrame
    state_codes: DataFrame
    price_index: DataFrame

    @staticmethod
    def load(spark: SparkSession, tables_dir: str, price_index_csv: str | None = None) -> SurveyTables:
        """The tables of a folder; ``price_index_csv`` names a file (``year,annual_cpi``) to use for prices."""
        return StoredTables(spark, tables_dir, price_index_csv)


class StoredTables(SurveyTables):
    """Tables of a folder, each opened when it is first used, so a job needs only those it reads."""

    def __init__(self, spark: SparkSession, tables_dir: str, price_index_csv: str | None) -> None:
        self.__dict__.update(spark=spark, tables_dir=tables_dir, price_index_csv=price_index_csv)

    @cached_property
    def cells(self) -> DataFrame:
        return read_survey_cells(self.spark, self.tables_dir)

    @cached_property
    def tract_list(self) -> DataFrame:
        return read_tract_list(self.spark, self.tables_dir)

    @cached_property
    def state_codes(self) -> DataFrame:
        return read_state_codes(self.spark, self.tables_dir)

    @cached_property
    def price_index(self) -> DataFrame:
        if self.price_index_csv:
            return read_price_index_csv(self.spark, self.price_index_csv)
        return read_price_index(self.spark, self.tables_dir)


def panel_years(catalog: Catalog, years: Iterable[int] | None = None) -> list[int]:
    """The survey years to build, within those that the tract lists serve."""
    wanted = range(catalog.first_year, catalog.last_year + 1) if years is None else years
    return sorted({int(y) for y in wanted if FIRST_YEAR <= y <= LAST_YEAR})


def build_spine(tables: SurveyTables) -> DataFrame:
    """The tract spine of in-scope states, with a fail-fast check on repeated keys."""
    return tract_spine(tables.tract_list, in_scope_states(tables.state_codes))


def panel_cells(
    cells: DataFrame,
    catalog: Catalog,
    years: Iterable[int],
    as_of: dt.datetime | str | None = None,
    moe_z: float = Z_90,
) -> DataFrame:
    """Current clean values of the catalog's cells for the given years.

    Year and code filters are literal lists and reach the Parquet scan; an
    ``as_of`` moment (UTC) keeps only rows released by then. ``moe_z`` is the z
    value of the stored margins' confidence level: 1.645 for 90%, 1.96 for 95%.
    """
    raw = select_survey_cells(cells, years=years, variables=catalog.codes)
    if as_of is not None:
        raw = released_by(raw, as_of)
    return clean_cell_values(raw, moe_z)


def measure_table(
    tables: SurveyTables,
    measure: str,
    catalog: Catalog = DEFAULT_CATALOG,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """One measure (and any total it emits) per spine tract-year of the measure's years, unrounded."""
    m: Measure = catalog[measure]
    one = catalog.select([measure])
    ys = [y for y in panel_years(catalog, years) if m.first_year <= y <= m.last_year]
    wide = wide_measures(panel_cells(tables.cells, one, ys), one)
    sy = spine_years(build_spine(tables), ys)
    return complete_on_spine(sy, wide)


def tract_measures(tables: SurveyTables, catalog: Catalog = DEFAULT_CATALOG, years: Iterable[int] | None = None) -> DataFrame:
    """Every output of the catalog and its margin per spine tract-year, unrounded; needs no price index."""
    ys = panel_years(catalog, years)
    wide = wide_measures(panel_cells(tables.cells, catalog, ys), catalog)
    return complete_on_spine(spine_years(build_spine(tables), ys), wide)


def _panel_frame(
    tables: SurveyTables,
    catalog: Catalog,
    years: Iterable[int] | None,
    as_of: dt.datetime | str | None,
    cells: DataFrame | None,
    spine: DataFrame | None,
    formatted: bool,
    moe_z: float,
) -> DataFrame:
    ys = panel_years(catalog, years)
    clean = cells if cells is not None else panel_cells(tables.cells, catalog, ys, as_of, moe_z)
    ratios = None
    if any(m.deflate for m in catalog):
        ratios = rebase_price_index(tables.price_index, BASE_YEAR, strict=True)
    wide = wide_measures(clean, catalog, ratios=ratios, formatted=formatted)
    sy = spine_years(spine if spine is not None else build_spine(tables), ys)
    return complete_on_spine(sy, wide)


def unformatted_panel(
    tables: SurveyTables,
    catalog: Catalog = DEFAULT_CATALOG,
    years: Iterable[int] | None = None,
    as_of: dt.datetime | str | None = None,
    cells: DataFrame | None = None,
    spine: DataFrame | None = None,
    moe_z: float = Z_90,
) -> DataFrame:
    """The flat panel at full precision: keys, then per output its value, margin and any 2010 dollars.

    ``cells`` may supply already-clean cell values (key, estimate, margin) in
    place of reading the survey extract; ``spine`` a precomputed spine.
    Dollar medians are restated from their unrounded values.
    """
    completed = _panel_frame(tables, catalog, years, as_of, cells, spine, formatted=False, moe_z=moe_z)
    cols = [F.col(k) for k in PANEL_KEY] + [F.col(n).cast("double").alias(n) for n in wide_column_order(catalog)]
    return completed.select(*cols)


def column_metadata(catalog: Catalog = DEFAULT_CATALOG) -> dict[str, dict]:
    """Title and description per panel column; margins point at their measure."""
    meta = {name: {"title": title, "description": desc} for _, name, title, desc in dictionary_rows(catalog)}
    for name in wide_column_order(catalog):
        if name.endswith("_moe"):
            base = name[: -len("_moe")]
            meta[name] = {
                "title": f"Margin of error of {base}",
                "description": f"95% margin of error of {base}",
            }
    return meta


def published_types(flat: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Counts as 32-bit integers, everything else as is, with the dictionary as column metadata."""
    meta = column_metadata(catalog)
    cols = []
    for name in flat.columns:
        c = F.col(name).try_cast("int") if name.startswith("n_") else F.col(name)
        cols.append(c.alias(name, metadata=meta.get(name, {})))
    return flat.select(*cols)


def format_panel(flat: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Apply the reporting precision by column prefix to an unformatted flat panel."""
    cols = []
    for name in flat.columns:
        fn = None if name in PANEL_KEY else formatter_for(name)
        cols.append((fn(F.col(name)) if fn else F.col(name)).alias(name))
    return published_types(flat.select(*cols), catalog)


def build_panel(
    tables: SurveyTables,
    catalog: Catalog = DEFAULT_CATALOG,
    years: Iterable[int] | None = None,
    as_of: dt.datetime | str | None = None,
    cells: DataFrame | None = None,
    spine: DataFrame | None = None,
    moe_z: float = Z_90,
) -> DataFrame:
    """The published flat panel: formatted values, ``n_*`` as integers, metadata on every column.

    Formatting happens in the engine's long form, before the widening
    aggregate, so each rounding rule is generated once.
    """
    completed = _panel_frame(tables, catalog, years, as_of, cells, spine, formatted=True, moe_z=moe_z)
    flat = completed.select(*[F.col(k) for k in PANEL_KEY], *[F.col(n) for n in wide_column_order(catalog)])
    return published_types(flat, catalog)


def value_columns(catalog: Catalog = DEFAULT_CATALOG) -> list[str]:
    """Panel columns that hold a measure or an adjusted median (not margins)."""
    return [c for c in wide_column_order(catalog) if not c.endswith("_moe")]


def moe_columns(catalog: Catalog = DEFAULT_CATALOG) -> list[str]:
    return [c for c in wide_column_order(catalog) if c.endswith("_moe")]


def to_map_form(flat: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Keys, ``value`` map (every measure and adjusted median) and ``moe`` map (every measure), as doubles."""

    def as_map(names: list[str]) -> F.Column:
        pairs = []
        for n in names:
            pairs += [F.lit(n), F.col(n).cast("double")]
        return F.create_map(*pairs)

    values = value_columns(catalog)
    moes = [c[: -len("_moe")] for c in moe_columns(catalog)]
    return flat.select(
        *PANEL_KEY,
        as_map(values).alias("value"),
        F.create_map(*[x for n in moes for x in (F.lit(n), F.col(f"{n}_moe").cast("double"))]).alias("moe"),
    )


def panel_long(flat: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """One row per panel row and value column: measure, value and its margin (NULL for adjusted medians)."""
    names = value_columns(catalog)
    moe_of = {c[: -len("_moe")] for c in moe_columns(catalog)}
    entries = [
        F.struct(
            F.lit(n).alias("measure"),
            F.col(n).cast("double").alias("value"),
            (F.col(f"{n}_moe").cast("double") if n in moe_of else F.lit(None).cast("double")).alias("moe"),
        )
        for n in names
    ]
    return flat.select(*PANEL_KEY, F.explode(F.array(*entries)).alias("e")).select(
        *PANEL_KEY, "e.measure", "e.value", "e.moe"
    )
