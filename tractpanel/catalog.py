"""The measure catalog: which survey cells make which panel measure, and how.

A catalog entry names an output column, its *shape* (how cells combine), the
numerator cells, the total cell, the years it is produced and whether a
base-year dollar column is added. The same information can arrive as a table
(one row per measure and cell, with a role) and is converted both ways, so a
new measure is one more entry rather than new code.

Shapes:

``share``       one numerator cell over the total cell
``share_sum``   the sum of several numerator cells over the total cell
``count_sum``   the sum of several cells, with the total emitted as its own count
``count_pair``  one cell and the total, both as counts
``direct``      one published cell (a median or a count) passed through
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractpanel.sources.schemas import RECIPE_CELLS_SCHEMA

SHAPES = ("share", "share_sum", "count_sum", "count_pair", "direct")
SHARE_SHAPES = ("share", "share_sum")
ROLES = ("numerator", "total", "value")

FIRST_YEAR = 2010
LAST_YEAR = 2023


@dataclass(frozen=True)
class Measure:
    """One catalog entry."""

    name: str
    shape: str
    numerators: tuple[str, ...]
    total: str | None = None
    total_output: str | None = None
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    deflate: bool = False
    #: Output name, title and description, for the data dictionary.
    texts: tuple[tuple[str, str | None, str | None], ...] = ()

    def __post_init__(self) -> None:
        if self.shape not in SHAPES:
            raise ValueError(f"{self.name}: unknown shape {self.shape!r}")
        if not self.numerators:
            raise ValueError(f"{self.name}: needs at least one cell")
        if self.shape in ("share", "count_pair", "direct") and len(self.numerators) != 1:
            raise ValueError(f"{self.name}: shape {self.shape} takes exactly one cell")
        if self.shape == "direct" and self.total is not None:
            raise ValueError(f"{self.name}: a direct measure has no total")
        if self.shape != "direct" and self.total is None:
            raise ValueError(f"{self.name}: shape {self.shape} needs a total cell")
        if self.total is not None and self.total in self.numerators:
            raise ValueError(f"{self.name}: {self.total} is both a part and the total")
        if self.total_output is not None and self.total is None:
            raise ValueError(f"{self.name}: there is no total to emit as {self.total_output}")
        if self.first_year > self.last_year:
            raise ValueError(f"{self.name}: empty year range")

    @property
    def cells(self) -> tuple[str, ...]:
        return self.numerators + ((self.total,) if self.total else ())

    @property
    def outputs(self) -> tuple[str, ...]:
        """Output names in panel order: the measure, then the emitted total."""
        return (self.name,) + ((self.total_output,) if self.total_output else ())

    @property
    def adjusted_name(self) -> str | None:
        return f"{self.name}_2010adj" if self.deflate else None

    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)


def cells_of(table: str, numbers: Iterable[int]) -> tuple[str, ...]:
    """Cell codes ``<table>_<nnn>`` for the given cell numbers."""
    return tuple(f"{table}_{n:03d}" for n in numbers)


def _cells(table: str, *numbers: int) -> tuple[str, ...]:
    return cells_of(table, numbers)


# The default catalog: 26 measures over 97 cells of 19 survey tables, in panel
# order. Cell numbers are the published table layouts' line numbers.
DEFAULT_MEASURES: tuple[Measure, ...] = (
    Measure("fraction_poverty", "share", _cells("B17001", 2), "B17001_001"),
    Measure(
        "n_children_lt18", "count_sum", _cells("B01001", 3, 4, 5, 6, 27, 28, 29, 30),
        "B01001_001", total_output="n_pop",
    ),
    Measure("n_household_lt18", "count_pair", _cells("B11005", 2), "B11005_001", total_output="n_household"),
    Measure(
        "fraction_insured", "share_sum",
        _cells("B27001", 4, 7, 10, 13, 16, 19, 22, 25, 28, 32, 35, 38, 41, 44, 47, 50, 53, 56),
        "B27001_001", first_year=2012,
    ),
    Measure("fraction_snap", "share", _cells("B19058", 2), "B19058_001"),
    Measure("fraction_fam_nospouse", "share", _cells("B11001", 4), "B11001_002"),
    Measure("fraction_employment", "share", _cells("B23025", 4), "B23025_003", first_year=2011),
    Measure("n_housing_units", "direct", _cells("B25001", 1)),
    Measure("median_home_value", "direct", _cells("B25077", 1), deflate=True),
    Measure("fraction_housing_renters", "share", _cells("B25003", 3), "B25003_001", first_year=2011),
    Measure("median_rent_to_income_percentage", "direct", _cells("B25071", 1)),
    Measure("fraction_high_rent", "share_sum", _cells("B25070", 7, 8, 9, 10), "B25070_001"),
    Measure("fraction_conditions", "share_sum", _cells("B25123", 3, 4, 5, 6, 9, 10, 11, 12), "B25123_001"),
    Measure("fraction_builtbf1970", "share_sum", _cells("B25034", 7, 8, 9, 10), "B25034_001"),
    Measure("fraction_vacant", "share", _cells("B25002", 3), "B25002_001"),
    Measure("fraction_nhl", "share", _cells("B03002", 2), "B03002_001"),
    Measure("fraction_nhl_w", "share", _cells("B03002", 3), "B03002_001"),
    Measure("fraction_nhl_b", "share", _cells("B03002", 4), "B03002_001"),
    Measure("fraction_nhl_o", "share_sum", _cells("B03002", 5, 6, 7, 8, 9), "B03002_001"),
    Measure("fraction_hl", "share", _cells("B03002", 12), "B03002_001"),
    Measure("fraction_hl_w", "share", _cells("B03002", 13), "B03002_001"),
    Measure("fraction_hl_b", "share", _cells("B03002", 14), "B03002_001"),
    Measure("fraction_hl_o", "share_sum", _cells("B03002", 15, 16, 17, 18, 19), "B03002_001"),
    Measure("fraction_lesh", "share_sum", _cells("C16002", 4, 7, 10, 13), "C16002_001", first_year=2016),
    Measure("median_income", "direct", _cells("B19013", 1), deflate=True),
    Measure("fraction_hs", "share_sum", _cells("B15003", 17, 18, 19, 20, 21, 22, 23, 24, 25), "B15003_001", first_year=2012),
)


@dataclass(frozen=True)
class Catalog:
    """An ordered, validated set of measures."""

    measures: tuple[Measure, ...]
    by_name: dict[str, Measure] = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        names: dict[str, Measure] = {}
        outputs: set[str] = set()
        for m in self.measures:
            for o in m.outputs:
                if o in outputs:
                    raise ValueError(f"output {o} is defined twice")
                outputs.add(o)
            names[m.name] = m
        object.__setattr__(self, "by_name", names)

    def __iter__(self):
        return iter(self.measures)

    def __getitem__(self, name: str) -> Measure:
        return self.by_name[name]

    def select(self, names: Sequence[str]) -> Catalog:
        return Catalog(tuple(self.by_name[n] for n in names))

    @property
    def codes(self) -> tuple[str, ...]:
        seen: dict[str, None] = {}
        for m in self.measures:
            for c in m.cells:
                seen.setdefault(c, None)
        return tuple(seen)

    @property
    def outputs(self) -> tuple[str, ...]:
        return tuple(o for m in self.measures for o in m.outputs)

    @property
    def first_year(self) -> int:
        return min(m.first_year for m in self.measures)

    @property
    def last_year(self) -> int:
        return max(m.last_year for m in self.measures)

    def output_first_year(self) -> dict[str, int]:
        return {o: m.first_year for m in self.measures for o in m.outputs}

    def output_last_year(self) -> dict[str, int]:
        return {o: m.last_year for m in self.measures for o in m.outputs}

    def role_rows(self) -> list[tuple]:
        """One row per (measure, cell) in the catalog table's layout."""
        rows = []
        for m in self.measures:
            role = "value" if m.shape == "direct" else "numerator"
            for c in m.numerators:
                rows.append((m.name, c, role, m.shape, m.first_year, m.last_year, m.deflate, None))
            if m.total:
                rows.append((m.name, m.total, "total", m.shape, m.first_year, m.last_year, m.deflate, m.total_output))
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The catalog as a table with the ``recipe_cells`` layout."""
        from tractpanel.sources.local import local_frame

        return local_frame(spark, self.role_rows(), RECIPE_CELLS_SCHEMA)

    def role_frame(self, spark: SparkSession) -> DataFrame:
        """(variable, measure, role, shape, first_year, last_year, total_output) for tagging cells.

        Every row of a measure carries the name of the total it emits (or
        NULL), so the name can be a grouping key instead of an aggregate.
        """
        from tractpanel.sources.local import local_frame

        rows = [
            (v, m, role, shape, fy, ly, self.by_name[m].total_output)
            for (m, v, role, shape, fy, ly, _d, _o) in self.role_rows()
        ]
        return local_frame(
            spark,
            rows,
            "variable string, measure string, role string, shape string, first_year int, last_year int, total_output string",
        )


DEFAULT_CATALOG = Catalog(DEFAULT_MEASURES)


def _texts(rows: list, name: str, total_output: str | None) -> tuple[tuple[str, str | None, str | None], ...]:
    """Dictionary texts of a measure and of the total it emits, from rows that have any."""
    found = {}
    for r in sorted(rows, key=lambda r: r["variable"]):
        output = total_output if r["role"] == "total" else name
        if output and r["title"] is not None:
            found.setdefault(output, (output, r["title"], r["description"]))
    return tuple(found.values())


def catalog_from_frame(df: DataFrame) -> Catalog:
    """Read a catalog table (``recipe_cells`` layout) into a :class:`Catalog`.

    The catalog shapes the query plan, one output column per measure, so it is
    read to Spark's driver. Columns ``title`` and ``description`` are optional:
    on a total's row they describe the count that it emits, on other rows the
    measure. Rows repeated exactly count once. Measures keep the order of their first
    appearance in the default catalog, then by name, so output columns are
    stable whatever the table's row order.
    """
    rows = (
        df.select(
            *("measure", "variable", "role", "shape", "first_year", "last_year", "deflate", "output_name"),
            *(c if c in df.columns else F.lit(None).cast("string").alias(c) for c in ("title", "description")),
        )
        .distinct()
        .collect()
    )
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r["measure"], []).append(r)
    default_order = {m.name: i for i, m in enumerate(DEFAULT_MEASURES)}
    measures = []
    for name in sorted(grouped, key=lambda n: (default_order.get(n, len(default_order)), n)):
        rs = grouped[name]
        shapes = {r["shape"] for r in rs}
        spans = {(r["first_year"], r["last_year"]) for r in rs}
        deflates = {bool(r["deflate"]) for r in rs}
        if len(shapes) != 1 or len(spans) != 1 or len(deflates) != 1:
            raise ValueError(f"{name}: rows disagree on shape, years or deflation")
        bad_roles = {r["role"] for r in rs} - set(ROLES)
        if bad_roles:
            raise ValueError(f"{name}: unknown roles {sorted(bad_roles)}")
        totals = [r for r in rs if r["role"] == "total"]
        if len(totals) > 1:
            raise ValueError(f"{name}: more than one total cell")
        parts = tuple(sorted({r["variable"] for r in rs if r["role"] != "total"}))
        first, last = spans.pop()
        measures.append(
            Measure(
                name=name,
                shape=shapes.pop(),
                numerators=parts,
                total=totals[0]["variable"] if totals else None,
                total_output=totals[0]["output_name"] if totals else None,
                first_year=int(first),
                last_year=int(last),
                deflate=deflates.pop(),
                texts=_texts(rs, name, totals[0]["output_name"] if totals else None),
            )
        )
    return Catalog(tuple(measures))


def wide_column_order(catalog: Catalog) -> list[str]:
    """Measure columns of the flat panel: per output its value, ``_moe`` and any ``_2010adj``."""
    cols: list[str] = []
    for m in catalog:
        for o in m.outputs:
            cols += [o, f"{o}_moe"]
            if o == m.name and m.deflate:
                cols.append(m.adjusted_name)
    return cols


# Titles and descriptions of the panel's non-margin columns.
# Start years are appended from the catalog so the text cannot drift from it.
KEY_TEXT: dict[str, tuple[str, str | None]] = {
    "census_tract_id": (
        "Census tract identifier",
        "State, county and tract number written together, 11 digits; the same id can name different areas in the two vintages",
    ),
    "census_tract_vintage": (
        "Census tract vintage",
        "Which tract boundaries the row follows: those of 2010 up to survey year 2019, those of 2020 after that",
    ),
    "year": ("Year", "Survey answers were collected over this year and the four before it"),
}

MEASURE_TEXT: dict[str, tuple[str, str | None]] = {
    "fraction_poverty": (
        "Fraction of people in poverty",
        "Share of people for whom poverty status is determined whose income in the past 12 months was below the poverty level",
    ),
    "n_children_lt18": ("Number of children", "People younger than 18 years"),
    "n_pop": ("Total population", None),
    "n_household_lt18": ("Number of households with children", "Households with one or more people younger than 18"),
    "n_household": ("Number of households", None),
    "fraction_insured": ("Fraction of people insured", "Share of the civilian noninstitutionalized population with health insurance coverage"),
    "fraction_snap": (
        "Fraction of households receiving assistance",
        "Of all households, those that had help from a cash welfare program or with buying food during the year before the interview",
    ),
    "fraction_fam_nospouse": (
        "Families without a married couple, as a fraction",
        "Share of family households whose householder has no spouse present",
    ),
    "fraction_employment": ("Fraction of the labor force employed", "Share of the civilian labor force that is employed"),
    "n_housing_units": ("Number of housing units", "Houses, apartments and other homes, whether anyone lives there or not"),
    "median_home_value": ("Median value of owner-occupied homes", "Published median, in dollars of the survey year"),
    "fraction_housing_renters": ("Fraction of occupied units rented", "Homes lived in by tenants, over all homes that are lived in"),
    "median_rent_to_income_percentage": (
        "Median gross rent as a percentage of income",
        "Published median over renter-occupied units; not adjusted for inflation",
    ),
    "fraction_high_rent": ("Fraction of renter units with high rent burden", "Share of renter-occupied units paying 30% or more of income in gross rent"),
    "fraction_conditions": (
        "Fraction of occupied units with substandard conditions",
        "Units with at least one selected condition: incomplete plumbing or kitchen, more than one occupant per room, or housing costs of 30% or more of income",
    ),
    "fraction_builtbf1970": (
        "Fraction of housing units in older construction bins",
        "Share of housing units built before 1970, from construction-year cells 7-10; the same cells are used every year, although the table gained a bin in 2015 after which they cover 1940-1979",
    ),
    "fraction_vacant": ("Fraction of housing units vacant", None),
    "fraction_nhl": ("Fraction of people not Hispanic or Latino", None),
    "fraction_nhl_w": ("Fraction of people White, not Hispanic or Latino", None),
    "fraction_nhl_b": ("Fraction of people Black, not Hispanic or Latino", None),
    "fraction_nhl_o": ("Fraction of people of other races, not Hispanic or Latino", "Neither White nor Black alone"),
    "fraction_hl": ("Fraction of people Hispanic or Latino", None),
    "fraction_hl_w": ("Fraction of people White and Hispanic or Latino", None),
    "fraction_hl_b": ("Fraction of people Black and Hispanic or Latino", None),
    "fraction_hl_o": ("Fraction of people of other races, Hispanic or Latino", "Neither White nor Black alone"),
    "fraction_lesh": ("Fraction of households with limited English", "Share of households in which no one 14 or over speaks English only or very well"),
    "median_income": ("Median household income", "Published median, in dollars of the survey year"),
    "fraction_hs": ("Fraction of adults with at least high school", "Share of people 25 and over whose highest education is a high school diploma or more"),
}


def dictionary_rows(catalog: Catalog = DEFAULT_CATALOG, base_year: int = 2010) -> list[tuple[int, str, str, str | None]]:
    """(position, variable_name, title, description) for every non-margin panel column."""
    texts = MEASURE_TEXT | {o: (title, desc) for m in catalog for o, title, desc in m.texts}
    names = ["census_tract_id", "census_tract_vintage", "year"] + [
        c for c in wide_column_order(catalog) if not c.endswith("_moe")
    ]
    first_years = catalog.output_first_year()
    default_first = min(first_years.values()) if first_years else FIRST_YEAR
    rows = []
    for i, name in enumerate(names, start=1):
        if name in KEY_TEXT:
            title, desc = KEY_TEXT[name]
        elif name.endswith("_2010adj"):
            base = name[: -len("_2010adj")]
            base_title = texts.get(base, (base, None))[0]
            title = f"{base_title} (in {base_year} dollars)"
            desc = f"{base} restated in base-year {base_year} dollars with the annual consumer price index"
        else:
            title, desc = texts.get(name, (name.replace("_", " ").capitalize(), None))
            fy = first_years.get(name, default_first)
            if fy > default_first:
                note = f"available from {fy} onwards"
                desc = f"{desc}; {note}" if desc else note.capitalize()
        rows.append((i, name, title, desc))
    return rows


def dictionary_frame(spark: SparkSession, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """The data dictionary as a DataFrame."""
    from tractpanel.sources.local import local_frame

    return local_frame(
        spark,
        dictionary_rows(catalog),
        "position int, variable_name string, title string, description string",
    )
