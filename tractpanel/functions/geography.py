"""Column functions for census geography identifiers and boundary vintages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names in the state lookup that denote territories rather than states.
TERRITORY_NAMES: tuple[str, ...] = (
    "American Samoa",
    "Guam",
    "Northern Mariana Islands",
    "Puerto Rico",
    "U.S. Minor Outlying Islands",
    "U.S. Virgin Islands",
)

# Tract boundaries are redrawn each decennial census. The tract list of a
# vintage is published under a boundary year: vintage "2010" is taken from the
# 2019 list (the last one drawn on 2010 boundaries) and vintage "2020" from the
# 2020 list.
BOUNDARY_YEAR_OF_VINTAGE: dict[str, int] = {"2010": 2019, "2020": 2020}


def vintage_of_year(year: Column) -> Column:
    """Tract vintage of a survey year, as text: the year floored to its decade."""
    return (F.floor(year / F.lit(10)) * F.lit(10)).cast("int").cast("string")


def vintage_of_boundary_year(boundary_year: Column) -> Column:
    """Vintage served by a tract list, NULL for boundary years that serve none."""
    expr = None
    for vintage, by in BOUNDARY_YEAR_OF_VINTAGE.items():
        expr = (F.when if expr is None else expr.when)(boundary_year == by, F.lit(vintage))
    return expr


def boundary_year_of_vintage(vintage: Column) -> Column:
    """Boundary year of the tract list that defines a vintage."""
    expr = None
    for v, by in BOUNDARY_YEAR_OF_VINTAGE.items():
        expr = (F.when if expr is None else expr.when)(vintage == v, F.lit(by))
    return expr


def not_territory(state_name: Column, names: tuple[str, ...] = TERRITORY_NAMES) -> Column:
    """True unless the name is exactly one of the territory names; a NULL name stays in scope."""
    return ~F.coalesce(state_name.isin(*names), F.lit(False))


def county_of_tract(geoid: Column) -> Column:
    """Five-digit county id: the state and county parts of a tract id."""
    return F.substring(geoid, 1, 5)


def state_of_tract(geoid: Column) -> Column:
    """Two-digit state code that leads a tract id."""
    return F.substring(geoid, 1, 2)
