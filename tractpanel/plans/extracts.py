"""Plans over the wide extract: measures straight from it, and reconciliation with the long cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.catalog import Catalog, Measure
from tractpanel.operators.cells import clean_values, latest_per_cell
from tractpanel.operators.geography import spine_years
from tractpanel.operators.measures import complete_on_spine, wide_measures
from tractpanel.plans.panel import SurveyTables, build_spine
from tractpanel.sources.wide import distinct_wide_rows, unpivot_wide, wide_codes

# The housing and income measures a wide extract of housing tables can carry.
WIDE_HOUSING_MEASURES = Catalog(
    (
        Measure("n_housing_units", "direct", ("B25001_001",)),
        Measure("median_home_value", "direct", ("B25077_001",)),
        Measure("median_income", "direct", ("B19013_001",)),
        Measure("fraction_vacant", "share", ("B25002_003",), "B25002_001"),
        Measure("fraction_housing_renters", "share", ("B25003_003",), "B25003_001", first_year=2011),
    )
)


def housing_measures_from_wide(wide: DataFrame, tables: SurveyTables, catalog: Catalog = WIDE_HOUSING_MEASURES) -> DataFrame:
    """Housing and income measures per spine tract-year computed from the wide extract, unrounded.

    The wide rows are reshaped to long cells (a narrow step), cleaned like the
    long extract and fed to the same measure engine, so both sources share one
    definition of every measure.
    """
    cells = clean_values(unpivot_wide(distinct_wide_rows(wide)))
    measures = wide_measures(cells.select("GEOID", "year", "variable", "estimate", "moe"), catalog)
    years = range(2010, 2024)
    completed = complete_on_spine(spine_years(build_spine(tables), years), measures)
    cols = [c for m in catalog for c in (m.name, f"{m.name}_moe")]
    return completed.select("census_tract_id", "census_tract_vintage", "year", *cols)


def reconcile_wide_and_long(wide: DataFrame, cells: DataFrame) -> DataFrame:
    """Compare the wide extract with the long cells for the codes both deliver.

    Long cells are reduced to their latest release (values as stored); the
    comparison is a full outer join on the cell key, NULL equal to NULL.
    """
    codes = wide_codes(wide)
    w = unpivot_wide(distinct_wide_rows(wide)).select(
        "GEOID", "year", "variable", F.col("estimate").alias("wide_estimate"), F.col("moe").alias("wide_moe")
    )
    long = latest_per_cell(cells.where(F.col("variable").isin(codes)), carry=()).select(
        "GEOID", "year", "variable", F.col("estimate").alias("long_estimate"), F.col("moe").alias("long_moe")
    )
    joined = w.withColumn("in_wide", F.lit(True)).join(
        long.withColumn("in_long", F.lit(True)), ["GEOID", "year", "variable"], "full_outer"
    )
    same = F.col("wide_estimate").eqNullSafe(F.col("long_estimate")) & F.col("wide_moe").eqNullSafe(F.col("long_moe"))
    status = (
        F.when(F.col("in_long").isNull(), F.lit("only_wide"))
        .when(F.col("in_wide").isNull(), F.lit("only_long"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "GEOID", "year", "variable", "wide_estimate", "wide_moe", "long_estimate", "long_moe", status.alias("status")
    )
