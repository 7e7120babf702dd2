"""Column-level building blocks: cleaning, uncertainty, precision and geography."""

from tractpanel.functions.cleaning import (
    SUPPRESSION_CODES,
    Z_90,
    Z_95,
    is_suppression_code,
    null_suppressed,
    rescale_moe,
)
from tractpanel.functions.geography import (
    BOUNDARY_YEAR_OF_VINTAGE,
    TERRITORY_NAMES,
    boundary_year_of_vintage,
    county_of_tract,
    not_territory,
    state_of_tract,
    vintage_of_boundary_year,
    vintage_of_year,
)
from tractpanel.functions.precision import (
    format_by_prefix,
    formatter_for,
    round_decimals,
    signif,
    truncate_count,
)
from tractpanel.functions.uncertainty import (
    CV_HIGH,
    CV_MEDIUM,
    coefficient_of_variation,
    moe_of_difference,
    moe_of_proportion,
    moe_of_sum,
    moe_of_sum_aggregates,
    moe_of_sum_from_parts,
    proportion,
    reliability_class,
)

__all__ = [
    "BOUNDARY_YEAR_OF_VINTAGE",
    "CV_HIGH",
    "CV_MEDIUM",
    "SUPPRESSION_CODES",
    "TERRITORY_NAMES",
    "Z_90",
    "Z_95",
    "boundary_year_of_vintage",
    "coefficient_of_variation",
    "county_of_tract",
    "format_by_prefix",
    "formatter_for",
    "is_suppression_code",
    "moe_of_difference",
    "moe_of_proportion",
    "moe_of_sum",
    "moe_of_sum_aggregates",
    "moe_of_sum_from_parts",
    "not_territory",
    "null_suppressed",
    "proportion",
    "reliability_class",
    "rescale_moe",
    "round_decimals",
    "signif",
    "state_of_tract",
    "truncate_count",
    "vintage_of_boundary_year",
    "vintage_of_year",
]
