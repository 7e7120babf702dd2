"""Sources and sinks: typed table readers, the wide-extract reshape and versioned data packages."""

from tractpanel.sources.schemas import (
    PRICE_INDEX_SCHEMA,
    RECIPE_CELLS_SCHEMA,
    STATE_CODES_SCHEMA,
    SURVEY_CELLS_SCHEMA,
    TRACT_LIST_SCHEMA,
)
from tractpanel.sources.tables import (
    read_extract_wide,
    read_price_index,
    read_price_index_csv,
    read_recipe_cells,
    read_state_codes,
    read_survey_cells,
    read_table,
    read_tract_list,
    select_survey_cells,
    table_path,
)
from tractpanel.sources.wide import distinct_wide_rows, unpivot_wide, wide_codes

__all__ = [
    "PRICE_INDEX_SCHEMA",
    "RECIPE_CELLS_SCHEMA",
    "STATE_CODES_SCHEMA",
    "SURVEY_CELLS_SCHEMA",
    "TRACT_LIST_SCHEMA",
    "distinct_wide_rows",
    "read_extract_wide",
    "read_price_index",
    "read_price_index_csv",
    "read_recipe_cells",
    "read_state_codes",
    "read_survey_cells",
    "read_table",
    "read_tract_list",
    "select_survey_cells",
    "table_path",
    "unpivot_wide",
    "wide_codes",
]
