"""Keep the published panel current as survey releases arrive on a stream.

Per micro-batch, its rows are stored. The tract-years that it touches are then
computed anew from all of their stored cells, with the same plan as a full
build, and stored under the batch's number. The panel is the newest row of each tract-year. Every step starts from
stored rows, so replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tractpanel.catalog import DEFAULT_CATALOG, Catalog
from tractpanel.operators.cells import clean_cell_values
from tractpanel.operators.geography import PANEL_KEY
from tractpanel.plans.panel import SurveyTables, build_panel, build_spine, published_types
from tractpanel.sources.local import local_frame
from tractpanel.streaming.latest_cells import read_cell_stream, read_changes, store_changes

EMPTY_CELLS = "GEOID string, year int, variable string, estimate double, moe double"


class PanelStore:
    """Panel rows and the cells behind them, stored by batch below ``root``."""

    def __init__(self, tables: SurveyTables, root: str, catalog: Catalog = DEFAULT_CATALOG):
        self.tables = tables
        self.catalog = catalog
        self.spark: SparkSession = tables.tract_list.sparkSession
        self.spine = build_spine(tables)
        self.cells, self.panel = (f"{root.rstrip('/')}/{name}" for name in ("cells", "panel"))
        self.empty = self._panel(local_frame(self.spark, [], EMPTY_CELLS), self.spine)

    def _panel(self, cells: DataFrame, spine: DataFrame) -> DataFrame:
        return build_panel(self.tables, self.catalog, cells=cells, spine=spine)

    def initialise(self) -> None:
        """Store every spine tract-year with empty measures, below all batches; storing it again changes nothing."""
        self.empty.write.mode("append").parquet(f"{self.panel}/batch=-1")

    def read(self) -> DataFrame:
        """The newest stored row of each tract-year."""
        schema = T.StructType([*self.empty.schema.fields, T.StructField("batch", T.LongType())])
        measures = [c for c in self.empty.columns if c not in PANEL_KEY]
        stored = self.spark.read.schema(schema).parquet(self.panel)
        newest = stored.groupBy(*PANEL_KEY).agg(F.max_by(F.struct(*measures), "batch").alias("newest"))
        return published_types(newest.select(*PANEL_KEY, "newest.*").select(*self.empty.columns), self.catalog)

    def apply_batch(self, batch: DataFrame, number: int) -> None:
        """Store a batch's cells, then the panel rows of the tract-years that they belong to.

        Only the folders of these tracts' states are read again.
        """
        store_changes(batch, self.cells, number, by_state=True)
        cells = read_changes(self.spark, self.cells)
        new = cells.where(F.col("batch") == number)
        states = [r[0] for r in new.select("tract_state").distinct().collect()]  # one value a state
        touched = new.select("GEOID", "year").distinct()
        known = cells.where(F.col("tract_state").isin(states) & F.col("variable").isin(list(self.catalog.codes)))
        current = clean_cell_values(known.join(touched, ["GEOID", "year"], "left_semi"))
        touched = touched.withColumnRenamed("GEOID", "census_tract_id")
        spine = self.spine.join(touched, "census_tract_id", "left_semi")
        self._panel(current, spine).join(touched, ["census_tract_id", "year"], "left_semi").select(*self.empty.columns).write.mode("append").parquet(f"{self.panel}/batch={number}")


def start_panel_updates(
    store: PanelStore,
    source: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``store`` current from the survey rows under ``source``."""
    store.initialise()
    stream = read_cell_stream(store.spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(store.apply_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
