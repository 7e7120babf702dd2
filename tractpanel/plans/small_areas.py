"""Ways to report tract measures that are too noisy, or too hard to compare, on their own.

Shares drawn towards their county's, tracts joined until a share is reliable,
and ranks among all people instead of raw values.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.catalog import DEFAULT_CATALOG, Catalog
from tractpanel.functions.cleaning import Z_95
from tractpanel.functions.geography import county_of_tract, state_of_tract
from tractpanel.functions.uncertainty import CV_HIGH
from tractpanel.operators.geography import PANEL_KEY, spine_years
from tractpanel.operators.measures import long_measure_values
from tractpanel.operators.ordering import running_total
from tractpanel.plans.analysis import catalog_measures_long
from tractpanel.plans.areas import area_share_measures, share_catalog
from tractpanel.plans.panel import SurveyTables, build_spine, panel_cells, tract_measures
from tractpanel.session import prepare_workers, stored


def smoothed_tract_shares(tables: SurveyTables, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Every share drawn towards its county's, the more so the larger its margin of error.

    The variance between a county's tracts is what their spread shows beyond
    their sampling error. ``weight`` is the part of a tract's distance from
    the county that this variance explains.
    """
    key = ["county_id", "census_tract_vintage", "year", "measure"]
    error = F.col("moe") / Z_95
    shares = catalog_measures_long(tables, share_catalog(catalog)).withColumn("county_id", county_of_tract(F.col("census_tract_id")))
    counties = (
        area_share_measures(tables, catalog)
        .where("level = 'county'")
        .select(F.col("area_id").alias("county_id"), *key[1:], F.col("value").alias("county_value"))
    )
    spread = shares.where("value is not null and moe is not null").groupBy(*key).agg(
        F.var_pop("value").alias("variance"), F.avg("value").alias("mean"), F.avg(error * error).alias("noise")
    )
    off = F.col("mean") - F.col("county_value")
    between = F.greatest(F.lit(0.0), F.col("variance") + off * off - F.col("noise"))
    known = counties.join(spread, key, "left").select(*key, "county_value", between.alias("between"))
    weight = F.when(error == 0, 1.0).otherwise(F.col("between") / (F.col("between") + error * error))
    weighted = shares.join(known, key, "left").withColumn("weight", F.when(F.col("value").isNotNull() & F.col("moe").isNotNull(), weight))
    smoothed = F.col("county_value") + F.col("weight") * (F.col("value") - F.col("county_value"))
    return weighted.select(*PANEL_KEY, "measure", "value", "county_value", "weight", smoothed.alias("smoothed"))


class ShareOfTracts:
    """The share of several tracts together, kept as the sums that it and its margin follow from."""

    def __init__(self) -> None:
        self.tracts: list[str] = []
        self.n = self.d = self.n_squares = self.d_squares = self.n_zero = self.d_zero = 0.0

    def add(self, tract: str, n: float | None, mn: float | None, d: float | None, md: float | None) -> None:
        """Add a tract; one without all four numbers belongs to the group but not to its share."""
        self.tracts.append(tract)
        if None in (n, mn, d, md):
            return
        self.n, self.d = self.n + n, self.d + d
        if n:
            self.n_squares += mn * mn
        else:
            self.n_zero = max(self.n_zero, mn * mn)
        if d:
            self.d_squares += md * md
        else:
            self.d_zero = max(self.d_zero, md * md)

    def join(self, other: ShareOfTracts) -> None:
        """Take over another group's tracts."""
        self.tracts += other.tracts
        self.n, self.d = self.n + other.n, self.d + other.d
        self.n_squares, self.d_squares = self.n_squares + other.n_squares, self.d_squares + other.d_squares
        self.n_zero, self.d_zero = max(self.n_zero, other.n_zero), max(self.d_zero, other.d_zero)

    def value(self) -> float | None:
        return self.n / self.d if self.d else None

    def moe(self) -> float | None:
        if not self.d:
            return None
        p, mn2, md2 = self.n / self.d, self.n_squares + self.n_zero, self.d_squares + self.d_zero
        inside = mn2 - p * p * md2
        return math.sqrt(inside if inside >= 0 else mn2 + p * p * md2) / self.d

    def reliable(self, target: float) -> bool:
        value = self.value()
        return bool(value and value > 0 and self.moe() / Z_95 / value <= target)


def grouped_tracts(tracts: Iterable[tuple[str, float, float, float, float]], target: float) -> Iterator[ShareOfTracts]:
    """Tracts in their given order, joined until each group's share meets the target; a rest joins the last group.

    At most two groups are held at a time.
    """
    closed, opened = None, ShareOfTracts()
    for tract in tracts:
        opened.add(*tract)
        if opened.reliable(target):
            if closed:
                yield closed
            closed, opened = opened, ShareOfTracts()
    if closed and opened.tracts:
        closed.join(opened)
    if closed or opened.tracts:
        yield closed or opened


def reliable_tract_groups(tables: SurveyTables, measure: str = "fraction_poverty", target: float = CV_HIGH) -> DataFrame:
    """Neighbouring tracts of a county joined into groups just large enough for a reliable share.

    A group closes as soon as its coefficient of variation is ``target`` or
    less. Each county and year is one ordered pass over its tracts, read as a
    stream of sorted rows.
    """
    prepare_workers(tables.cells.sparkSession)
    one = DEFAULT_CATALOG.select([measure])
    years = one[measure].years()
    parts = long_measure_values(panel_cells(tables.cells, one, years), one).select(F.col("GEOID").alias("census_tract_id"), "year", "n", "mn", "d", "md")
    tracts = spine_years(build_spine(tables), years).join(parts, ["census_tract_id", "year"], "left")
    county = ["county", "census_tract_vintage", "year"]
    tracts = tracts.select(county_of_tract(F.col("census_tract_id")).alias("county"), *county[1:], "census_tract_id", "n", "mn", "d", "md")
    names = [*PANEL_KEY, "group_id", "n_tracts", "value", "moe", "reliable"]

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in tracts_columns)))
        for (_, vintage, year), members in groupby(rows, key=lambda r: r[:3]):
            for g in grouped_tracts((m[3:] for m in members), target):
                n = len(g.tracts)
                same = (vintage, year, g.tracts[0], n, g.value(), g.moe(), g.reliable(target))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([g.tracts, *([x] * n for x in same)], types)], names)

    tracts_columns = tracts.columns
    text, number = pa.string(), pa.float64()
    types = [text, text, pa.int32(), text, pa.int64(), number, number, pa.bool_()]
    schema = "census_tract_id string, census_tract_vintage string, year int, group_id string, n_tracts bigint, value double, moe double, reliable boolean"
    return tracts.repartition(*county).sortWithinPartitions(*county, "census_tract_id").mapInArrow(join_up, schema)


def tract_percentiles(tables: SurveyTables, catalog: Catalog = DEFAULT_CATALOG, people: str = "n_pop") -> DataFrame:
    """The percentage of people, in the nation and in the state, whose tract's value is at most this tract's.

    The running totals of both come from one sorted copy of the rows, which
    spans as many partitions as it needs, although a nation's tracts are one group.
    """
    wide = stored(tract_measures(tables, catalog))
    first = catalog.output_first_year()
    entries = [F.when(F.col("year") >= first[o], F.struct(F.lit(o).alias("measure"), F.col(o).alias("value"))) for o in catalog.outputs]
    rows = (
        wide.select(*PANEL_KEY, F.col(people).alias("people"), F.explode(F.array(*entries)).alias("e"))
        .where("e is not null")
        .select(*PANEL_KEY, "e.*", "people", state_of_tract(F.col("census_tract_id")).alias("state"))
    )
    is_counted = F.col("value").isNotNull() & F.col("people").isNotNull()
    below = running_total(rows.where(is_counted), ["year", "measure"], "value", "people", "nation_below", {"state_below": "state"}, ties=True)
    below = stored(below)
    nation = below.groupBy("year", "measure").agg(F.max("nation_below").alias("nation_people"))
    state = below.groupBy("year", "measure", "state").agg(F.max("state_below").alias("state_people"))
    placed = below.join(F.broadcast(nation), ["year", "measure"]).join(F.broadcast(state), ["year", "measure", "state"])

    def percentile(area: str):
        return F.when(F.col(f"{area}_people") != 0, 100 * F.col(f"{area}_below") / F.col(f"{area}_people"))

    kept = [*PANEL_KEY, "measure", "value"]
    ranked = placed.select(*kept, percentile("nation").alias("national_percentile"), percentile("state").alias("state_percentile"))
    return ranked.unionByName(rows.where(~is_counted).select(*kept), allowMissingColumns=True)
