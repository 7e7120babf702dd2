"""Survey measures attached to other data: dated records, and people's residence histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractpanel.catalog import FIRST_YEAR, LAST_YEAR
from tractpanel.functions.geography import vintage_of_year
from tractpanel.operators.geography import PANEL_KEY


def link_records(records: DataFrame, panel: DataFrame) -> DataFrame:
    """Each record (``record_id``, ``census_tract_id``, ``year``) with the panel's ``value`` and ``moe`` of its tract and year.

    ``status`` says why a record has none: ``no_tract``, ``no_year``,
    ``year_out_of_range`` or ``tract_not_in_panel``; otherwise ``matched``. No
    record is lost or repeated. Records without a possible match stay out of
    the join's hot keys, and Spark splits a tract that holds very many others.
    """
    served = F.col("year").between(FIRST_YEAR, LAST_YEAR)
    dated = records.select(
        "record_id", "census_tract_id", F.when(served, vintage_of_year(F.col("year"))).alias("census_tract_vintage"), "year"
    )
    status = (
        F.when(F.col("census_tract_id").isNull(), "no_tract")
        .when(F.col("year").isNull(), "no_year")
        .when(~served, "year_out_of_range")
        .when(F.col("found").isNull(), "tract_not_in_panel")
        .otherwise("matched")
    )
    return dated.join(panel.withColumn("found", F.lit(True)), list(PANEL_KEY), "left").select(
        "record_id", *PANEL_KEY, status.alias("status"), "value", "moe"
    )


def residence_days(moves: DataFrame) -> DataFrame:
    """``days`` that a person lived in a tract per year of the panel, from dated moves.

    ``moves`` has ``person_id``, ``moved_on``, ``census_tract_id`` and
    ``move_id``. Of several moves on one day the largest id counts, which
    leaves a person no more rows than days. A residence lasts until the next
    move, the last one to the end of the panel's years.
    """
    start, end = (F.to_date(F.lit(d)) for d in (f"{FIRST_YEAR}-01-01", f"{LAST_YEAR}-12-31"))
    daily = moves.groupBy("person_id", "moved_on").agg(F.max_by("census_tract_id", "move_id").alias("census_tract_id"))
    until = F.date_sub(F.lead("moved_on").over(Window.partitionBy("person_id").orderBy("moved_on")), 1)
    stays = daily.select("person_id", "census_tract_id", F.greatest("moved_on", start).alias("first"), F.least(F.coalesce(until, end), end).alias("last"))
    years = stays.where("first <= last").withColumn("year", F.explode(F.sequence(F.year("first"), F.year("last"))))
    first = F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least("last", F.make_date("year", F.lit(12), F.lit(31)))
    return years.groupBy("person_id", "census_tract_id", "year").agg(F.sum(F.date_diff(last, first) + 1).alias("days"))


def residence_exposure(moves: DataFrame, panel: DataFrame) -> DataFrame:
    """Every panel measure averaged over each person's resident days, in one row per person and measure.

    ``panel`` is the flat panel. ``days`` are all resident days in its years,
    ``days_known`` those on which the tract has a value.
    """
    names = [c for c in panel.columns if c not in PANEL_KEY and not c.endswith("_moe")]
    stays = residence_days(moves).withColumn("census_tract_vintage", vintage_of_year(F.col("year")))
    lived = stays.join(panel.select(*PANEL_KEY, *names), list(PANEL_KEY), "left")
    sums = [F.sum("days").alias("days")]
    for n in names:
        sums += [F.sum(F.col("days") * F.col(n)).cast("double").alias(n), F.sum(F.when(F.col(n).isNotNull(), F.col("days"))).alias(f"{n}_days")]
    people = moves.select("person_id").distinct().join(lived.groupBy("person_id").agg(*sums), "person_id", "left")
    none = F.lit(0).cast("bigint")
    rows = [F.struct(F.lit(n).alias("measure"), (F.col(n) / F.col(f"{n}_days")).alias("exposure"), F.coalesce(f"{n}_days", none).alias("known")) for n in names]
    return people.select("person_id", F.coalesce("days", none).alias("days"), F.explode(F.array(*rows)).alias("e")).select(
        "person_id", "e.measure", "e.exposure", "days", F.col("e.known").alias("days_known")
    )
