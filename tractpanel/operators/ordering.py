"""Running totals over sorted rows of any number, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractpanel.session import stored


def running_total(
    df: DataFrame, group: Sequence[str], order: str, amount: str, out: str, within: Mapping[str, str] | None = None, ties: bool = False
) -> DataFrame:
    """``df`` with ``out``: the sum of ``amount`` over the group's rows up to and including this one, by ``order``.

    With ``ties``, rows of equal ``order`` share the total of them all; else
    they follow each other in any order. ``within`` maps the names of further totals to the columns that split the
    group for them. Rows are range-partitioned once for all totals, so a group
    may span many partitions: each adds up its own rows and starts from the
    total of the group's earlier partitions. The partitions are stored once, as
    Spark need not draw the same ranges twice.
    """
    part, before = "running_part", "running_before"
    ranged = stored(df.repartitionByRange(*group, order).withColumn(part, F.spark_partition_id()))
    result = ranged
    for name, keys in {out: [*group], **{name: [*group, by] for name, by in (within or {}).items()}}.items():
        earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
        totals = ranged.groupBy(*keys, part).agg(F.sum(amount).alias("running_sum"))
        starts = totals.select(*keys, part, F.coalesce(F.sum("running_sum").over(earlier), F.lit(0)).alias(before))
        own = Window.partitionBy(*keys, part).orderBy(order)
        own = (own.rangeBetween if ties else own.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
        result = result.join(starts, [*keys, part]).withColumn(name, F.col(before) + F.sum(amount).over(own)).drop(before)
    return result.select(*df.columns, out, *(within or {}))
