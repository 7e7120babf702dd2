"""Mix sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson variable says, whose mean is
the repetition rate of its source. The variable is drawn by inverting the
distribution at a number hashed from the document, so a mix can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import free_name

#: Means above this are drawn as the sum of several smaller Poisson variables, which keeps exp(-mean) exact.
LARGEST_PART = 8.0


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """Repetition rate of each source (``source``, ``rows``, ``rate``) for a mix as large as ``docs``.

    ``weights`` gives target weights by source; sources without one get
    weight 0. By default the weight is the source's row count to the power
    ``exponent``, which lifts small sources. A null source is a source.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("rows"))
    weight = F.pow("rows", F.lit(exponent))
    if weights is not None:
        given = F.create_map(*(F.lit(v) for kv in weights.items() for v in kv)) if weights else F.create_map()
        weight = F.coalesce(given.cast("map<string,double>")[F.col("source").cast("string")], F.lit(0.0))
    weighed = counts.withColumn("weight", weight)
    whole = weighed.agg(F.sum("rows").alias("n"), F.sum("weight").alias("w")).first()
    per_weight = whole["n"] / whole["w"] if whole["w"] else 0.0
    return weighed.select("source", "rows", (F.col("weight") * per_weight / F.col("rows")).alias("rate"))


def poisson_parts(rate: str) -> Column:
    """How many equal parts a mean is drawn in."""
    return F.greatest(F.ceil(F.col(rate) / LARGEST_PART), F.lit(1)).cast("int")


def poisson_steps(mean: Column, most: int = 64) -> Column:
    """Cumulative Poisson probabilities of 0 ... ``most``, as an array."""
    zero = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        return F.struct(p.alias("p"), (so_far["sum"] + p).alias("sum"), F.concat(so_far["all"], F.array(so_far["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), zero, add)["all"]


def uniform(hashed: Column, part: Column) -> Column:
    """A number in [0, 1) from a hash and a part number."""
    return F.pmod(F.xxhash64(hashed, part), F.lit(1 << 52)) / float(1 << 52)


def mix(
    docs: DataFrame,
    rates: DataFrame,
    source: str = "source",
    key: tuple[str, ...] = ("doc_id", "text"),
    seed: int = 17,
    copy: str | None = None,
    most_broadcast: int = 100_000,
) -> DataFrame:
    """``docs`` with each row repeated by its source's rate and all rows shuffled globally.

    The order is that of a hash of row and copy number: partitions hold
    random rows in random order. ``copy`` names a column for the copy number,
    from 1; without it the columns stay as they are. Rows equal in ``key``
    and source get the same number of copies. Sources missing from ``rates``
    are left out. The rates are broadcast up to ``most_broadcast`` sources.
    """
    hashed, parts, steps, number, order, of = (free_name(docs, n) for n in ("__hash", "__parts", "__steps", "__copy", "__order", "__source"))
    table = rates.select(
        F.col("source").alias(of),
        poisson_parts("rate").alias(parts),
        poisson_steps(F.col("rate") / poisson_parts("rate")).alias(steps),
    )
    if table.limit(most_broadcast + 1).count() <= most_broadcast:
        table = F.broadcast(table)
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col(parts)),
        F.lit(0),
        lambda n, part: n + F.size(F.filter(steps, lambda s: s <= uniform(F.col(hashed), part))),
    )
    copies = (
        docs.withColumn(hashed, F.xxhash64(F.lit(seed), *key))
        .join(table, F.col(source).eqNullSafe(F.col(of)))
        .withColumn(number, drawn)
        .where(F.col(number) > 0)
        .drop(parts, steps, of)
        .withColumn(number, F.explode(F.sequence(F.lit(1), number)))
        .withColumn(order, F.xxhash64(hashed, number))
    )
    shuffled = copies.repartition(order).sortWithinPartitions(order)
    return shuffled.select(*docs.columns, *([F.col(number).alias(copy)] if copy else []))
