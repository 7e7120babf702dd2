"""Tracts described by several measures at once: a deprivation index and neighbourhood types."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractpanel.catalog import DEFAULT_CATALOG
from tractpanel.operators.geography import PANEL_KEY
from tractpanel.plans.panel import SurveyTables, tract_measures
from tractpanel.session import stored
from tractpanel.sources.local import local_frame

DEPRIVATION_MEASURES = ("fraction_poverty", "fraction_snap", "fraction_hs", "fraction_insured", "fraction_vacant", "median_income")
TYPE_MEASURES = (
    "fraction_fam_nospouse",
    "fraction_nhl_w",
    "fraction_poverty",
    "fraction_hs",
    "fraction_housing_renters",
    "fraction_builtbf1970",
)


def chosen_measures(tables: SurveyTables, names: Sequence[str]) -> DataFrame:
    """The named measures per spine tract-year from the first year that has them all; stored, as several steps read them."""
    catalog = DEFAULT_CATALOG.select(names)
    first = max(m.first_year for m in catalog)
    return stored(tract_measures(tables, catalog, range(first, catalog.last_year + 1)).select(*PANEL_KEY, *names))


def complete(names: Sequence[str]) -> Column:
    """Whether a row has a value for every name."""
    return F.forall(F.array(*names), lambda x: x.isNotNull())


def scale_of(name: str) -> list[Column]:
    """Aggregates that standardise a measure: its mean, and its standard deviation or NULL if it is constant."""
    return [F.avg(name).alias(f"{name}_mean"), F.when(F.max(name) > F.min(name), F.stddev_pop(name)).alias(f"{name}_sd")]


def standardised(name: str) -> Column:
    """A measure with mean 0 and standard deviation 1; a constant one is 0."""
    return F.when(F.col(f"{name}_sd").isNull(), 0.0).otherwise((F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_sd"))


def first_component(correlations: np.ndarray) -> np.ndarray:
    """Weights of the sum with the largest variance; the first measure's weight is not negative."""
    weights = np.linalg.eigh(correlations)[1][:, -1]
    return -weights if weights[0] < 0 else weights


def component_weights(measures: DataFrame, names: Sequence[str]) -> DataFrame:
    """``year`` and, per measure, its ``_mean``, ``_sd`` and ``_weight`` in the year's first principal component.

    One aggregate finds all correlations. Only its rows, one a year, reach
    Spark's driver.
    """
    pairs = list(combinations(range(len(names)), 2))
    scales = [c for n in names for c in scale_of(n)]
    together = [F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    rows = []
    for r in measures.where(complete(names)).groupBy("year").agg(*scales, *together).collect():
        matrix = np.diag([0.0 if r[f"{n}_sd"] is None else 1.0 for n in names])
        for i, j in pairs:
            if matrix[i, i] and matrix[j, j]:
                matrix[i, j] = matrix[j, i] = r[f"c_{i}_{j}"] / (r[f"{names[i]}_sd"] * r[f"{names[j]}_sd"])
        weights = first_component(matrix)
        rows.append((r["year"], *[x for n, w in zip(names, weights) for x in (r[f"{n}_mean"], r[f"{n}_sd"], float(w))]))
    columns = ", ".join(f"{n}_{part} double" for n in names for part in ("mean", "sd", "weight"))
    return local_frame(measures.sparkSession, rows, f"year int, {columns}")


def deprivation_index(measures: DataFrame, names: Sequence[str] = DEPRIVATION_MEASURES) -> DataFrame:
    """The first principal component of the named measures per tract and year, from 0 (least) to 1 (most deprived).

    Each year stands alone, and the first measure counts as deprivation. The
    index is NULL for tracts without all measures, and for a year whose tracts
    are all alike.
    """
    weights = component_weights(measures, names)
    score = sum(standardised(n) * F.col(f"{n}_weight") for n in names)
    scored = measures.join(F.broadcast(weights), "year", "left").select(*PANEL_KEY, F.when(complete(names), score).alias("score"))
    range_ = scored.groupBy("year").agg(F.min("score").alias("least"), F.max("score").alias("most"))
    index = F.when(F.col("most") > F.col("least"), (F.col("score") - F.col("least")) / (F.col("most") - F.col("least")))
    return scored.join(F.broadcast(range_), "year").select(*PANEL_KEY, index.alias("deprivation_index"))


def tract_deprivation_index(tables: SurveyTables) -> DataFrame:
    """The deprivation index of every spine tract and year since all of its measures exist."""
    return deprivation_index(chosen_measures(tables, DEPRIVATION_MEASURES))


def neighbourhood_types(measures: DataFrame, names: Sequence[str] = TYPE_MEASURES, order: str = "fraction_poverty", types: int = 6, starts: int = 4) -> DataFrame:
    """``tract_type`` and the ``distance`` to the type's centre, from k-means over all years together.

    The best of several starts counts. Types are numbered from 1 by the mean
    of ``order``. There are fewer types if there are fewer distinct rows. Rows
    without all measures have neither.
    """
    whole = measures.where(complete(names))
    scales = whole.agg(*[c for n in names for c in scale_of(n)])
    scaled = whole.join(F.broadcast(scales)).select(*PANEL_KEY, F.col(order).alias("order"), F.array(*map(standardised, names)).alias("x"))
    scaled = stored(scaled)
    if scaled.isEmpty():
        return measures.select(*PANEL_KEY, F.lit(None).cast("int").alias("tract_type"), F.lit(None).cast("double").alias("distance"))
    points = scaled.withColumn("features", array_to_vector("x")).cache()
    models = [KMeans(k=types, seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    points.unpersist()
    nearest = best.transform(scaled.withColumn("features", array_to_vector("x"))).drop("features")
    centre = F.array(*[F.avg(F.col("x")[i]) for i in range(len(names))])
    centres = nearest.groupBy("prediction").agg(centre.alias("centre"), F.avg("order").alias("mean"))
    numbered = centres.withColumn("tract_type", F.row_number().over(Window.orderBy("mean", "prediction")))
    squares = F.aggregate(F.zip_with("x", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    typed = nearest.join(F.broadcast(numbered), "prediction").select(*PANEL_KEY, "tract_type", F.sqrt(squares).alias("distance"))
    return measures.select(*PANEL_KEY).join(typed, list(PANEL_KEY), "left")


def tract_types(tables: SurveyTables) -> DataFrame:
    """Six neighbourhood types of all spine tract-years since all of their measures exist."""
    return neighbourhood_types(chosen_measures(tables, TYPE_MEASURES))
