"""Tract-by-year panels of survey measures on Spark.

The library turns long tables of published survey estimates (one row per
area, year and cell code) into an area-by-year panel of counts, shares and
medians with 95% margins of error, matched to census tract vintages,
restated in base-year dollars, rounded to reporting precision and stored as
versioned Parquet with a data dictionary. Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
