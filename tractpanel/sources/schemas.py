"""Explicit schemas of the input tables.

Every input is read with a declared schema so a type change upstream fails at
the scan instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

SURVEY_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("GEOID", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("variable", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("moe", T.DoubleType()),
        T.StructField("released_at", T.TimestampType()),
    ]
)

TRACT_LIST_SCHEMA = T.StructType(
    [
        T.StructField("GEOID", T.StringType()),
        T.StructField("STATEFP", T.StringType()),
        T.StructField("COUNTYFP", T.StringType()),
        T.StructField("TRACTCE", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("NAMELSAD", T.StringType()),
        T.StructField("boundary_year", T.IntegerType()),
        T.StructField("ALAND", T.LongType()),
        T.StructField("AWATER", T.LongType()),
    ]
)

STATE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("county_fips", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("state_abbr", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("county_name", T.StringType()),
    ]
)

PRICE_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("annual_cpi", T.DoubleType()),
    ]
)

RECIPE_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("measure", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("shape", T.StringType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("last_year", T.IntegerType()),
        T.StructField("deflate", T.BooleanType()),
        T.StructField("output_name", T.StringType()),
    ]
)

# Columns every wide extract carries before its <code>E / <code>M pairs.
EXTRACT_WIDE_KEYS = T.StructType(
    [
        T.StructField("GEOID", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "survey_cells": SURVEY_CELLS_SCHEMA,
    "tract_list": TRACT_LIST_SCHEMA,
    "state_codes": STATE_CODES_SCHEMA,
    "price_index": PRICE_INDEX_SCHEMA,
    "recipe_cells": RECIPE_CELLS_SCHEMA,
}
