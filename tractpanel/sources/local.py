"""Small literal tables built inside the JVM plan.

Lookup tables that come from parameters (catalog roles, survey years) are
written as one SQL ``VALUES`` list, which Spark plans as a local relation:
no Python worker is involved, the rows travel with the plan, and building
it is a single call however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v) + "D"
    s = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{s}'"


def local_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` (a StructType or a DDL string)."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    values = ",\n".join("(" + ", ".join(_literal(v) for v in row) + ")" for row in rows)
    cols = ", ".join(f"c{i}" for i in range(len(fields)))
    select = ", ".join(f"CAST(c{i} AS {f.dataType.simpleString()}) AS `{f.name}`" for i, f in enumerate(fields))
    return spark.sql(f"SELECT {select} FROM VALUES {values} AS t({cols})")
