"""Small JSON records kept as text files, of which the newest counts."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def newest_record(spark: SparkSession, folder: str) -> dict | None:
    """The JSON record with the highest ``sequence`` in a folder of text files; None if there is no such folder.

    Any other failure to read is raised.
    """
    try:
        lines = spark.read.text(folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = lines.select(F.max_by("value", F.get_json_object("value", "$.sequence").cast("bigint"))).first()[0]
    return json.loads(newest) if newest else None


def append_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Append a record as the newest of its folder."""
    before = newest_record(spark, folder)
    line = json.dumps(record | {"sequence": before["sequence"] + 1 if before else 1}, sort_keys=True)
    spark.range(1).select(F.lit(line).alias("value")).coalesce(1).write.mode("append").text(folder)
