"""Helpers for operators that compute one value per text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractpanel.session import prepare_workers as ship_package
from tractpanel.session import run_dir
from tractpanel.sources.local import local_frame

#: Rows that reach Python together. Texts can be long, and Spark's default of 10,000 rows may not fit a worker.
BATCH_ROWS = 1_000


def prepare_workers() -> None:
    """Set the active session up for text work in Python workers.

    Batches shrink to ``BATCH_ROWS`` unless the session has a size of its
    own. The folder of this package joins the workers' path, for sessions
    that were started elsewhere.
    """
    session = SparkSession.active()
    if session.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000":
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    ship_package(session)


def text_function(fn: Callable, returns: str) -> Callable[..., Column]:
    """``fn`` as a column function whose rows reach Python in Arrow batches.

    Marked nondeterministic so that a filter on the result does not make
    Spark run the function a second time.
    """
    prepare_workers()
    return F.udf(fn, returns, useArrow=True).asNondeterministic()


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of the key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def spread(*columns: str) -> Column:
    """A number in [0, 1) that depends on the given columns alone, for repeatable sampling."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read again; unlike a checkpoint it tells Spark its size, which decides on joins."""
    folder = run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def numbered_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number ``name`` for every row, the same whenever it is read.

    Rows read from Parquet files are numbered by file and place; only the
    files' names reach Spark's driver. Other rows are stored first.
    """
    file = free_name(docs, "file")
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(name))
    except AnalysisException:
        return numbered_rows(stored_table(docs, "rows"), name)
    files = sorted(r[0] for r in placed.select(file).distinct().collect())
    starts = local_frame(docs.sparkSession, [(f, i << 40) for i, f in enumerate(files)], f"{file} string, first_{name} bigint")
    return placed.join(F.broadcast(starts), file).withColumn(name, F.col(name) + F.col(f"first_{name}")).select(*docs.columns, name)
