"""Session helpers: where jobs may write, and a session for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write to: the cluster's ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees, so the setting is
    required. Only a local session without it gets a fresh folder of its own
    (a local machine is the whole cluster there).
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="tractpanel-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/tractpanel/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later steps read it back."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, also in sessions that were started elsewhere."""
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in known:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [folder, *known]))


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tractpanel") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, adaptive execution, no UI.

    Call-site capture for DataFrame errors is off: it costs a JVM round trip
    per column expression, which dominates planning of the wide panel.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
