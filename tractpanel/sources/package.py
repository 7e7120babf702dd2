"""Versioned data packages: the panel as Parquet partitioned by year, plus a manifest.

A package folder ``<root>/<name>-v<version>`` holds the panel rows in
``year=<y>`` partitions and a ``_manifest`` folder (ignored by Parquet
readers, as its name starts with an underscore). Each manifest record is one
JSON line written as a small text dataset, so the package works on any file
system Spark can write. Updates append a new record with a higher
``sequence``; the latest record is the current manifest, and nothing is
deleted to update it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractpanel.sources.records import append_record, newest_record

MANIFEST_DIR = "_manifest"
PROPERTIES = ("name", "title", "version", "homepage", "description")


def package_dir(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}-v{version}"


@dataclass(frozen=True)
class Package:
    """A loaded package: its rows, the manifest's properties and dictionary."""

    path: str
    panel: DataFrame
    manifest: dict

    @property
    def properties(self) -> dict[str, str]:
        return {k: self.manifest["properties"][k] for k in PROPERTIES}


def write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    """Append a manifest record; the one with the highest ``sequence`` is current."""
    written = {"written_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    append_record(spark, f"{path.rstrip('/')}/{MANIFEST_DIR}", manifest | written)


def read_manifest(spark: SparkSession, path: str, missing_ok: bool = False) -> dict | None:
    """The current manifest of a package, or None (with ``missing_ok``) when there is none.

    A manifest that exists but cannot be read is an error in either case.
    """
    manifest = newest_record(spark, f"{path.rstrip('/')}/{MANIFEST_DIR}")
    if manifest is None and not missing_ok:
        raise FileNotFoundError(f"no manifest in package {path}")
    return manifest


def schema_record(df: DataFrame) -> list[dict]:
    """Column order and types, as stored in the manifest."""
    return [{"name": f.name, "type": f.dataType.simpleString()} for f in df.schema.fields]


def write_panel_rows(panel: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write panel rows partitioned by year.

    With ``mode="overwrite"`` only the year partitions present in ``panel`` are
    replaced (dynamic partition overwrite); other stored years stay untouched.
    """
    writer = panel.write.partitionBy("year").option("partitionOverwriteMode", "dynamic")
    writer.mode(mode).parquet(path)


def read_panel_rows(spark: SparkSession, path: str, manifest: dict) -> DataFrame:
    """Read the stored rows in the manifest's column order and types, ``year`` as a data column.

    Only the years the manifest lists are read, so a partition left by an
    interrupted write is never mistaken for a finished one.
    """
    cols = manifest["columns"]
    schema = T.StructType([T.StructField(c["name"], T._parse_datatype_string(c["type"])) for c in cols])
    meta = {d["variable_name"]: {"title": d["title"], "description": d["description"]} for d in manifest["dictionary"]}
    df = spark.read.schema(schema).parquet(path)
    years = manifest.get("years")
    if years is not None:
        df = df.where(F.col("year").isin(years))
    return df.select(*[F.col(c["name"]).alias(c["name"], metadata=meta.get(c["name"], {})) for c in cols])


def stored_years(spark: SparkSession, path: str, manifest: dict | None) -> list[int]:
    """Years both listed in the manifest and present as partitions."""
    if manifest is None:
        return []
    on_disk = {r[0] for r in read_panel_rows(spark, path, manifest).select("year").distinct().collect()}
    return sorted(int(y) for y in manifest.get("years", []) if y in on_disk)


def read_package(spark: SparkSession, path: str, version: str | None = None) -> Package:
    """Load a package; fails when the manifest is missing or records another version."""
    manifest = read_manifest(spark, path)
    if version is not None and str(manifest["properties"]["version"]) != str(version):
        raise ValueError(
            f"package {path} holds version {manifest['properties']['version']}, not {version}"
        )
    return Package(path=path, panel=read_panel_rows(spark, path, manifest), manifest=manifest)
