"""Publishing the panel as a versioned data package, reading it back, and refreshing missing years."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractpanel.catalog import DEFAULT_CATALOG, Catalog, dictionary_frame, dictionary_rows
from tractpanel.functions.cleaning import Z_90
from tractpanel.operators.geography import PANEL_KEY
from tractpanel.plans.panel import SurveyTables, build_panel, build_spine, panel_years, to_map_form
from tractpanel.sources.package import (
    Package,
    package_dir,
    read_manifest,
    read_package,
    schema_record,
    stored_years,
    write_manifest,
    write_panel_rows,
)


def frame_fingerprint(df: DataFrame) -> str:
    """Order-independent fingerprint of a table's rows: count, hash sum and hash xor.

    One small aggregate; repeated rows change it, row order does not.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h.cast("decimal(38,0)")).alias("s"),
        F.bit_xor(h).alias("x"),
    ).first()
    return f"{row['n']}:{row['s']}:{row['x']}"


def catalog_fingerprint(catalog: Catalog) -> str:
    rows = sorted(repr(r) for r in catalog.role_rows())
    return hashlib.sha256("\n".join(rows).encode()).hexdigest()


def input_fingerprint(tables: SurveyTables, catalog: Catalog, spine: DataFrame | None = None) -> dict[str, str]:
    """Fingerprints of the price index, tract spine and catalog a panel was built from."""
    return {
        "price_index": frame_fingerprint(tables.price_index.select("year", "annual_cpi")),
        "spine": frame_fingerprint(spine if spine is not None else build_spine(tables)),
        "catalog": catalog_fingerprint(catalog),
    }


def _manifest(
    properties: dict[str, str], panel: DataFrame, catalog: Catalog, fingerprint: dict, years: Iterable[int]
) -> dict:
    return {
        "properties": {k: str(v) for k, v in properties.items()},
        "columns": schema_record(panel),
        "dictionary": [
            {"position": p, "variable_name": n, "title": t, "description": d} for p, n, t, d in dictionary_rows(catalog)
        ],
        "fingerprint": fingerprint,
        "years": sorted(int(y) for y in years),
    }


def publish_panel_package(
    tables: SurveyTables,
    root: str,
    name: str,
    title: str,
    version: str,
    homepage: str,
    description: str,
    catalog: Catalog = DEFAULT_CATALOG,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Write the panel to ``<root>/<name>-v<version>`` with its manifest; return rows per year written.

    A version is written once: an existing folder fails the write. The row
    counts are read back from the stored package.
    """
    spark = tables.cells.sparkSession
    path = package_dir(root, name, version)
    ys = panel_years(catalog, years)
    spine = build_spine(tables)
    fingerprint = input_fingerprint(tables, catalog, spine)
    panel = build_panel(tables, catalog, years=ys, spine=spine)
    write_panel_rows(panel, path, mode="errorifexists")
    props = {"name": name, "title": title, "version": version, "homepage": homepage, "description": description}
    write_manifest(spark, path, _manifest(props, panel, catalog, fingerprint, ys))
    return year_counts(read_package(spark, path, version))


def custom_panel(tables: SurveyTables, catalog: Catalog, dictionary_path: str, moe_z: float = Z_90) -> DataFrame:
    """The formatted panel of a user's own catalog, in map form; its dictionary is written to a new folder.

    ``moe_z`` is the z value of the input margins' confidence level.
    """
    dictionary_frame(tables.cells.sparkSession, catalog).write.parquet(dictionary_path)
    return to_map_form(build_panel(tables, catalog, moe_z=moe_z), catalog)


def year_counts(package: Package) -> DataFrame:
    """(year, row_count) of a stored package."""
    return package.panel.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def refresh_missing_years(
    tables: SurveyTables,
    path: str,
    properties: dict[str, str],
    catalog: Catalog = DEFAULT_CATALOG,
    years: Iterable[int] | None = None,
) -> Package:
    """Complete a stored package: compute only the wanted years it lacks and write just those partitions.

    Stored years count only when the manifest lists them and their partition
    exists. When the stored fingerprint of price index, spine or catalog
    differs from the current inputs, every wanted year is rebuilt. Each
    written year replaces only its own partition; the manifest is updated
    last, so an interrupted refresh is simply resumed by the next one.
    """
    spark: SparkSession = tables.cells.sparkSession
    wanted = panel_years(catalog, years)
    spine = build_spine(tables)
    fingerprint = input_fingerprint(tables, catalog, spine)
    manifest = read_manifest(spark, path, missing_ok=True)
    if manifest is not None and manifest.get("fingerprint") == fingerprint:
        have = set(stored_years(spark, path, manifest))
    else:
        have = set()
    missing = [y for y in wanted if y not in have]
    if missing:
        panel = build_panel(tables, catalog, years=missing, spine=spine)
        write_panel_rows(panel, path, mode="overwrite")
    else:
        panel = build_panel(tables, catalog, years=wanted[:1], spine=spine)
    props = dict(manifest["properties"]) if manifest else {}
    props.update({k: str(v) for k, v in properties.items()})
    done = sorted(have | set(missing))
    write_manifest(spark, path, _manifest(props, panel, catalog, fingerprint, done))
    return read_package(spark, path)


def diff_panels(old: DataFrame, new: DataFrame, key: tuple[str, ...] = PANEL_KEY) -> DataFrame:
    """What changed from one flat panel to another, one row per change.

    ``change`` is "added" or "removed" for a key present on one side only
    (``column_name`` and values NULL), or "changed" for each non-key column
    whose value differs, NULL-safe, with the old and new values as doubles.
    The two panels meet in one full outer join on the key. The per-column
    comparison is a narrow explode of the joined row, so the diff costs one
    shuffle of each side.
    """
    columns = [c for c in new.columns if c not in key]
    missing = [c for c in columns if c not in old.columns]
    if missing:
        raise ValueError(f"old panel lacks columns {missing}")
    o = old.select(*key, *[F.col(c).cast("double").alias(f"o_{c}") for c in columns], F.lit(True).alias("in_old"))
    n = new.select(*key, *[F.col(c).cast("double").alias(f"n_{c}") for c in columns], F.lit(True).alias("in_new"))
    joined = o.join(n, list(key), "full_outer")
    entries = [
        F.when(
            ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"o_{c}").alias("old_value"),
                F.col(f"n_{c}").alias("new_value"),
            ),
        )
        for c in columns
    ]
    empty = F.struct(
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("double").alias("old_value"),
        F.lit(None).cast("double").alias("new_value"),
    )
    change_list = (
        F.when(F.col("in_old").isNull(), F.array(empty))
        .when(F.col("in_new").isNull(), F.array(empty))
        .otherwise(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    )
    kind = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(*key, kind.alias("change"), F.explode(change_list).alias("e")).select(
        *key, "e.column_name", "e.old_value", "e.new_value", "change"
    )


def diff_package_versions(spark: SparkSession, old_path: str, old_version: str, new_path: str, new_version: str) -> DataFrame:
    """:func:`diff_panels` between two stored package versions, each checked against its manifest."""
    return diff_panels(read_package(spark, old_path, old_version).panel, read_package(spark, new_path, new_version).panel)
