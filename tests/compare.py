"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("survey_cells", "extract_wide", "tract_list", "state_codes", "price_index", "recipe_cells")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return {k: _norm(x) for k, x in v}
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c]) for c in df.columns))
    return out


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def _key(row, key_idx):
    return tuple("" if row[i] is None else str(row[i]) for i in key_idx)


def mismatches(spark_df, con, sql: str, key: list[str] | None = None, rel=1e-9, abs_=1e-9, limit=5):
    """Differences between the two results: a list of human-readable strings, empty when equal."""
    cols = spark_df.columns
    left = rows_of_spark(spark_df)
    right = rows_of_sql(con, sql, cols)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    key_idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    ls = sorted(left, key=lambda r: _key(r, key_idx))
    rs = sorted(right, key=lambda r: _key(r, key_idx))
    if key:
        lk = {_key(r, key_idx): r for r in ls}
        rk = {_key(r, key_idx): r for r in rs}
        if len(lk) != len(ls):
            problems.append("spark result has repeated keys")
        for k in sorted(set(lk) | set(rk)):
            a, b = lk.get(k), rk.get(k)
            if a is None or b is None:
                problems.append(f"key {k} only in {'sql' if a is None else 'spark'}")
            else:
                for c, x, y in zip(cols, a, b):
                    if not _close(x, y, rel, abs_):
                        problems.append(f"key {k} column {c}: {x!r} != {y!r}")
            if len(problems) >= limit:
                break
    else:
        for a, b in zip(ls, rs):
            if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
                problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
