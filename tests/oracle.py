"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def canonical(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = canonical(spark_rows), canonical(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; spark only {only_a}; duckdb only {only_b}"
