"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["clientes", "ventas", "report_params", "job_files", "job_listing",
          "job_runs", "scheduled_runs", "driver_logs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def _coarse(v):
    if isinstance(v, float) and v == v:
        return float(f"{v:.6g}")
    return v


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or (x != x and y != y) or math.isclose(
            x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def same(a: Counter, b: Counter) -> bool:
    """Equal multisets of rows, floats equal up to a relative 1e-9 (sums of
    doubles depend on the order of addition)."""
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False

    def key(row):
        return tuple((v is None, str(type(v)), str(_coarse(v))) for v in row)

    ra = sorted(a.elements(), key=key)
    rb = sorted(b.elements(), key=key)
    return all(_close(x, y) for x, y in zip(ra, rb))


def diff(a: Counter, b: Counter, limit: int = 3) -> str:
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only in spark {extra}; only in sql {missing}")
