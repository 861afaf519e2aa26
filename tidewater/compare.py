"""Compare a Spark result with rows from another engine, ignoring row order.

Used to check the Spark jobs against reference SQL run by DuckDB over the same Parquet files.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    """Rows as tuples of comparable values, sorted; doubles kept to ``digits`` significant digits."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(sql: str, data_dir: str, tables: list[str] | None = None):
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` registered as a view."""
    import os

    import duckdb

    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def differences(spark_rows, other_rows, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences between two row collections (empty when equal).

    Rows are paired after sorting on values with doubles cut to 6 significant digits, then
    doubles are compared with relative tolerance ``rel`` and everything else exactly.
    """
    a, b = normalise(spark_rows, 17), normalise(other_rows, 17)
    if len(a) != len(b):
        return [f"rows: spark {len(a)} vs reference {len(b)}"]

    def coarse(t):
        return tuple((x is None, str(_norm(x, 6))) for x in t)

    a.sort(key=coarse)
    b.sort(key=coarse)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    return [f"spark {x} vs reference {y}" for x, y in bad[:limit]]
