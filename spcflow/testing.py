"""Helpers to compare a Spark result with reference SQL run by DuckDB.

Both sides are turned into canonical Python values: decimals and floats become
floats compared with a small tolerance, timestamps become naive UTC datetimes,
structs become tuples, maps become sorted item tuples, and rows are sorted.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def canonical(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, dict):
        return tuple(sorted(((canonical(k), canonical(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, canonical(x)) for k, x in v.asDict(recursive=False).items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), repr(round(x, 4) if isinstance(x, float) else x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canonical(x) for x in r) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql: str) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    return sorted((tuple(canonical(x) for x in r) for r in rows), key=_sort_key)


def duck_connection(root: str, tables: list[str] | None = None):
    """A DuckDB connection with every Parquet table under ``root`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> str | None:
    """None when equal (with float tolerance), else a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not close(a, b)]
    if not bad:
        return None
    return "; ".join(f"{a!r} != {b!r}" for a, b in bad[:limit]) + f" ({len(bad)} rows differ)"
