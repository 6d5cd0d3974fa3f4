"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    """Sort key: floats coarsened so that near-equal rows line up."""
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else round(v, 2))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    if v is None:
        return (0, "")
    return (3, str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol) or (math.isnan(a) and math.isnan(b))
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare_rows(a: list[tuple], b: list[tuple]) -> str | None:
    a = sorted((_norm(tuple(r)) for r in a), key=_key)
    b = sorted((_norm(tuple(r)) for r in b), key=_key)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return f"{len(a)} vs {len(b)} rows; only first: {list(sa - sb)[:3]}; only second: {list(sb - sa)[:3]}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return f"first difference:\n  {x}\n  {y}"
    return None


def assert_same(df, con, sql):
    err = compare_rows([tuple(r) for r in df.collect()], con.execute(sql).fetchall())
    if err:
        raise AssertionError(err)
