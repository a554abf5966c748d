"""Compare a Spark result with DuckDB running reference SQL on the same
parquet tables, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = ("trips", "daily_trips", "zones", "check_specs", "table_counts",
          "column_catalog", "run_artifacts")


def duck_table(sql: str, base: str) -> pa.Table:
    con = duckdb.connect()
    # the statements must not depend on the session zone; a test run may
    # pick another one to prove it
    zone = os.environ.get("ORACLE_TZ", "UTC")
    con.execute(f"SET TimeZone = '{zone}'")
    for name in TABLES:
        path = Path(base) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(table: pa.Table) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in table.column_names) for r in table.to_pylist()]


def _key(row):
    return repr(row)


def compare(df, sql: str, base: str, ordered: bool = False) -> None:
    """Assert the Spark DataFrame equals the SQL result."""
    got = df.toArrow()
    want = duck_table(sql, base)
    assert got.column_names == want.column_names
    g, w = rows_of(got), rows_of(want)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b), f"got {a}\nexpected {b}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
