"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _round_key(row, digits):
    def r(x):
        if isinstance(x, float):
            return round(x, digits)
        if isinstance(x, tuple):
            return tuple(r(y) for y in x)
        return x

    return _sort_key(tuple(r(x) for x in row))


def assert_matches(df, folder: str, sql: str, rel: float = 1e-9, digits: int = 6) -> int:
    """Same columns, same number of rows and equal rows as multisets."""
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    expected = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs duckdb {len(expected)}"
    got.sort(key=lambda r: _round_key(r, digits))
    expected.sort(key=lambda r: _round_key(r, digits))
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(got)
