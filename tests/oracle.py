"""Compare a Spark result with plain SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, float_digits: int = 4, ordered: bool = False):
    """Rows with zone-free timestamps, sorted (unless ``ordered``) on floats rounded for the sort only."""
    out = [tuple(_norm(v, 12) for v in r) for r in rows]
    if ordered:
        return out
    return sorted(out, key=lambda r: _key(tuple(_norm(v, float_digits) for v in r)))


def _same(a, b, float_digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10 ** -(float_digits + 2), abs_tol=10 ** -float_digits)
    return a == b


def assert_matches_sql(df, tables_dir: str, sql: str, ordered: bool = False, float_digits: int = 4) -> None:
    """Same column names, same row count and the same rows (as a bag unless ``ordered``).

    Floats compare within a tolerance (``float_digits`` decimals, or a relative
    10^-(float_digits+2)), since the two engines may sum in different orders.
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g = normalise(got, float_digits, ordered)
    e = normalise(expected, float_digits, ordered)
    diff = [(a, b) for a, b in zip(g, e) if len(a) != len(b) or not all(_same(x, y, float_digits) for x, y in zip(a, b))]
    if diff:
        raise AssertionError(f"rows differ, first differences (spark, duckdb): {diff[:5]}")
