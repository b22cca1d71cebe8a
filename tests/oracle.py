"""Compare Spark results with DuckDB statements over the same input tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "hour") and hasattr(v, "timestamp"):
        import datetime as dt

        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _split(row):
    exact, approx = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            exact.append("~")
            approx.append(v)
        else:
            exact.append(v)
    return tuple(exact), approx


def _close(a: list[float], b: list[float], rel: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Rows equal as multisets; doubles compared with a relative tolerance."""
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    ga: dict = {}
    for r in got:
        k, v = _split(r)
        ga.setdefault(k, []).append(v)
    gb: dict = {}
    for r in expected:
        k, v = _split(r)
        gb.setdefault(k, []).append(v)
    problems = []
    for k in set(ga) | set(gb):
        xs, ys = sorted(ga.get(k, [])), sorted(gb.get(k, []))
        if len(xs) != len(ys) or not all(_close(x, y, rel) for x, y in zip(xs, ys)):
            problems.append((k, xs[:2], ys[:2]))
    if problems:
        raise AssertionError(
            f"{len(got)} Spark rows vs {len(expected)} DuckDB rows; {len(problems)} groups differ: {problems[:5]}"
        )
    return len(got)
