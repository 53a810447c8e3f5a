"""Comparison of Spark results with DuckDB reference results, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from wellspark.sources.tables import INPUT_TABLES, table_path


def duckdb_rows(source: str, sql: str, tables=INPUT_TABLES):
    """Run ``sql`` in DuckDB over the input tables registered as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source, name)}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6g}"))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(spark_rows, duck_rows, limit=5):
    """Differences between two row lists compared as multisets; empty when equal."""
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs reference {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n      reference {b}")
            if len(problems) >= limit:
                break
    return problems
