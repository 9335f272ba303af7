"""Run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("enrolment_records", "dashboard_views", "term_calendar")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
                 for x in row)


def _same(got, want) -> bool:
    """Equal values; sums of doubles may differ by the order of their terms."""
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-9)
    return got == want


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result, as text."""
    problems = []
    cols, expected = duckdb_rows(data_dir, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(want):
        problems.append(f"{len(got)} rows != {len(want)} rows")
    mismatched = [(g, w) for g, w in zip(got, want) if not all(map(_same, g, w))]
    for g, w in mismatched[:5]:
        problems.append(f"got {g} want {w}")
    if mismatched:
        problems.append(f"{len(mismatched)} rows differ")
    return problems
