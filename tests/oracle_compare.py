"""Running a job and its DuckDB SQL over the same folder and comparing rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("street_centerline", "parking_violations", "centerline_csv_lines",
          "violation_csv_lines", "segment_issue_dates")

# Queries whose row order is part of the result.
ORDERED = {"sort_by_key"}


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df):
    return list(df.columns), [tuple(_norm(v) for v in row) for row in df.collect()]


def compare(df, folder: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the SQL result, empty if none."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(folder, sql)
    problems = []
    if s_names != d_names:
        problems.append(f"columns {s_names} != {d_names}")
    if ordered:
        if s_rows != d_rows:
            first = next((i for i, (a, b) in enumerate(zip(s_rows, d_rows)) if a != b), min(len(s_rows), len(d_rows)))
            problems.append(f"order or rows differ at {first}: {len(s_rows)} vs {len(d_rows)} rows")
        return problems
    sc, dc = Counter(s_rows), Counter(d_rows)
    if sc != dc:
        only_s = list((sc - dc).elements())[:5]
        only_d = list((dc - sc).elements())[:5]
        problems.append(f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; sql only {only_d}")
    return problems
