"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("movie_catalog", "movie_raw", "fetch_requests", "fetch_responses")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), places)
    return v


def normalise(rows, places: int = 9):
    return [tuple(_norm(v, places) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, con, sql: str, ordered: bool = False, places: int = 9):
    """Return a list of differences (empty when equal)."""
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    rel = con.sql(sql)
    want = normalise(rel.fetchall(), places)
    cols_got = spark_df.columns
    cols_want = list(rel.columns)
    problems = []
    if cols_got != cols_want:
        problems.append(f"columns {cols_got} != {cols_want}")
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    if diffs:
        problems.append(f"{len(diffs)} rows differ, e.g. {diffs[:3]}")
    return problems
