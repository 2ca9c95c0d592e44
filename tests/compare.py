"""Comparing a Spark result with SQL run in DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("image_catalog", "images", "vulnerabilities", "packages",
          "image_vulnerabilities", "scan_metadata", "attempts", "scan_history", "scan_findings")


def duck(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(warehouse_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, sql: str, warehouse_dir: str, check_order: bool = False) -> None:
    got_pdf = spark_df.toPandas()
    want_pdf = duck(warehouse_dir).execute(sql).df()
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    if check_order:
        got = [tuple(_norm(v) for v in r) for r in got_pdf.astype(object).itertuples(index=False, name=None)]
        want = [tuple(_norm(v) for v in r) for r in want_pdf.astype(object).itertuples(index=False, name=None)]
    else:
        got, want = rows_of(got_pdf), rows_of(want_pdf)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
