"""Results of SQL statements over a folder's text tables, run in DuckDB."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame


def assert_equals_sql(found: DataFrame, sql: str, folder: str, *tables: str) -> None:
    """``found`` holds the rows that ``sql`` returns over the named tables, in any order."""
    con = duckdb.connect()
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    wanted = con.execute(sql)
    assert found.columns == [c[0] for c in wanted.description]
    want = sorted(wanted.fetchall(), key=repr)
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g == w
