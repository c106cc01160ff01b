"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, digits: int = 9) -> None:
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
    a = sorted((tuple(_norm(v, digits) for v in r) for r in s_rows), key=key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in d_rows), key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
