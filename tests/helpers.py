"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from metalore.sources.tables import TABLE_NAMES


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("", 0)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("f", round(v, 9))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return (type(v).__name__, v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted(tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == "f" and v[0] == "f":
                assert math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
