"""Where test tables lie, and how rows of Spark and of DuckDB are compared."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table sets, from the environment variable TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql, digits=6):
    cols = spark_df.columns
    got = rows_of_spark(spark_df, cols, digits)
    want = rows_of_duck(con, sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
