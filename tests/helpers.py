"""Helpers shared by the tests: data folders, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from catchwise.sources.schemas import INPUT_TABLES


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(base_dir: str, sql: str):
    """Run reference SQL over the parquet tables of `base_dir`; returns (columns, rows)."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, ref_cols, ref_rows, digits: int = 6, allow_empty: bool = False):
    """The Spark result equals the reference as a multiset of rows, with the same column names."""
    assert spark_df.columns == list(ref_cols), (spark_df.columns, ref_cols)
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(ref_rows, digits)
    if not allow_empty:
        assert sum(want.values()) > 0, "reference result is empty"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
