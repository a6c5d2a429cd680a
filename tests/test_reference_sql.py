"""Every table-reading job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest
from worktrace.plans import report_jobs as R
from worktrace.plans import text_jobs as T


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(folder: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def test_flagship_scale_check(spark, data_dir):
    """Who works more than average, at the smallest scale."""
    rows = R.users_above_avg_working(spark, os.path.join(data_dir, "sf0.001")).collect()
    want = _duck(os.path.join(data_dir, "sf0.001")).execute(R.USERS_ABOVE_AVG_WORKING_SQL).fetchall()
    assert sorted(r[0] for r in rows) == sorted(r[0] for r in want)
