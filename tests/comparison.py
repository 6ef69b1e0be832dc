"""Comparing what a job returns with expected rows or with SQL over the same tables."""

import datetime
import math
import os

import duckdb


def duck_for(root: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows)


def assert_same_rows(df, rows):
    assert canon(df.collect()) == canon(rows)
