"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)
