"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["activities", "programmes", "course_teachers", "course_staff", "serial_activities",
          "superstore_lines", "order_returns", "sales_extract", "cholesterol", "births"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in t))


def diff(spark_df, con, sql: str, places: int = 6, show: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    got_cols = spark_df.columns
    got = normalise(spark_df.collect(), places)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = normalise(res.fetchall(), places)
    if got_cols != want_cols:
        return f"columns differ: spark {got_cols} vs sql {want_cols}"
    if got == want:
        return None
    gs, ws = set(got), set(want)
    only_g = [r for r in got if r not in ws][:show]
    only_w = [r for r in want if r not in gs][:show]
    return (f"rows differ: spark {len(got)} vs sql {len(want)}\n only spark: {only_g}\n"
            f" only sql: {only_w}")
