"""Comparison helpers: run reference SQL in DuckDB and compare row multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["ais_reports", "positions", "ships", "nav_status", "trajectories", "voyages", "ports",
          "depth_areas", "map_features"]


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits=7):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    return v


def spark_rows(df):
    return df.columns, df.collect()


def assert_same_rows(df, sql, data_dir, digits=7):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(repr(norm(tuple(r), digits)) for r in s_rows)
    d = Counter(repr(norm(tuple(r), digits)) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows\nonly spark: {only_s}\nonly ref: {only_d}"
    return len(s_rows)
