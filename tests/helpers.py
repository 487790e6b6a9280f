"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("alert_rows", "workbook_files", "workbook_headers", "gazetteer", "place_aliases",
          "boundaries")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql, columns=None):
    if columns is not None:
        desc = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
        assert desc == list(columns), (desc, columns)
    a = spark_rows(spark_df)
    b = duck_rows(con, sql)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}"
        )
