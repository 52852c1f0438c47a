"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["ontime_rows", "landing_lines", "ontime_revisions", "carrier_registry", "airport_offsets", "holidays"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def spark_vs_sql(df, sql: str, sf_dir: str) -> tuple[Counter, Counter]:
    cols = df.columns
    got = rows_of([r.asDict() for r in df.collect()], cols)
    rel = duck(sf_dir).execute(sql)
    names = [d[0] for d in rel.description]
    expected = rows_of([dict(zip(names, row)) for row in rel.fetchall()], cols)
    return got, expected
