"""Row-for-row comparison of a Spark DataFrame with a DuckDB statement over the same folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("places", "readings", "payloads", "run_log", "profiles", "brief_requests")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def difference(df, folder: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal as multisets of normalised rows; else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    a = Counter(tuple(norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(norm(v) for v in r) for r in d_rows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\nonly spark: {only_s}\nonly duckdb: {only_d}"
