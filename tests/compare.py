"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "feed_control", "campaigns", "campaign_changes", "ad_performance", "web_events", "crm_stage_changes",
    "crm_extract", "email_lines",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC") if v.tzinfo else v
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc) if v.tzinfo else v
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple], label: str = "") -> None:
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    raise AssertionError(
        f"{label}: {len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
