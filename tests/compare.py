"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, digits: int = 4) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, base: str, sql: str, digits: int = 4) -> list[str]:
    """Differences between the Spark rows and the reference rows (empty when equal)."""
    cols, ref = duckdb_rows(base, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} reference {cols}")
        return problems
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(ref, digits)
    if len(got) != len(want):
        problems.append(f"row count spark {len(got)} reference {len(want)}")
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    for r in list(missing)[:5]:
        problems.append(f"missing {r}")
    for r in list(extra)[:5]:
        problems.append(f"extra {r}")
    return problems
