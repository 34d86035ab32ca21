"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("raw_vendas", "raw_clientes", "landed_files", "contract_fields")


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    """A comparable form: floats to ``digits`` significant digits, instants in UTC."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        if v == int(v) and abs(v) < 1e15:
            return float(int(v))
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return "ts:" + v.isoformat()
    if isinstance(v, dt.date):
        return "d:" + v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(sdf) -> list[tuple]:
    return [tuple(r) for r in sdf.collect()]


def diff(spark_df, sql: str, folder: str, digits: int = 9) -> str | None:
    """None when equal as multisets; else a short description of the differences."""
    cols = list(spark_df.columns)
    rcols, right = duck(sql, folder)
    if rcols != cols:
        return f"columns differ: spark {cols} vs sql {rcols}"
    a = Counter(tuple(norm(v, digits) for v in r) for r in spark_rows(spark_df))
    b = Counter(tuple(norm(v, digits) for v in r) for r in right)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; only spark {sum(only_a.values())}: "
        f"{list(only_a)[:3]}; only sql {sum(only_b.values())}: {list(only_b)[:3]}"
    )
