"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

from tyrebook.schema import FEED_SCHEMAS, LEDGER_TABLES

SQL_DIR = Path(__file__).resolve().parents[1] / "tyrebook" / "plans" / "sql"


def norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, float):
        return Decimal(str(v)).quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in (*LEDGER_TABLES, *FEED_SCHEMAS, "stock_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def oracle(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
