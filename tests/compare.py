"""Compare a Spark DataFrame with rows computed by DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, table_dir: str, tables: list[str] | None = None) -> tuple[list[str], list]:
    con = duckdb.connect()
    import os

    names = tables or [f[: -len(".parquet")] for f in os.listdir(table_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, sql: str, table_dir: str) -> None:
    cols, expected = duckdb_rows(sql, table_dir)
    actual_df = df.select(*[c for c in df.columns])
    assert [c.lower() for c in actual_df.columns] == [c.lower() for c in cols], (actual_df.columns, cols)
    actual = [tuple(r) for r in actual_df.collect()]
    a, e = rows_multiset(actual), rows_multiset(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected; "
            f"missing {missing}; extra {extra}"
        )
