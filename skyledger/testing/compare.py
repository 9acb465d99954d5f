"""Compare a Spark result with an independent SQL result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

RAW_TABLES = ("travellers", "flight_legs", "hotel_stays")


def duckdb_result(sql: str, source_dir: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in an in-process DuckDB with each table registered as a view."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {missing}\nextra {extra}"


def assert_same(df: DataFrame, sql: str, source_dir: str, ignore=()) -> None:
    """Assert that ``df`` and ``sql`` give the same columns and the same multiset of rows."""
    cols, rows = spark_rows(df)
    ref_cols, ref_rows = duckdb_result(sql, source_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in ref_cols], (cols, ref_cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    a = normalise([tuple(r[i] for i in keep) for r in rows])
    e = normalise([tuple(r[i] for i in keep) for r in ref_rows])
    assert a == e, diff(e, a)
