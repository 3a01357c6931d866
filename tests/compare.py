"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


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
    if isinstance(v, (int, bool, str)):
        return v
    return str(v)


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Spark result and SQL result hold the same rows (any order); returns the row count."""
    cols, expected = duck(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = Counter(tuple(_norm(v) for v in r) for r in spark_rows(df))
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    return sum(want.values())
