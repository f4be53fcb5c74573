"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(table_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x, places)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(normalize(x, places) for x in v)
    return v


def spark_rows(df, places: int = 6) -> Counter:
    return Counter(tuple(normalize(x, places) for x in row) for row in df.collect())


def duck_rows(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(normalize(x, places) for x in row) for row in con.execute(sql).fetchall())


def assert_matches(df, sql: str, table_dir: str, places: int = 6) -> None:
    con = duck_connection(table_dir)
    expected = duck_rows(con, sql, places)
    actual = spark_rows(df, places)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}")
