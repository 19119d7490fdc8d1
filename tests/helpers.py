"""Multiset comparison of Spark results with DuckDB SQL over the stored tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ("telemetry_wide", "cell_writes", "message_log", "kv_hashes", "kv_writes", "vehicle", "text_lines")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(e) for e in v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert list(df.columns) == list(cols)
    got = rows(df)
    if got != expected:
        only_got = list((got - expected).elements())[:5]
        only_exp = list((expected - got).elements())[:5]
        raise AssertionError(f"{sum(got.values())} vs {sum(expected.values())} rows; "
                             f"only in result: {only_got}; only expected: {only_exp}")
