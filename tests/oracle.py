"""Compare Spark results with DuckDB running reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (2, format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        return (2, format(Decimal(repr(round(v, 6))).normalize(), "f") if v != 0 else "0")
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (4, bytes(v).hex())
    return (5, str(v))


def canonical(rows) -> list[tuple]:
    return sorted(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, drop=()):
    df = spark_df.drop(*drop) if drop else spark_df
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = canonical(df.collect())
    want = canonical(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
